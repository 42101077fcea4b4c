"""Run a corpus job from the command line: ``python -m tastemill.llm JOB DATA_DIR --out OUT_DIR``."""

from tastemill.cli import main
from tastemill.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
