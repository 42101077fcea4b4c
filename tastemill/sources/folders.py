"""File operations that DataFrame readers and writers don't provide, for any file system Spark can access."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Folder paths generated by this process. Only these are ever deleted.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique folder path under ``parent`` and register it as owned by this process."""
    path = f"{parent}/{prefix}{uuid4().hex}"
    _own_folders.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder and return True if `make_unique_path` generated its path in this process, else return False."""
    if path not in _own_folders:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _own_folders.discard(path)
    return True


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI for use outside the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder, failing if the destination already exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, to)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {path} to {to}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_folders(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Read possibly empty folders using a schema that includes their partition columns."""
    # The text source only accepts typed partition columns if it discovers the partition folders.
    if file_format == "text" and not spark.read.text(paths).inputFiles():
        return spark.createDataFrame([], schema)
    return spark.read.load(paths, file_format, schema, **options)


def read_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the contents of the last file by name that matches a glob, or None. Intended for small files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return None
    stream = fs.open(matches[len(matches) - 1].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see complete or not at all; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer created {path} first")
