"""Default job settings.

Jobs never read the wall clock or an unseeded random source, so reruns are deterministic. Scheduled
runs override the timestamps below.
"""

from datetime import UTC, datetime

# Reference time for model training, used to determine item availability and age.
AS_OF = datetime(2024, 7, 1, tzinfo=UTC)

# Actions at or after this time are held out when evaluating a live model.
TEST_START = datetime(2024, 6, 1, tzinfo=UTC)

RATING_LEVELS = range(1, 6)
TOP_N = 10
SEED = 7

# Maximum number of results per request.
MAX_RESULTS = 100
