"""Default dates and experiment groups for the predefined plans."""

from datetime import date, datetime, timezone

# An inclusive (start, end) date range.
Period = tuple[date, date]

RUN_DATE = date(2023, 6, 14)
RUN_TIME = datetime(2023, 6, 14, 19, 50, tzinfo=timezone.utc)

# The pre-treatment (A/A) week and the experiment week.
AA_WEEK = (date(2023, 5, 24), date(2023, 5, 30))
TEST_WEEK = (date(2023, 5, 31), date(2023, 6, 6))

STORED_GROUPS = (0, 1, 2, 3, 4)
AA_GROUPS = (2, 3)

# (control, treatment) groups of the two recommendation experiments.
SIMILAR_USERS_TEST = (0, 3)
SIMILAR_POSTS_TEST = (1, 2)
TESTS = (SIMILAR_USERS_TEST, SIMILAR_POSTS_TEST)

# Train/test split: models are trained on data before this date and evaluated on data from this date onward.
MODEL_CUTOFF = date(2023, 6, 7)

# Ingestion times that start a new incremental load of the user registry or a new batch of a replayed stream.
REGISTRY_CUTOFFS = (
    datetime(2023, 6, 7, tzinfo=timezone.utc),
    datetime(2023, 6, 13, tzinfo=timezone.utc),
)
STREAM_CUTOFFS = (
    datetime(2023, 6, 3, 12, 20, tzinfo=timezone.utc),
    datetime(2023, 6, 13, 18, 40, tzinfo=timezone.utc),
)
FILE_BATCH_COUNT = 3
