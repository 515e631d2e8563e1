"""Version identifiers for runs and models.

A model is identified by its code version, data version and model (training run) version.
The last two are UTC timestamps that sort chronologically.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_COLUMNS = ("code_version", "data_version", "model_version")
NAME_SEPARATOR = "__"

# Timestamp format for data and model versions, and the regex that matches it.
STAMP_FORMAT = "%y%m%d_%H%M%S"
STAMP_PATTERN = "[0-9]{6}_[0-9]{6}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in stored tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def version_stamp(other_than: str | None = None) -> str:
    """Return a version for the current time, advanced by one second if it collides with ``other_than``."""
    now = utc_now()
    if now.strftime(STAMP_FORMAT) == other_than:
        now += timedelta(seconds=1)
    return now.strftime(STAMP_FORMAT)


def version_name() -> Column:
    """Build the registered model name from the version columns."""
    return F.concat_ws(NAME_SEPARATOR, *VERSION_COLUMNS)
