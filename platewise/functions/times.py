"""Helpers for timezone-naive timestamps that represent UTC. None of them depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
# Timestamps are 64-bit microsecond counts. Stay one year below the maximum so that time windows do not overflow.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6 - 366 * 86_400
ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal, converting timezone-aware values to UTC."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date and time separated by `T` or a space. Any other input yields null."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def is_valid_epoch(epoch_seconds: Column) -> Column:
    """Check that epoch seconds are positive (0 means missing) and in timestamp range, which extends past year 290,000."""
    return epoch_seconds.between(1, MAX_EPOCH_SECONDS)


def from_epoch(amount: Column, unit: str = "SECOND") -> Column:
    """Convert an offset from the Unix epoch, measured in `unit`, to a UTC timestamp."""
    return F.timestamp_add(unit, amount, timestamp_ntz_literal(EPOCH))


def format_timestamp(ts: Column, separator: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd<separator>HH:mm:ss`."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), " ", separator)


def run_stamp(ts: Column) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` for file names. Any fractional seconds are appended to distinguish runs."""
    return F.translate(ts.cast("string"), " .-:", "__")


def parse_run_stamp(text: Column) -> Column:
    """Parse a `yyyyMMdd_HHmmss` string. Invalid timestamps yield null."""
    iso_text = F.regexp_replace(
        text, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"
    )
    return parse_timestamp(iso_text)
