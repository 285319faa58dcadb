"""Timezone-naive UTC timestamps: ISO 8601 parsing and formatting, durations and literals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default

# Capture groups: local time, offset sign, offset hours, offset minutes.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"
)
_EPOCH = datetime(1970, 1, 1)
_WIDTH_WITH_MICROSECONDS = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal; ``F.lit`` would interpret it in the system timezone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp to exact seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, or null if invalid. No offset means UTC."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIME_PATTERN, n) for n in (1, 2, 3, 4)
    )

    def to_signed_int(digits: Column) -> Column:
        return or_default(F.concat(sign, digits).try_cast("int"), 0)

    offset = F.make_dt_interval(hours=to_signed_int(hours), mins=to_signed_int(minutes))
    return local_time.try_cast("timestamp_ntz") - offset


def format_iso_time(timestamp: Column) -> Column:
    """Format a UTC timestamp as ISO 8601, with six fractional digits unless all are zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, _WIDTH_WITH_MICROSECONDS, "0")
    ).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))
