"""Arithmetic and conversions for timezone-naive UTC timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_TIME = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?|\d{8}T\d{4}(\d\d([.,]\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?\z"
_BASIC_DATE_TIME = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an extended or basic ISO-8601 calendar date-time to UTC, or null if invalid. No offset means UTC."""
    extended = F.regexp_replace(text, _BASIC_DATE_TIME, "$1-$2-$3T$4:$5:")
    with_seconds = F.regexp_replace(extended, r"(T\d\d:\d\d):?+(?!\d)", "$1:00")
    with_zone = F.regexp_replace(
        F.replace(with_seconds, F.lit(","), F.lit(".")), r"(T[\d:.]++)\z", "$1Z"
    )
    micros = F.unix_micros(with_zone.try_cast("timestamp_ltz"))
    return F.when(
        text.rlike(_ISO_DATE_TIME),
        F.timestamp_add("MICROSECOND", micros, instant(_EPOCH)),
    )


def timestamp_text(ts: Column | str) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS.ffffff', for clients whose timestamp type cannot represent the year 9999."""
    ts_str = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    return F.rpad(
        F.when(ts_str.contains("."), ts_str).otherwise(F.concat(ts_str, F.lit("."))),
        26,
        "0",
    )


def epoch_minutes(ts: Column | str) -> Column:
    """Return the number of minutes since the Unix epoch, rounded down."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    )


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1, 10:00:00 to 10:00:59 is 0."""
    return epoch_minutes(end) - epoch_minutes(start)


def start_of_minute(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_add("MINUTE", epoch_minutes(ts), instant(_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double")


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(F.to_date(ts), "week")
