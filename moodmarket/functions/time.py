"""UTC timestamp, date and week helpers. All are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

_ISO_MINUTE = r"[+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_BASIC_MINUTE = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / _whole_seconds(width))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, width) * _whole_seconds(width)
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Unlike adding a day interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.trunc(day, "week")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    return F.timestamp_micros(F.rint(seconds * 1e6).try_cast("bigint"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if the value is out of range."""
    return F.timestamp_micros(F.rint(millis * 1e3).try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    The format is validated first because a plain cast also accepts fragments such as '2025' or '12:30'. The basic
    format (no hyphens or colons) and decimal commas are normalized to a form that the cast supports.
    """
    full_pattern = rf"\A{_ISO_MINUTE}{_ISO_SECONDS}(?:{_ISO_ZONE})\z"
    partial_pattern = rf"\A({_ISO_MINUTE})({_ISO_SECONDS})?({_ISO_ZONE})?\z"
    normalized = F.regexp_replace(
        F.translate(text, ",", "."),
        rf"\A{_ISO_BASIC_MINUTE}(\d\d)",
        "$1-$2-$3T$4:$5:$6",
    )
    normalized = F.regexp_replace(
        normalized, rf"\A{_ISO_BASIC_MINUTE}", "$1-$2-$3T$4:$5"
    )
    minute, seconds, zone = (
        F.nullif(F.regexp_extract(normalized, partial_pattern, group), F.lit(""))
        for group in (1, 2, 3)
    )
    with_defaults = F.concat(
        minute, F.coalesce(seconds, F.lit(":00")), F.coalesce(zone, F.lit("Z"))
    )
    return (
        F.when(text.rlike(full_pattern), text)
        .otherwise(with_defaults)
        .try_cast("timestamp")
    )


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return date parts, English month and weekday names, and a weekend flag, keyed by column name."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "month_name": F.date_format(day, "MMMM"),
        "weekday_name": F.date_format(day, "EEEE"),
        "is_weekend": F.weekday(day) >= 5,
    }


def _whole_seconds(width: timedelta) -> int:
    if width.microseconds or width <= timedelta(0):
        raise ValueError(
            f"a slot must be a positive number of whole seconds, not {width}"
        )
    return int(width.total_seconds())
