"""Parsing and formatting of publication dates.

Dates and hours are in the publisher's local time, so timestamps are ``timestamp_ntz`` and any UTC offset is stored
separately as a string. Nothing here depends on the session time zone. That rules out ``date_format``, ``date_trunc``
and ``timestampdiff``, which shift timestamps that fall in the session time zone's daylight-saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    find_in_set,
    floor,
    get,
    hour,
    lit,
    lpad,
    make_dt_interval,
    nullif,
    overlay,
    regexp_extract,
    replace,
    rpad,
    split,
    substring,
    substring_index,
    trunc,
    when,
)

from newsloom.functions.columns import ColumnOrName, let

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d"
_ISO_8601 = rf"\A({_DAY}(?:\z|[T ]{_TIME}(?:\.\d{{1,6}})?))(Z|[+-]{_HOUR_MINUTE})?\z"

_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_RFC_822 = rf"\A(?:(?:{_WEEKDAYS}), )?(\d\d? (?:{_MONTHS}) \d{{4}} \d\d:\d\d(?::\d\d)? (?:GMT|[+-]\d{{4}}))\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in ``updated_at``."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a local timestamp, ignoring its offset. Returns null if invalid."""
    return regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")


def extract_utc_offset(text: ColumnOrName) -> Column:
    """Extract the UTC offset of an ISO 8601 string as ``+HH:MM`` or ``-HH:MM``, or null if absent."""
    return nullif(
        replace(regexp_extract(text, _ISO_8601, 2), lit("Z"), lit("+00:00")), lit("")
    )


def offset_seconds(offset: Column) -> Column:
    """Convert a ``+HH:MM`` or ``-HH:MM`` offset to seconds east of UTC."""
    return offset.cast("interval hour to minute").cast("bigint") * 60


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a ``YYYY-MM-DD`` date. Returns null if invalid."""
    return regexp_extract(text, rf"\A{_DAY}", 0).try_cast("date")


def extract_hour(text: ColumnOrName) -> Column:
    """Extract the hour (characters 12 and 13) of a timestamp string. Short input gives a partial or empty result."""
    return substring(text, 12, 2)


def parse_date_strict(text: Column) -> Column:
    """Return the string if it is a valid ``YYYY-MM-DD HH:MM:SS`` timestamp, otherwise null."""
    return when(
        text.rlike(rf"\A{_DAY} {_TIME}\z") & text.try_cast("timestamp_ntz").isNotNull(),
        text,
    )


def parse_date_lenient(text: Column) -> Column:
    """Normalize an RFC 822 or whole-second ISO 8601 date to ``YYYY-MM-DDTHH:MM:SS[+/-HH:MM]``, or null if invalid."""
    parts = split(regexp_extract(text, _RFC_822, 1), " ")
    iso_text = coalesce(let(parts, _rfc_822_as_iso), when(~text.contains("."), text))
    return let(
        iso_text,
        lambda iso: concat(
            format_seconds(parse_local_timestamp(iso)),
            _null_to_empty(extract_utc_offset(iso)),
        ),
    )


def _rfc_822_as_iso(parts: Column) -> Column:
    day, month, year, time, zone = (get(parts, i) for i in range(5))
    month_number = find_in_set(month, lit(_MONTHS.replace("|", ","))).cast("string")
    date = concat_ws("-", year, lpad(month_number, 2, "0"), lpad(day, 2, "0"))
    offset = when(zone == "GMT", "Z").otherwise(overlay(zone, lit(":"), 4, 0))
    return concat(date, lit("T"), rpad(time, 8, ":00"), offset)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def format_seconds(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp as ``YYYY-MM-DD<separator>HH:MM:SS``, truncating fractional seconds."""
    return replace(
        substring_index(timestamp.cast("string"), ".", 1), lit(" "), lit(separator)
    )


def format_with_offset(timestamp: Column, offset: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds if nonzero and the offset if present."""
    text = timestamp.cast("string")
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text),
        _null_to_empty(offset),
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def _seconds_since_epoch(timestamp: Column) -> Column:
    return (timestamp - expr("timestamp_ntz'1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    return floor(_seconds_since_epoch(timestamp)).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return (_seconds_since_epoch(timestamp) * 1_000_000).cast("bigint")
