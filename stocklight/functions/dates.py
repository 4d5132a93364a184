"""Parsers for the source service's date and duration formats.

Timestamps are timezone-naive, represent UTC and do not depend on the session time zone. Unparseable input returns
null instead of raising an error.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    lit,
    make_dt_interval,
    regexp_extract,
    timestamp_add,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
)

from stocklight.clock import today

# Wire formats: /Date(1704067200000)/ or /Date(1704067200000+0000)/ for timestamps, PT13H05M09S for times of day.
DATE_PREFIX = "/Date("
_EPOCH_MILLIS_PATTERN = r"^/Date\((\d+)"
_DURATION_PATTERN = r"^PT(\d{1,6})H(\d{1,6})M(\d{1,6})S\z"
_ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"
_ISO_ZONED_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})\z"
)

_MAX_EPOCH_MILLIS = 253_402_300_799_999


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal to compare with parsed timestamps. A plain ``F.lit`` would apply the local time zone."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def start_of_day(day: date | None = None) -> Column:
    """Return midnight at the start of ``day`` (default: today). Comparisons with it support predicate pushdown."""
    return lit(day or today()).cast("timestamp_ntz")


def days_before(day: Column | str, as_of: date | None = None) -> Column:
    """Return the number of days from ``day`` to ``as_of`` (default: today)."""
    return datediff(start_of_day(as_of), day)


def service_timestamp(text: Column | str) -> Column:
    """Parse the epoch milliseconds after a leading ``/Date(``. Offsets are ignored and negative epochs return null."""
    return _from_epoch_millis(regexp_extract(text, _EPOCH_MILLIS_PATTERN, 1))


def parse_timestamp_lenient(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a service date, an ISO date or datetime, or a string in one of the given Spark ``formats``.

    For strings containing ``/Date``, only the first digit sequence is used, so any sign or offset is ignored.
    """
    return (
        when(
            text.contains("/Date"),
            _from_epoch_millis(regexp_extract(text, r"(\d+)", 1)),
        )
        .when(text.rlike(_ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_ISO_ZONED_PATTERN),
            _add_to_epoch("MICROSECOND", unix_micros(text.try_cast("timestamp"))),
        )
        .otherwise(
            coalesce(
                *[_try_parse_timestamp(text, pattern) for pattern in formats],
                lit(None).cast("timestamp_ntz"),
            )
        )
    )


def service_duration(text: Column) -> Column:
    """Parse a duration such as ``PT13H05M09S`` into a day-time interval."""
    hours, minutes, seconds = (
        regexp_extract(text, _DURATION_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    return make_dt_interval(lit(0), hours, minutes, seconds)


def _try_parse_timestamp(text: Column, pattern: str) -> Column:
    return when(
        try_to_timestamp(text, lit(pattern)).isNotNull(),
        to_timestamp_ntz(text, lit(pattern)),
    )


def _from_epoch_millis(digits: Column) -> Column:
    millis = digits.try_cast("bigint")
    return _add_to_epoch("MILLISECOND", when(millis <= _MAX_EPOCH_MILLIS, millis))


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return timestamp_add(unit, amount, timestamp_literal(datetime(1970, 1, 1)))
