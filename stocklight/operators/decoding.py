"""Detect the date and time columns of a flat table by content or by name, and parse them into timestamps."""

from collections.abc import Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from stocklight.functions.dates import (
    DATE_PREFIX,
    parse_timestamp_lenient,
    service_duration,
    service_timestamp,
)
from stocklight.operators.columns import column, get_string_columns

Count = TypeVar("Count", int, Column)

DATE_SHARE_PERCENT = 80
DURATION_SUFFIX = "_td"


def is_mostly_dates(
    date_count: Count,
    non_null_count: Count,
    threshold_percent: int = DATE_SHARE_PERCENT,
) -> bool | Column:
    """Check whether strictly more than ``threshold_percent`` of a column's non-null values look like OData dates."""
    return date_count * 100 > non_null_count * threshold_percent


def decode_dates(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the given columns into timestamps. Values that are not OData dates become null."""
    return df.withColumns({name: service_timestamp(column(name)) for name in names})


def decode_dates_by_content(
    df: DataFrame, threshold_percent: int = DATE_SHARE_PERCENT
) -> DataFrame:
    """Parse every string column that mostly contains OData dates. All columns are profiled in a single pass."""
    string_columns = get_string_columns(df)
    date_checks = [
        is_mostly_dates(
            count_if(column(name).startswith(DATE_PREFIX)),
            count(column(name)),
            threshold_percent,
        )
        for name in string_columns
    ]
    date_flags = df.agg(*date_checks).first() if string_columns else ()
    return decode_dates(
        df, [name for name, is_date in zip(string_columns, date_flags) if is_date]
    )


def decode_dates_by_name(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse date and time columns based on their name suffix, without scanning the data.

    ``<X>Date`` becomes a timestamp. ``<X>Time`` is kept and its duration is added as ``<X>Time_td``; this includes
    ``<X>DateTime``, whose duration is null. If ``<X>Date`` and ``<X>Time`` both exist, ``<X>DateTime`` is their sum.
    """
    raw_columns = {
        name: column(name).cast("string")
        for name in df.columns
        if name.endswith(("Date", "Time"))
    }
    dates = {
        name[:-4]: parse_timestamp_lenient(col, formats)
        for name, col in raw_columns.items()
        if name.endswith("Date")
    }
    durations = {
        name[:-4]: service_duration(col)
        for name, col in raw_columns.items()
        if name.endswith("Time")
    }
    decoded = df.withColumns(
        {f"{prefix}Date": date for prefix, date in dates.items()}
        | {
            f"{prefix}Time{DURATION_SUFFIX}": duration
            for prefix, duration in durations.items()
        }
    )
    return decoded.withColumns(
        {
            f"{prefix}DateTime": column(f"{prefix}Date")
            + column(f"{prefix}Time{DURATION_SUFFIX}")
            for prefix in dates
            if prefix in durations
        }
    )
