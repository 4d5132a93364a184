"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    to_date,
    weekday,
    weekofyear,
    year,
)

from stocklight.functions.fiscal import FISCAL_START_MONTH, fiscal_year
from stocklight.functions.quantities import zero_if_null

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2040, 12, 31)
_SATURDAY = 5


def build_date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date`` inclusive, with ISO weeks and Monday as weekday 0."""
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        day.cast("timestamp_ntz").alias("date"),
        day.alias("date_short"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        weekday(day).alias("day_of_week"),
        weekofyear(day).alias("week_of_year"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        (weekday(day) >= _SATURDAY).cast("int").alias("is_weekend"),
        fiscal_year(day, fiscal_start_month).alias("fiscal_year"),
    )


def with_daily_counts(
    calendar: DataFrame, events: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the number of ``events`` on each calendar day. Days without events get 0."""
    counts = events.groupBy(to_date(time_column).alias("date_short")).count()
    return calendar.join(counts, "date_short", "left").select(
        *calendar.columns, zero_if_null("count").alias(output_column)
    )
