"""Top-down monthly demand forecast: each material's typical share of total order activity, with seasonality and growth.

Most materials are ordered too rarely to estimate their own seasonality, so seasonality and growth are estimated across
all orders. A material's share is its monthly median, including zero-demand months: the median minimizes absolute
error and is robust to one-off bulk orders.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    months_between,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_element_at,
    zip_with,
)

from stocklight.functions.quantities import TOTAL_TYPE, zero_if_null, sum_as_type
from stocklight.models.sales import get_ordered_items
from stocklight.storage import materialize

HORIZON_MONTHS = 3
_MONTHS_PER_YEAR = 12


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    first_month: date,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month`` for each material ordered before that date.

    ``forecast_qty`` uses all earlier orders, ``actual_qty`` is observed demand and ``naive_qty`` repeats the last month
    of history. Total activity and each material's series are bounded by one value per month of history and horizon.
    """
    if first_month.day != 1 or not 1 <= horizon <= _MONTHS_PER_YEAR:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months."
        )
    start = lit(first_month)
    month = col("month")
    monthly_demand = materialize(
        get_ordered_items(orders, items)
        .withColumn(
            "month", months_between(trunc("order_day", "month"), start).cast("int")
        )
        .filter(month < horizon)
        .groupBy("material", month)
        .agg(sum_as_type("qty").alias("qty"), F.count("*").alias("items"))
    )
    activity = dict(
        monthly_demand.filter(month < 0).groupBy(month).sum("items").collect()
    )

    materials = (
        monthly_demand.groupBy("material")
        .agg(map_from_entries(collect_list(struct(month, "qty"))).alias("demand"))
        .filter(array_min(map_keys("demand")) < 0)
        .withColumn("share", _median_share(activity))
    )
    expected_activity = posexplode(lit(forecast_activity(activity, horizon))).alias(
        "month", "activity"
    )
    return materials.select("*", expected_activity).select(
        "material",
        add_months(start, month).alias("month_start"),
        (col("share") * col("activity")).alias("forecast_qty"),
        _demand_for_month(month).alias("actual_qty"),
        _demand_for_month(lit(-1)).alias("naive_qty"),
    )


def forecast_activity(activity: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast order item counts for month offsets 0, 1, ... from the non-empty months at offsets -1, -2, ...

    Each forecast is the same month a year earlier times the median year-over-year growth, falling back to the mean.
    """
    yoy_growth = [
        count / activity[month - _MONTHS_PER_YEAR]
        for month, count in activity.items()
        if month - _MONTHS_PER_YEAR in activity
    ]
    average = fmean(activity.values()) if activity else 0.0
    return [
        (
            activity[month - _MONTHS_PER_YEAR] * median(yoy_growth)
            if yoy_growth and month - _MONTHS_PER_YEAR in activity
            else average
        )
        for month in range(horizon)
    ]


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast, the naive last-month baseline and the zero baseline."""
    actual = col("actual_qty")
    return forecast.agg(
        F.sum(F.abs(col("forecast_qty") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("naive_qty") - actual)).cast("double").alias("naive_error"),
        F.sum(actual).cast("double").alias("zero_error"),
    )


def _demand_for_month(month: Column) -> Column:
    return zero_if_null(try_element_at("demand", month)).cast(TOTAL_TYPE)


def _median_share(activity: Mapping[int, int]) -> Column:
    """Return the lower median of a material's monthly quantity divided by that month's total order item count."""
    if not activity:
        return lit(0.0)
    months, item_counts = (lit(list(values)) for values in zip(*activity.items()))
    shares = zip_with(
        months,
        item_counts,
        lambda month, count: _demand_for_month(month).cast("double") / count,
    )
    return sort_array(shares)[(len(activity) - 1) // 2]
