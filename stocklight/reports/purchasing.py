"""Open purchase order aging and supplier delivery performance reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    median,
    when,
)

from stocklight.functions.codes import all_non_blank
from stocklight.functions.dates import days_before
from stocklight.functions.fiscal import fiscal_year
from stocklight.functions.quantities import sum_or_zero
from stocklight.models.purchasing import (
    get_distinct_open_lines,
    compute_purchase_timing,
)

# Inclusive upper bound of each age bucket, in days overdue.
AGE_BUCKETS = {"not_due": 0, "1_30": 30, "31_90": 90, "91_365": 365}


def compute_purchase_aging(
    items: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the count and value of open purchase lines per plant, supplier and overdue age bucket."""
    age_bucket = when(isnull("due_date"), "undated")
    for label, max_days in AGE_BUCKETS.items():
        age_bucket = age_bucket.when(days_before("due_date", as_of) <= max_days, label)
    return (
        get_distinct_open_lines(items, lines, "plant", "supplier", "net_price_amount")
        .groupBy(
            "plant", "supplier", age_bucket.otherwise("over_365").alias("age_bucket")
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("purchase_order").alias("order_count"),
            sum_or_zero(
                col("expected_qty") * col("net_price_amount"), "decimal(28,2)"
            ).alias("open_value"),
        )
    )


def compute_supplier_punctuality(
    items: DataFrame, lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize the delay from each item's first due date to its first full receipt, per supplier and fiscal year.

    The exact median keeps one counter per distinct delay, so its aggregation state does not grow with the item count.
    """
    delay_days = datediff("receipt_date", "due_date")
    return (
        compute_purchase_timing(items, lines, deliveries, "supplier")
        .filter(all_non_blank("supplier") & isnotnull("receipt_date"))
        .groupBy("supplier", fiscal_year("due_date").alias("fiscal_year"))
        .agg(
            count("*").alias("item_count"),
            count_if(delay_days > 0).alias("late_count"),
            avg(delay_days).alias("mean_delay_days"),
            median(delay_days).alias("median_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
