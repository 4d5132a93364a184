"""Sales reports: service level, backlog, revenue and ABC/XYZ classification."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    to_date,
    try_multiply,
    try_sum,
    when,
)

from stocklight.functions.codes import all_non_blank
from stocklight.functions.dates import start_of_day
from stocklight.functions.fiscal import FISCAL_START_MONTH, fiscal_period, fiscal_year
from stocklight.functions.quantities import (
    TOTAL_TYPE,
    parse_quantity,
    ratio,
    sum_as_type,
    sum_or_zero,
)
from stocklight.functions.statistics import mean_over_periods, stddev_over_periods
from stocklight.models.sales import (
    filter_created_before,
    get_distinct_lines,
    get_open_lines,
    get_ordered_items,
)
from stocklight.operators.joins import lookup
from stocklight.operators.running import running_sum
from stocklight.sources.entities import SALES_ORDER

# A material is class A (or else B) if higher-ranked materials account for less than this percentage of total value.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# Maximum coefficient of variation of monthly demand for classes X and Y, in percent.
CLASS_X_PERCENT, CLASS_Y_PERCENT = 50, 100
_MONTHS_PER_YEAR = 12


def fill_rate(
    items: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the fill rate and on-time share per plant and fiscal month, for deliveries requested before ``as_of``."""
    qty_columns = {
        "ordered_qty": "schedule_line_order_quantity",
        "confirmed_qty": "confd_order_qty_by_matl_avail_check",
        "delivered_qty": "delivered_qty_in_order_qty_unit",
    }
    requested_date = "requested_delivery_date"
    confirmed_date = "confirmed_delivery_date"
    return (
        get_distinct_lines(
            items,
            lines,
            ["plant"],
            [requested_date, confirmed_date, *qty_columns.values()],
        )
        .filter(col(requested_date) < start_of_day(as_of))
        .groupBy("plant", *_fiscal_period_columns(requested_date))
        .agg(
            count("*").alias("line_count"),
            *[sum_or_zero(column).alias(name) for name, column in qty_columns.items()],
            ratio(
                sum_or_zero(qty_columns["delivered_qty"]),
                sum_or_zero(qty_columns["ordered_qty"]),
            ).alias("fill_rate"),
            (
                count_if(to_date(confirmed_date) <= to_date(requested_date))
                / count("*")
            ).alias("on_time_share"),
        )
    )


def compute_order_backlog(
    orders: DataFrame, items: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum open and overdue quantities per sales organization (null if the order header is missing), plant and unit.

    Lines are pre-aggregated per order so that very large orders do not skew the join to the headers.
    """
    group_keys = ["plant", "requested_quantity_unit"]
    due_date = col("confirmed_delivery_date")
    order_totals = (
        get_open_lines(items, lines, *group_keys)
        .groupBy("sales_order", *group_keys)
        .agg(
            count("*").alias("lines"),
            F.sum("open_qty").alias("open"),
            F.sum(when(due_date < start_of_day(as_of), col("open_qty"))).alias(
                "overdue"
            ),
            F.min(to_date(due_date)).alias("first_due"),
        )
    )
    return (
        order_totals.join(SALES_ORDER.normalize(orders), "sales_order", "left")
        .groupBy("sales_organization", *group_keys)
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            sum_as_type("open").alias("open_qty"),
            sum_or_zero("overdue").alias("overdue_qty"),
            F.min("first_due").alias("oldest_due"),
        )
    )


def aggregate_revenue_by_fiscal_period(
    headers: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum non-cancelled billed amounts per organization, currency and fiscal month, with YTD and prior-year amounts.

    Both inputs must have one row per key. The windows run over the monthly totals of one organization and currency.
    """
    partition_keys = ["sales_organization", "transaction_currency"]
    valid_headers = headers.filter(
        "billing_document_date IS NOT NULL AND billing_document_is_cancelled IS NOT TRUE"
    )
    document_totals = items.groupBy("billing_document").agg(
        F.sum(parse_quantity("net_amount")).alias("amount")
    )
    monthly_revenue = (
        document_totals.join(valid_headers, "billing_document")
        .groupBy(*partition_keys, *_fiscal_period_columns("billing_document_date"))
        .agg(
            count("*").alias("document_count"),
            sum_or_zero("amount").alias("net_amount"),
        )
    )
    month_index = col("fiscal_year") * _MONTHS_PER_YEAR + col("fiscal_period")
    prior_year_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(month_index)
        .rangeBetween(-_MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
    )
    year_to_date = F.sum("net_amount").over(
        Window.partitionBy(*partition_keys, "fiscal_year").orderBy("fiscal_period")
    )
    with_prior_year = monthly_revenue.withColumn(
        "prior_year_amount", F.max("net_amount").over(prior_year_window)
    )
    return with_prior_year.select(
        *monthly_revenue.columns,
        year_to_date.cast(TOTAL_TYPE).alias("year_to_date_amount"),
        "prior_year_amount",
    )


def classify_abc_xyz(orders: DataFrame, items: DataFrame, year: int) -> DataFrame:
    """Classify materials ordered in a fiscal ``year`` by value share (ABC) and demand variability (XYZ), per currency."""
    currency_key = ["transaction_currency"]
    start = date(year, FISCAL_START_MONTH, 1)
    end = date(year + 1, FISCAL_START_MONTH, 1)
    monthly_demand = (
        get_ordered_items(
            filter_created_before(orders, end, (end - start).days), items, "net_amount"
        )
        .filter((col("net_amount") > 0) & all_non_blank(*currency_key))
        .groupBy(*currency_key, "material", month("order_day"))
        .agg(
            F.sum("net_amount").alias("value"),
            (sum_as_type("qty") * 1000).cast("decimal(38,0)").alias("thousandths"),
        )
    )
    material_stats = monthly_demand.groupBy(*currency_key, "material").agg(
        sum_as_type("value").alias("order_value"),
        _coefficient_of_variation("thousandths").alias("variation"),
        when(_is_variation_at_most("thousandths", CLASS_X_PERCENT), "X")
        .when(_is_variation_at_most("thousandths", CLASS_Y_PERCENT), "Y")
        .otherwise("Z")
        .alias("xyz_class"),
    )
    ranked = running_sum(
        material_stats,
        currency_key,
        [desc("order_value"), "material"],
        "order_value",
        "value_so_far",
    )
    currency_totals = ranked.groupBy(*currency_key).agg(
        sum_as_type("order_value").alias("all_value")
    )
    scaled_preceding_value = 100 * (
        col("value_so_far").cast(TOTAL_TYPE) - col("order_value")
    )
    abc_class = (
        when(scaled_preceding_value < CLASS_A_PERCENT * col("all_value"), "A")
        .when(scaled_preceding_value < CLASS_B_PERCENT * col("all_value"), "B")
        .otherwise("C")
    )
    return lookup(ranked, currency_totals, currency_key).select(
        *currency_key,
        "material",
        "order_value",
        abc_class.alias("abc_class"),
        "variation",
        "xyz_class",
    )


def _fiscal_period_columns(date_column: str) -> list[Column]:
    return [
        fiscal_year(date_column).alias("fiscal_year"),
        fiscal_period(date_column).alias("fiscal_period"),
    ]


def _coefficient_of_variation(monthly_qty: str) -> Column:
    return stddev_over_periods(monthly_qty, _MONTHS_PER_YEAR) / mean_over_periods(
        monthly_qty, _MONTHS_PER_YEAR
    )


def _is_variation_at_most(monthly_qty: str, max_percent: int) -> Column:
    """Check whether the coefficient of variation is at most ``max_percent``.

    Uses integer arithmetic, because equal demand in every other month falls exactly on a class threshold. With n
    months, variation <= v is equivalent to n * sum(x^2) <= (1 + v^2) * sum(x)^2. Falls back to floating point only
    when the squared terms overflow 38 digits.
    """
    sum_of_squares = try_sum(try_multiply(monthly_qty, monthly_qty))
    total = F.sum(monthly_qty)
    left = try_multiply(sum_of_squares, lit(_MONTHS_PER_YEAR * 100**2))
    right = try_multiply(try_multiply(total, total), lit(100**2 + max_percent**2))
    return coalesce(
        left <= right, _coefficient_of_variation(monthly_qty) <= max_percent / 100
    )
