"""Replenishment metrics: days of supply, reorder points, and surplus and outstanding purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, isnull, least, sqrt, when

from stocklight.functions.codes import all_non_blank
from stocklight.functions.dates import days_before
from stocklight.functions.quantities import (
    TOTAL_TYPE,
    clamp_non_negative,
    zero_if_null,
    ratio,
    sum_or_zero,
)
from stocklight.functions.statistics import mean_over_periods, stddev_over_periods
from stocklight.models import MATERIAL_PLANT_KEY
from stocklight.models.inventory import aggregate_located_stock
from stocklight.models.purchasing import (
    IN_TRANSIT_STATUSES,
    PURCHASE_ITEM_KEY,
    RECEIVED_STATUS,
    normalize_delivery_items,
    get_distinct_open_lines,
    filter_open_purchase_items,
    normalize_purchase_lines,
)
from stocklight.models.sales import (
    filter_created_before,
    get_open_lines,
    get_ordered_items,
)
from stocklight.operators.joins import lookup, union_by_name
from stocklight.operators.running import running_sum
from stocklight.sources.entities import PURCHASE_ITEM

RECENT_DAYS = 90
YEAR_DAYS = 365
# Stock is slow-moving if it covers demand for more than this many periods of RECENT_DAYS.
SLOW_PERIODS = 2
# Safety stock z-score for a 95% cycle service level, assuming normally distributed demand.
SERVICE_FACTOR = 1.65


def days_of_supply(
    stock: DataFrame, orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute days of supply at the recent order rate and assign a ``stock_class`` per stocked material and plant."""
    is_recent = days_before("order_day", as_of) <= RECENT_DAYS
    demand = (
        get_ordered_items(filter_created_before(orders, as_of), items, "plant")
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(
            F.max("order_day").alias("last_order_date"),
            F.sum(when(is_recent, col("qty"))).alias("recent"),
        )
    )
    on_hand_qty = col("on_hand_qty")
    recent_qty = zero_if_null("recent").cast(TOTAL_TYPE)
    is_dead_stock = isnull("last_order_date") | (
        days_before("last_order_date", as_of) > YEAR_DAYS
    )
    stock_class = (
        when(is_dead_stock, "dead")
        .when(on_hand_qty > SLOW_PERIODS * recent_qty, "slow")
        .otherwise("active")
    )
    in_stock = aggregate_located_stock(stock, MATERIAL_PLANT_KEY).filter(
        on_hand_qty > 0
    )
    return in_stock.join(demand, MATERIAL_PLANT_KEY, "left").select(
        *MATERIAL_PLANT_KEY,
        on_hand_qty,
        "last_order_date",
        recent_qty.alias("recent_qty"),
        ratio(on_hand_qty * RECENT_DAYS, recent_qty).alias("days_of_supply"),
        stock_class.alias("stock_class"),
    )


def compute_reorder_points(
    orders: DataFrame,
    items: DataFrame,
    purchase_items: DataFrame,
    as_of: date | None = None,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute safety stock and reorder point per material and plant from past-year demand and planned lead times."""
    demand = (
        get_ordered_items(
            filter_created_before(orders, as_of, YEAR_DAYS), items, "plant"
        )
        .filter(all_non_blank("plant"))
        .groupBy(*MATERIAL_PLANT_KEY, "order_day")
        .agg(F.sum("qty").alias("qty"))
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(
            mean_over_periods("qty", YEAR_DAYS).alias("daily_mean"),
            stddev_over_periods("qty", YEAR_DAYS).alias("daily_stddev"),
        )
    )
    planned_days = col("planned_delivery_duration_in_days")
    lead_times = (
        PURCHASE_ITEM.normalize(purchase_items)
        .filter(planned_days >= 0)
        .select(*PURCHASE_ITEM_KEY, *MATERIAL_PLANT_KEY, planned_days)
        .distinct()
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(avg(planned_days).alias("lead_days"))
    )
    return (
        demand.join(lead_times, MATERIAL_PLANT_KEY, "left")
        .withColumn(
            "safety_stock", service_factor * col("daily_stddev") * sqrt("lead_days")
        )
        .withColumn(
            "reorder_point", col("daily_mean") * col("lead_days") + col("safety_stock")
        )
    )


def find_surplus_purchases(
    stock: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    purchase_items: DataFrame,
    purchase_schedule: DataFrame,
) -> DataFrame:
    """Return open purchase lines that exceed open sales demand and could be deferred, with their ``surplus_qty``.

    Per material and plant, open demand is netted against free stock first, then against purchases by due date.
    """
    demand = get_open_lines(items, lines, *MATERIAL_PLANT_KEY).select(
        *MATERIAL_PLANT_KEY, "open_qty"
    )
    net_demand = (
        union_by_name([demand, aggregate_located_stock(stock, MATERIAL_PLANT_KEY)])
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(
            (sum_or_zero("open_qty") - clamp_non_negative(F.max("free_stock"))).alias(
                "uncovered_qty"
            )
        )
        .filter(col("uncovered_qty") > 0)
    )
    expected_qty = col("expected_qty")
    line_key = [*PURCHASE_ITEM_KEY, "schedule_line"]
    incoming = get_distinct_open_lines(
        purchase_items, purchase_schedule, *MATERIAL_PLANT_KEY
    )
    incoming = incoming.filter(all_non_blank(*MATERIAL_PLANT_KEY) & (expected_qty > 0))
    cumulative_supply = running_sum(
        incoming,
        MATERIAL_PLANT_KEY,
        [asc_nulls_last("due_date"), *line_key],
        "expected_qty",
        "so_far",
    )
    surplus_qty = least(expected_qty, col("so_far") - zero_if_null("uncovered_qty"))
    return (
        lookup(cumulative_supply, net_demand, MATERIAL_PLANT_KEY)
        .select(
            *line_key,
            *MATERIAL_PLANT_KEY,
            "due_date",
            expected_qty,
            surplus_qty.cast(TOTAL_TYPE).alias("surplus_qty"),
        )
        .filter(col("surplus_qty") > 0)
    )


def compute_purchases_net_of_receipts(
    items: DataFrame, lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute scheduled, received, in-transit, outstanding and unannounced quantities per open purchase item."""
    schedule_lines = (
        normalize_purchase_lines(lines)
        .select(*PURCHASE_ITEM_KEY, "schedule_line", "expected_qty")
        .distinct()
    )
    delivery_items = (
        normalize_delivery_items(deliveries)
        .drop(*MATERIAL_PLANT_KEY, "arrival_date")
        .distinct()
    )
    status = col("status")
    qty = col("delivery_qty")
    measures = {
        "scheduled_qty": col("expected_qty"),
        "received_qty": when(status == RECEIVED_STATUS, qty),
        "in_transit_qty": when(status.isin(*IN_TRANSIT_STATUSES), qty),
    }
    item_totals = (
        union_by_name([schedule_lines, delivery_items])
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(*[sum_or_zero(value).alias(name) for name, value in measures.items()])
    )
    return (
        filter_open_purchase_items(items)
        .select(*PURCHASE_ITEM_KEY, *MATERIAL_PLANT_KEY)
        .distinct()
        .join(item_totals, PURCHASE_ITEM_KEY, "left")
        .fillna(0, list(measures))
        .withColumn(
            "outstanding_qty",
            clamp_non_negative(col("scheduled_qty") - col("received_qty")).cast(
                TOTAL_TYPE
            ),
        )
        .withColumn(
            "unannounced_qty",
            clamp_non_negative(col("outstanding_qty") - col("in_transit_qty")).cast(
                TOTAL_TYPE
            ),
        )
    )
