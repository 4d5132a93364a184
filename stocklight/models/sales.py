"""Sales order demand models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from stocklight.functions.codes import is_blank, all_non_blank
from stocklight.functions.dates import start_of_day
from stocklight.functions.quantities import sum_as_type
from stocklight.models import LOCATION_KEY
from stocklight.operators.joins import has_hot_key, join_distinct, lookup
from stocklight.sources.entities import SALES_ITEM, SALES_LINE, SALES_ORDER

SALES_ITEM_KEY = SALES_ITEM.key_columns
SALES_LINE_KEY = SALES_LINE.key_columns
OPEN_QUANTITY = "open_confd_deliv_qty_in_ord_qty_unit"
SCHEDULE_MEASURES = (
    "schedule_line_order_quantity",
    "confd_order_qty_by_matl_avail_check",
    "delivered_qty_in_order_qty_unit",
    OPEN_QUANTITY,
)
# Delivery statuses of orders that are not yet, or only partly, delivered.
OPEN_ORDER_STATUSES = ("A", "B")

_WANTED_ON = "requested_delivery_date"
_STATUS = "overall_total_delivery_status"


def filter_unrejected_items(items: DataFrame) -> DataFrame:
    """Return the normalized items without a rejection reason, renaming ``production_plant`` to ``plant``."""
    unrejected = SALES_ITEM.normalize(items).filter(
        is_blank("sales_document_rjcn_reason")
    )
    return unrejected.withColumnRenamed("production_plant", "plant")


def get_item_locations(items: DataFrame, *item_columns: str) -> DataFrame:
    """Group unrejected items by item key, location and ``item_columns``, with the row count as ``item_copies``.

    Totals that include duplicates can multiply by this count instead of joining every duplicate row.
    """
    return (
        filter_unrejected_items(items)
        .groupBy(*SALES_ITEM_KEY, *LOCATION_KEY, *item_columns)
        .agg(count("*").alias("item_copies"))
    )


def aggregate_schedule_lines(lines: DataFrame) -> DataFrame:
    """Sum the four schedule measures per item."""
    return (
        SALES_LINE.normalize(lines)
        .groupBy(*SALES_ITEM_KEY)
        .agg(*[sum_as_type(name).alias(name) for name in SCHEDULE_MEASURES])
    )


def get_distinct_lines(
    items: DataFrame,
    lines: DataFrame,
    item_columns: Sequence[str],
    line_columns: Sequence[str],
) -> DataFrame:
    """Return the distinct schedule lines of unrejected items with their key and the given item and line columns."""
    schedule_lines = (
        SALES_LINE.normalize(lines)
        .withColumnRenamed(OPEN_QUANTITY, "open_qty")
        .select(*SALES_LINE_KEY, *line_columns)
    )
    return join_distinct(
        schedule_lines,
        filter_unrejected_items(items).select(*SALES_ITEM_KEY, *item_columns),
        SALES_ITEM_KEY,
    )


def get_open_lines(items: DataFrame, lines: DataFrame, *item_columns: str) -> DataFrame:
    """The distinct lines that are still owed, with their ``open_qty`` and ``confirmed_delivery_date``."""
    return get_distinct_lines(
        items, lines, item_columns, ["open_qty", "confirmed_delivery_date"]
    ).filter("open_qty > 0")


def filter_created_before(
    orders: DataFrame, as_of: date | None = None, lookback_days: int | None = None
) -> DataFrame:
    """Return the order headers created before ``as_of`` (today by default), optionally within ``lookback_days``."""
    creation_date = col("creation_date")
    cutoff = start_of_day(as_of)
    prior_orders = orders.filter(creation_date < cutoff)
    return (
        prior_orders
        if lookback_days is None
        else prior_orders.filter(
            creation_date >= cutoff - timedelta(days=lookback_days)
        )
    )


def get_ordered_items(
    orders: DataFrame, items: DataFrame, *item_columns: str
) -> DataFrame:
    """Join distinct unrejected items with a material and a positive ``qty`` to their header, adding ``order_day``."""
    demand = (
        filter_unrejected_items(items)
        .select(
            *SALES_ITEM_KEY,
            "material",
            col("requested_quantity").alias("qty"),
            *item_columns
        )
        .filter(all_non_blank("material") & (col("qty") > 0))
    )
    headers = SALES_ORDER.normalize(orders).withColumn(
        "order_day", to_date("creation_date")
    )
    return demand.distinct().join(headers, "sales_order")


def compute_item_progress(
    items: DataFrame, lines: DataFrame, merge_all_copies: bool = True
) -> DataFrame:
    """Join each unrejected item to its schedule line totals, using 0 if it has no lines.

    Both sides are pre-aggregated to one row per item, which avoids join skew and keeps the item quantity from fanning
    out across its lines. Callers that only sum the result can save a shuffle by disabling ``merge_all_copies``:
    duplicate items then remain separate rows unless their key is hot.
    """
    should_merge = lit(True) if merge_all_copies else has_hot_key(items, SALES_ITEM_KEY)
    merged = get_item_locations(items.filter(should_merge), "requested_quantity")
    unmerged = (
        filter_unrejected_items(items.filter(~should_merge))
        .withColumn("item_copies", lit(1))
        .select(merged.columns)
    )
    with_totals = merged.union(unmerged).join(
        aggregate_schedule_lines(lines), SALES_ITEM_KEY, "left"
    )
    return with_totals.fillna(0, SCHEDULE_MEASURES)


def aggregate_sales_demand(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the requested, ordered, confirmed, delivered and open quantities by location, including duplicate rows."""
    return _aggregate_by_location(compute_item_progress(items, lines))


def aggregate_sales_and_future_demand(
    orders: DataFrame, items: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the measures of ``aggregate_sales_demand`` and ``future_demand`` in one pass over the items."""
    future_orders = _filter_future_orders(orders, as_of, OPEN_ORDER_STATUSES).dropna(
        subset="sales_order"
    )
    item_progress = compute_item_progress(items, lines, merge_all_copies=False)
    with_order_counts = lookup(
        item_progress, future_orders.groupBy("sales_order").count(), ["sales_order"]
    )
    future_qty = col("requested_quantity") * col("count")
    return _aggregate_by_location(
        with_order_counts.withColumn("future_requested_qty", future_qty),
        "future_requested_qty",
    )


def get_future_items(
    orders: DataFrame,
    items: DataFrame,
    as_of: date | None = None,
    open_statuses: Sequence[str] = OPEN_ORDER_STATUSES,
) -> DataFrame:
    """Return the unrejected items of open orders requested for delivery on or after ``as_of`` (today by default)."""
    with_header = filter_unrejected_items(items).join(
        _filter_future_orders(orders, as_of, open_statuses), "sales_order"
    )
    return with_header.select(
        *SALES_ITEM_KEY, *LOCATION_KEY, "requested_quantity", _WANTED_ON, _STATUS
    )


def future_demand(
    orders: DataFrame,
    items: DataFrame,
    as_of: date | None = None,
    open_statuses: Sequence[str] = OPEN_ORDER_STATUSES,
) -> DataFrame:
    """Sum the requested quantity from ``get_future_items`` by location."""
    by_location = get_future_items(orders, items, as_of, open_statuses).groupBy(
        *LOCATION_KEY
    )
    return by_location.agg(
        sum_as_type("requested_quantity").alias("future_requested_qty")
    )


def _filter_future_orders(
    orders: DataFrame, as_of: date | None, open_statuses: Sequence[str]
) -> DataFrame:
    is_future = col(_WANTED_ON) >= start_of_day(as_of)
    return SALES_ORDER.normalize(orders).filter(
        is_future & col(_STATUS).isin(*open_statuses)
    )


def _aggregate_by_location(item_progress: DataFrame, *extra_measures: str) -> DataFrame:
    item_copies = col("item_copies")
    measures = ("requested_quantity", *SCHEDULE_MEASURES, *extra_measures)
    sums = [sum_as_type(col(name) * item_copies).alias(name) for name in measures]
    return item_progress.groupBy(*LOCATION_KEY).agg(
        *sums, F.sum(item_copies).alias("sales_order_item_count")
    )
