"""Purchase order supply and inbound delivery models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from stocklight.clock import today
from stocklight.functions.dates import start_of_day
from stocklight.functions.quantities import sum_as_type
from stocklight.models import LOCATION_KEY
from stocklight.operators.joins import join_distinct, union_by_name
from stocklight.sources.entities import INBOUND_DELIVERY, PURCHASE_ITEM, PURCHASE_LINE

PURCHASE_ITEM_KEY = PURCHASE_ITEM.key_columns
# Goods movement statuses of a delivery item: fully received, and not yet or partly received.
RECEIVED_STATUS = "C"
IN_TRANSIT_STATUSES = ("A", "B")

_FUTURE_QUANTITY = "future_purchase_order_qty"


def filter_open_purchase_items(items: DataFrame) -> DataFrame:
    """Return the normalized items that are not completely delivered. Items with a null flag are excluded."""
    return PURCHASE_ITEM.normalize(items).filter(~col("is_completely_delivered"))


def normalize_purchase_lines(lines: DataFrame) -> DataFrame:
    """Key schedule lines by purchase item. ``expected_qty`` is ``committed_qty`` if non-zero, else ``ordered_qty``."""
    return PURCHASE_LINE.normalize(lines).selectExpr(
        "purchasing_document AS purchase_order",
        "purchasing_document_item AS purchase_order_item",
        "schedule_line",
        "to_date(schedule_line_delivery_date) AS due_date",
        "schedule_line_order_quantity AS ordered_qty",
        "schedule_line_committed_quantity AS committed_qty",
        "if(schedule_line_committed_quantity <> 0, schedule_line_committed_quantity, schedule_line_order_quantity)"
        " AS expected_qty",
    )


def normalize_delivery_items(deliveries: DataFrame) -> DataFrame:
    """Normalize inbound delivery items and derive the join key of the referenced purchase item."""
    return INBOUND_DELIVERY.normalize(deliveries).selectExpr(
        "delivery_document",
        "delivery_document_item",
        "rtrim(reference_sd_document) AS purchase_order",
        "rtrim(reference_sd_document_item) AS purchase_order_item",
        "material",
        "plant",
        "actual_delivery_quantity AS delivery_qty",
        "to_date(product_availability_date) AS arrival_date",
        "goods_movement_status AS status",
    )


def get_open_item_locations(items: DataFrame) -> DataFrame:
    """Group open items by item key and location, with the row count as ``item_copies``."""
    return (
        filter_open_purchase_items(items)
        .groupBy(*PURCHASE_ITEM_KEY, *LOCATION_KEY)
        .agg(count("*").alias("item_copies"))
    )


def get_purchase_lines_with_location(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the detail rows for ``aggregate_purchase_supply``: schedule lines of open items with their location."""
    return normalize_purchase_lines(lines).join(
        get_open_item_locations(items), PURCHASE_ITEM_KEY
    )


def get_distinct_open_lines(
    items: DataFrame, lines: DataFrame, *item_columns: str
) -> DataFrame:
    """Return the distinct schedule lines of open items with ``due_date``, ``expected_qty`` and ``item_columns``."""
    schedule_lines = normalize_purchase_lines(lines).select(
        *PURCHASE_ITEM_KEY, "schedule_line", "due_date", "expected_qty"
    )
    return join_distinct(
        schedule_lines,
        filter_open_purchase_items(items).select(*PURCHASE_ITEM_KEY, *item_columns),
        PURCHASE_ITEM_KEY,
    )


def aggregate_purchase_supply(
    items: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum the ordered, committed and expected quantities of open purchase items by location.

    Overdue lines count as supply and receipts are not deducted; only the future quantity is limited to lines due on
    or after ``as_of`` (today by default). Duplicate rows are included in the totals.
    """
    expected_qty = col("expected_qty")
    measures = {
        "purchase_order_qty_ordered": col("ordered_qty"),
        "purchase_order_qty_committed": col("committed_qty"),
        _FUTURE_QUANTITY: when(
            col("due_date") >= start_of_day(as_of), expected_qty
        ).otherwise(0),
        "purchase_order_qty_atp": expected_qty,
    }
    item_totals = (
        normalize_purchase_lines(lines)
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(*[sum_as_type(qty).alias(name) for name, qty in measures.items()])
    )
    return (
        get_open_item_locations(items)
        .join(item_totals, PURCHASE_ITEM_KEY)
        .groupBy(*LOCATION_KEY)
        .agg(
            *[
                sum_as_type(col(name) * col("item_copies")).alias(name)
                for name in measures
            ]
        )
        .withMetadata(_FUTURE_QUANTITY, {"as_of": str(as_of or today())})
    )


def is_built_for(df: DataFrame, as_of: date | None = None) -> bool:
    """Check whether stored purchase supply, or a derived mart, was computed for ``as_of`` (today by default)."""
    return df.schema[_FUTURE_QUANTITY].metadata.get("as_of") == str(as_of or today())


def compute_purchase_timing(
    items: DataFrame, lines: DataFrame, deliveries: DataFrame, *item_columns: str
) -> DataFrame:
    """Return distinct items that have a due date, with their earliest ``due_date`` and ``receipt_date`` (if any)."""
    due_dates = normalize_purchase_lines(lines).select(*PURCHASE_ITEM_KEY, "due_date")
    receipts = (
        normalize_delivery_items(deliveries)
        .filter(col("status") == RECEIVED_STATUS)
        .select(*PURCHASE_ITEM_KEY, "arrival_date")
    )
    earliest_dates = (
        union_by_name([due_dates, receipts])
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(
            F.min("due_date").alias("due_date"),
            F.min("arrival_date").alias("receipt_date"),
        )
        .filter(isnotnull("due_date"))
    )
    return (
        PURCHASE_ITEM.normalize(items)
        .select(*PURCHASE_ITEM_KEY, *item_columns)
        .distinct()
        .join(earliest_dates, PURCHASE_ITEM_KEY)
    )
