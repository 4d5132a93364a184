"""FIFO pegging of stock and purchase lines to open sales lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from stocklight.functions.codes import all_non_blank
from stocklight.functions.dates import start_of_day
from stocklight.functions.quantities import TOTAL_TYPE, zero_if_null
from stocklight.models import MATERIAL_PLANT_KEY
from stocklight.models.inventory import aggregate_located_stock
from stocklight.models.purchasing import PURCHASE_ITEM_KEY, get_distinct_open_lines
from stocklight.models.sales import SALES_LINE_KEY, get_open_lines
from stocklight.operators.joins import has_hot_key, lookup, union_by_name
from stocklight.operators.running import SortOrder, running_min, running_sum
from stocklight.storage import materialize

_PURCHASE_LINE_KEY = [*PURCHASE_ITEM_KEY, "purchase_schedule_line"]


def build_supply_queue(
    stock: DataFrame,
    purchase_items: DataFrame,
    purchase_schedule: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Queue free stock, then purchase lines by date, per material and plant. ``level`` is the cumulative quantity."""
    on_hand = aggregate_located_stock(stock, MATERIAL_PLANT_KEY).selectExpr(
        *MATERIAL_PLANT_KEY, "free_stock AS qty"
    )
    incoming = get_distinct_open_lines(
        purchase_items, purchase_schedule, *MATERIAL_PLANT_KEY
    ).withColumnsRenamed(
        {"expected_qty": "qty", "schedule_line": "purchase_schedule_line"}
    )
    supply_type = when(isnull("purchase_order"), "stock").otherwise("purchase")
    supply = (
        union_by_name([on_hand, incoming])
        .filter("qty > 0")
        .withColumn("supply_type", supply_type)
    )
    dated_supply = supply.withColumn(
        "supply_date", greatest("due_date", start_of_day(as_of).cast("date"))
    )
    return _with_cumulative_qty(dated_supply, ["supply_date", *_PURCHASE_LINE_KEY])


def peg_supply(items: DataFrame, lines: DataFrame, supply: DataFrame) -> DataFrame:
    """Return one row per open sales line and pegged ``build_supply_queue`` entry, plus one for any uncovered quantity.

    Each sales line and supply entry is an interval of cumulative quantity. Every overlap ends at an interval endpoint,
    and the matching interval is the next to end on the other side. A descending scan finds it without a range join.
    """
    open_lines = get_open_lines(items, lines, *MATERIAL_PLANT_KEY).filter(
        all_non_blank(*MATERIAL_PLANT_KEY)
    )
    demand = _with_cumulative_qty(
        open_lines.withColumnRenamed("open_qty", "qty"),
        [asc_nulls_last("confirmed_delivery_date"), *SALES_LINE_KEY],
    )

    def to_intervals(df: DataFrame, struct_name: str, *columns: str) -> DataFrame:
        end = col("level").cast(TOTAL_TYPE).alias("end")
        interval = struct(
            end, (end - col("qty")).cast(TOTAL_TYPE).alias("start"), *columns
        )
        return df.select(*MATERIAL_PLANT_KEY, end, interval.alias(struct_name))

    supply_intervals = to_intervals(
        supply, "source", "supply_type", *_PURCHASE_LINE_KEY, "supply_date"
    )
    intervals = union_by_name(
        [to_intervals(demand, "line", *SALES_LINE_KEY), supply_intervals]
    )
    match_cols = ["next_line", "next_source"]
    is_hot_key = has_hot_key(intervals, MATERIAL_PLANT_KEY)
    scanned = running_min(
        intervals,
        MATERIAL_PLANT_KEY,
        [desc("end")],
        ["line", "source"],
        match_cols,
        sliced=is_hot_key,
    )
    overlaps = scanned.dropna(subset=match_cols).select(
        *[f"next_line.{name}" for name in SALES_LINE_KEY],
        *MATERIAL_PLANT_KEY,
        *[
            f"next_source.{name}"
            for name in ("supply_type", *_PURCHASE_LINE_KEY, "supply_date")
        ],
        (col("end") - greatest("next_line.start", "next_source.start"))
        .cast(TOTAL_TYPE)
        .alias("pegged_qty"),
    )
    # When a demand and a supply interval end at the same point, the one scanned first yields an empty overlap.
    pegged = overlaps.filter("pegged_qty > 0")

    supply_totals = supply.groupBy(*MATERIAL_PLANT_KEY).agg(
        F.max("level").cast(TOTAL_TYPE).alias("supplied")
    )
    shortfall = (
        least("qty", col("level") - zero_if_null("supplied"))
        .cast(TOTAL_TYPE)
        .alias("pegged_qty")
    )
    uncovered = (
        lookup(demand, supply_totals, MATERIAL_PLANT_KEY)
        .select(*SALES_LINE_KEY, *MATERIAL_PLANT_KEY, shortfall)
        .filter("pegged_qty > 0")
    )
    return union_by_name(
        [pegged, uncovered.withColumn("supply_type", lit("uncovered"))]
    )


def _with_cumulative_qty(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add the running sum of ``qty`` as ``level``. The input is materialized so upstream joins run only once."""
    materialized = materialize(df)
    return running_sum(
        materialized,
        MATERIAL_PLANT_KEY,
        order,
        "qty",
        "level",
        sliced=has_hot_key(materialized, MATERIAL_PLANT_KEY),
    )
