"""Time-phased available-to-promise (ATP) and allocation of supply to open order lines."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    to_date,
)

from stocklight.functions.codes import all_non_blank
from stocklight.functions.dates import start_of_day
from stocklight.functions.quantities import TOTAL_TYPE, clamp_non_negative, sum_or_zero
from stocklight.models import MATERIAL_PLANT_KEY, LOCATION_KEY
from stocklight.models.inventory import aggregate_located_stock
from stocklight.models.purchasing import (
    PURCHASE_ITEM_KEY,
    get_distinct_open_lines,
    get_open_item_locations,
    normalize_purchase_lines,
)
from stocklight.models.sales import (
    SALES_ITEM_KEY,
    SALES_LINE_KEY,
    OPEN_QUANTITY,
    get_item_locations,
    get_open_lines,
)
from stocklight.operators.joins import lookup, union_by_name
from stocklight.operators.running import running_min, running_sum
from stocklight.sources.entities import SALES_LINE


def compute_time_phased_atp(
    stock: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    purchase_items: DataFrame,
    purchase_schedule: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Project each stocked location's balance on ``as_of`` and on every later date with supply or demand.

    ``promisable_qty`` is the minimum balance from that date onward, since promising more would break a later
    commitment. Overdue and undated lines are assigned to ``as_of``. Lines are pre-aggregated by day, so each window
    partition holds only one row per date for a location.
    """
    as_of_date = start_of_day(as_of).cast("date")

    def aggregate_daily(
        schedule: DataFrame,
        item_key: list[str],
        date_col: str,
        qty_col: str,
        locations: DataFrame,
        output_col: str,
    ) -> DataFrame:
        due_date = greatest(to_date(date_col), as_of_date).alias("due_date")
        daily = (
            schedule.filter(col(qty_col) != 0)
            .groupBy(*item_key, due_date)
            .agg(F.sum(qty_col).alias("qty"))
        )
        return daily.join(locations, item_key).selectExpr(
            *LOCATION_KEY, "due_date", f"qty * item_copies AS {output_col}"
        )

    incoming = normalize_purchase_lines(purchase_schedule)
    outgoing = SALES_LINE.normalize(lines)
    movements = [
        aggregate_located_stock(stock, LOCATION_KEY).select(
            *LOCATION_KEY, as_of_date.alias("due_date"), "free_stock"
        ),
        aggregate_daily(
            incoming,
            PURCHASE_ITEM_KEY,
            "due_date",
            "expected_qty",
            get_open_item_locations(purchase_items),
            "supply_qty",
        ),
        aggregate_daily(
            outgoing,
            SALES_ITEM_KEY,
            "confirmed_delivery_date",
            OPEN_QUANTITY,
            get_item_locations(items),
            "demand_qty",
        ),
    ]
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("supply_qty", "demand_qty")]
    daily_totals = (
        union_by_name(movements)
        .groupBy(*LOCATION_KEY, "due_date")
        .agg(F.max("free_stock").alias("free_stock"), *sum_exprs)
        .filter("free_stock IS NOT NULL OR supply_qty <> 0 OR demand_qty <> 0")
    )
    running_window = Window.partitionBy(*LOCATION_KEY).orderBy("due_date")
    lookahead_window = Window.partitionBy(*LOCATION_KEY).orderBy(desc("due_date"))
    projected_qty = F.max("free_stock").over(running_window) + F.sum(
        col("supply_qty") - col("demand_qty")
    ).over(running_window)
    return (
        daily_totals.withColumn("projected_qty", projected_qty.cast(TOTAL_TYPE))
        .filter(isnotnull("projected_qty"))
        .withColumn(
            "promisable_qty",
            clamp_non_negative(F.min("projected_qty").over(lookahead_window)).cast(
                TOTAL_TYPE
            ),
        )
        .drop("free_stock")
    )


def allocate_stock(stock: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each location's free stock to open order lines by priority, then date, and backorder the shortfall.

    The stock remaining for each line is derived from a running sum of preceding demand, which avoids a loop.
    """
    demand = get_open_lines(items, lines, *LOCATION_KEY, "delivery_priority").replace(
        "", None, "delivery_priority"
    )
    allocation_order = [
        asc_nulls_last("delivery_priority"),
        asc_nulls_last("confirmed_delivery_date"),
        *SALES_LINE_KEY,
    ]
    cumulative_demand = running_sum(
        demand, LOCATION_KEY, allocation_order, "open_qty", "demand_so_far"
    )
    open_qty = col("open_qty")
    remaining_stock = clamp_non_negative(
        col("free_stock") - (col("demand_so_far") - open_qty)
    )
    allocated_qty = least(open_qty, remaining_stock)
    return lookup(
        cumulative_demand, aggregate_located_stock(stock, LOCATION_KEY), LOCATION_KEY
    ).select(
        *SALES_LINE_KEY,
        *LOCATION_KEY,
        open_qty.cast(TOTAL_TYPE),
        allocated_qty.cast(TOTAL_TYPE).alias("allocated_qty"),
        (open_qty - allocated_qty).cast(TOTAL_TYPE).alias("backorder_qty"),
    )


def build_supply_curve(
    stock: DataFrame,
    purchase_items: DataFrame,
    purchase_schedule: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Accumulate free stock and expected purchases into ``supply_so_far`` per material, plant and ``supply_date``."""
    as_of_date = start_of_day(as_of).cast("date")
    on_hand = aggregate_located_stock(stock, MATERIAL_PLANT_KEY).selectExpr(
        *MATERIAL_PLANT_KEY, "free_stock AS expected_qty"
    )
    incoming = get_distinct_open_lines(
        purchase_items, purchase_schedule, *MATERIAL_PLANT_KEY
    )
    daily_supply = (
        union_by_name([on_hand, incoming])
        .filter(col("expected_qty") > 0)
        .groupBy(
            *MATERIAL_PLANT_KEY, greatest("due_date", as_of_date).alias("supply_date")
        )
        .agg(F.sum("expected_qty").alias("qty"))
    )
    cumulative_qty = F.sum("qty").over(
        Window.partitionBy(*MATERIAL_PLANT_KEY).orderBy("supply_date")
    )
    return daily_supply.select(
        *MATERIAL_PLANT_KEY,
        "supply_date",
        cumulative_qty.cast(TOTAL_TYPE).alias("supply_so_far"),
    )


def compute_promise_dates(
    items: DataFrame, lines: DataFrame, supply: DataFrame
) -> DataFrame:
    """Find the earliest date on which supply covers each open line and all lines ahead of it by confirmed date.

    Lines are unioned with ``supply`` (from ``build_supply_curve``) and scanned by descending cumulative quantity.
    The running minimum of the supply date is then the first date that covers each line, which avoids a range join.
    """
    demand = get_open_lines(items, lines, *MATERIAL_PLANT_KEY).filter(
        all_non_blank(*MATERIAL_PLANT_KEY)
    )
    demand_order = [asc_nulls_last("confirmed_delivery_date"), *SALES_LINE_KEY]
    cumulative_demand = running_sum(
        demand, MATERIAL_PLANT_KEY, demand_order, "open_qty", "level"
    ).drop("open_qty")
    demand_and_supply = union_by_name(
        [cumulative_demand, supply.withColumnRenamed("supply_so_far", "level")]
    )
    scan_order = [desc("level"), asc_nulls_last("supply_date")]
    with_promise_dates = running_min(
        demand_and_supply, MATERIAL_PLANT_KEY, scan_order, "supply_date", "promise_date"
    )
    is_late = col("promise_date") > to_date("confirmed_delivery_date")
    return with_promise_dates.filter(isnull("supply_date")).select(
        *SALES_LINE_KEY,
        *MATERIAL_PLANT_KEY,
        col("level").cast(TOTAL_TYPE).alias("cumulative_demand"),
        "promise_date",
        coalesce(is_late, isnull("promise_date")).alias("at_risk"),
    )
