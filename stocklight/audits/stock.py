"""Checks for stock that the inventory model reallocates or excludes, and reconciliations against other sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from stocklight.functions.codes import is_blank, all_non_blank
from stocklight.functions.quantities import (
    TOTAL_TYPE,
    WHOLE_TOTAL_TYPE,
    zero_if_null,
    sum_as_type,
    sum_or_zero,
)
from stocklight.models import MATERIAL_PLANT_KEY, LOCATION_KEY
from stocklight.models.inventory import (
    INBOUND,
    ON_HAND_TYPES,
    STOCK_MEASURES,
    STOCK_QUANTITY,
    aggregate_located_stock,
    stock_rows,
    with_inbound_target,
)
from stocklight.models.purchasing import (
    IN_TRANSIT_STATUSES,
    PURCHASE_ITEM_KEY,
    normalize_delivery_items,
)
from stocklight.models.sales import (
    SALES_ITEM_KEY,
    OPEN_QUANTITY,
    get_item_locations,
    aggregate_schedule_lines,
)
from stocklight.operators.joins import lookup, union_by_name
from stocklight.sources.entities import STOCK


def audit_inbound_reallocation(stock: DataFrame) -> DataFrame:
    """Report each unlocated inbound stock pool's ``outcome``: moved to one row, duplicated across several, or lost."""
    inbound_qty = F.sum(when(col("stock_type") == INBOUND, zero_if_null("units")))
    grouped = (
        stock_rows(stock)
        .dropna(subset=MATERIAL_PLANT_KEY)
        .groupBy(*LOCATION_KEY, "material_base_unit")
    )
    credited_rows = col("credited_rows")
    return (
        with_inbound_target(grouped.agg(inbound_qty.alias("inbound")), col("inbound"))
        .filter(isnotnull("pool_qty"))
        .withColumn("pool_qty", col("pool_qty").cast(WHOLE_TOTAL_TYPE))
        .groupBy(*MATERIAL_PLANT_KEY, "pool_qty", "located_rows", "target_location")
        .agg(
            count_if(col("storage_location") == col("target_location")).alias(
                "credited_rows"
            )
        )
        .withColumn(
            "outcome",
            when(credited_rows == 0, "lost")
            .when(credited_rows == 1, "moved")
            .otherwise("multiplied"),
        )
    )


def reconcile_stock_totals(stock: DataFrame) -> DataFrame:
    """Break down the source total plus rounding into on-hand stock and excluded categories, per plant and unit."""
    stock_type = col("stock_type")
    category = (
        when(is_blank("storage_location"), "unlocated_qty")
        .when(stock_type.isin(*ON_HAND_TYPES), "on_hand_qty")
        .when(stock_type.isin(*STOCK_MEASURES), "other_bucket_qty")
        .otherwise("unlisted_type_qty")
    )
    categories = (
        "unlocated_qty",
        "on_hand_qty",
        "other_bucket_qty",
        "unlisted_type_qty",
    )
    return (
        stock_rows(stock)
        .withColumn("part", category)
        .groupBy("plant", "material_base_unit")
        .agg(
            sum_or_zero("qty").alias("source_qty"),
            sum_or_zero(col("units") - col("qty")).alias("rounding_qty"),
            *[
                sum_or_zero(
                    when(col("part") == name, col("units")), WHOLE_TOTAL_TYPE
                ).alias(name)
                for name in categories
            ],
        )
    )


def find_unstocked_demand_supply(
    stock: DataFrame, demand: DataFrame, supply: DataFrame
) -> DataFrame:
    """Find open demand and supply that the mart omits because the location has no stock row, with the ``reason``."""
    facts = [
        demand.select(*LOCATION_KEY, col(OPEN_QUANTITY).alias("open_qty")),
        supply.select(*LOCATION_KEY, col("purchase_order_qty_atp").alias("supply_qty")),
        aggregate_located_stock(stock, LOCATION_KEY).select(
            *LOCATION_KEY, lit(True).alias("is_stocked")
        ),
    ]
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("open_qty", "supply_qty")]
    unstocked = (
        union_by_name(facts)
        .groupBy(*LOCATION_KEY)
        .agg(*sum_exprs, count("is_stocked").alias("stock_rows"))
        .filter("stock_rows = 0 AND (open_qty <> 0 OR supply_qty <> 0)")
    )
    stocked_plants = aggregate_located_stock(stock, MATERIAL_PLANT_KEY).select(
        *MATERIAL_PLANT_KEY, lit(True).alias("is_in_plant")
    )
    reason = (
        when(~all_non_blank(*MATERIAL_PLANT_KEY), "blank_key")
        .when(is_blank("storage_location"), "blank_location")
        .when(col("is_in_plant"), "other_location")
        .otherwise("not_stocked")
    )
    return lookup(unstocked, stocked_plants, MATERIAL_PLANT_KEY).select(
        *LOCATION_KEY, "open_qty", "supply_qty", reason.alias("reason")
    )


def find_unit_mismatches(
    inventory: DataFrame, items: DataFrame, schedule_lines: DataFrame
) -> DataFrame:
    """Find mart rows that deduct open demand in a different unit than the stock, reported as ``foreign_open_qty``.

    The mart joins demand on the location key alone, without unit conversion, so these rows mix units. Duplicate rows
    are counted each time, as in the mart.
    """
    order_unit = col("requested_quantity_unit")
    open_qty = col("open_qty")
    demand = (
        get_item_locations(items, "requested_quantity_unit")
        .join(
            aggregate_schedule_lines(schedule_lines).filter(col(OPEN_QUANTITY) != 0),
            SALES_ITEM_KEY,
        )
        .groupBy(*LOCATION_KEY, order_unit)
        .agg(sum_as_type(col(OPEN_QUANTITY) * col("item_copies")).alias("open_qty"))
    )
    mismatched_qty = when(~order_unit.eqNullSafe(col("material_base_unit")), open_qty)
    return (
        inventory.join(demand, LOCATION_KEY)
        .groupBy(*LOCATION_KEY, "material_base_unit")
        .agg(
            sum_as_type(open_qty).alias("open_qty"),
            sum_as_type(mismatched_qty).alias("foreign_open_qty"),
        )
        .filter(col("foreign_open_qty") != 0)
    )


def diff_stock_snapshot(stock: DataFrame, readings: DataFrame) -> DataFrame:
    """Return added, removed and changed stock rows for the materials and plants present in ``readings``."""
    keys = [*LOCATION_KEY, "inventory_stock_type", "material_base_unit"]
    new_stock = STOCK.normalize(readings).select(
        *keys, zero_if_null(STOCK_QUANTITY).alias("new_qty")
    )
    old_stock = STOCK.normalize(stock).select(
        *keys, zero_if_null(STOCK_QUANTITY).alias("old_qty")
    )
    matched_old_stock = lookup(
        old_stock,
        new_stock.select(*MATERIAL_PLANT_KEY).distinct(),
        MATERIAL_PLANT_KEY,
        "left_semi",
    )
    old_qty = col("old_qty")
    new_qty = col("new_qty")
    change_type = (
        when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        union_by_name([matched_old_stock, new_stock])
        .groupBy(*keys)
        .agg(
            sum_as_type(old_qty).alias("old_qty"), sum_as_type(new_qty).alias("new_qty")
        )
        .filter(~old_qty.eqNullSafe(new_qty))
        .withColumns(
            {
                "delta_qty": (zero_if_null(new_qty) - zero_if_null(old_qty)).cast(
                    TOTAL_TYPE
                ),
                "change_type": change_type,
            }
        )
    )


def find_inbound_mismatches(stock: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find materials and plants whose inbound stock differs from deliveries announced but not yet fully received."""
    inbound = (
        stock_rows(stock)
        .filter(col("stock_type") == INBOUND)
        .select(*MATERIAL_PLANT_KEY, "qty")
    )
    in_transit = (
        normalize_delivery_items(deliveries)
        .filter(col("status").isin(*IN_TRANSIT_STATUSES))
        .drop(*PURCHASE_ITEM_KEY)
        .distinct()
    )
    return (
        union_by_name([inbound, in_transit])
        .filter(all_non_blank(*MATERIAL_PLANT_KEY))
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(
            sum_or_zero("qty").alias("stock_inbound_qty"),
            sum_or_zero("delivery_qty").alias("announced_qty"),
            (sum_or_zero("qty") - sum_or_zero("delivery_qty"))
            .cast(TOTAL_TYPE)
            .alias("difference_qty"),
            F.min("arrival_date").alias("earliest_arrival"),
        )
        .filter(col("difference_qty") != 0)
    )
