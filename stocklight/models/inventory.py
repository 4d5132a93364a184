"""Stock by type at each storage location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from stocklight.functions.codes import all_non_blank
from stocklight.functions.quantities import (
    WHOLE_QUANTITY_TYPE,
    WHOLE_TOTAL_TYPE,
    zero_if_null,
    parse_quantity,
    sum_as_type,
    sum_or_zero,
)
from stocklight.models import MATERIAL_PLANT_KEY, LOCATION_KEY
from stocklight.sources.entities import STOCK

STOCK_QUANTITY = "matl_wrhs_stk_qty_in_matl_base_unit"
FREE, INBOUND, UNTYPED = "01", "10", "blank"

# Maps each stock type to its measure column. Other types, including the empty string, are excluded from all measures.
STOCK_MEASURES = {
    FREE: "valuate_free_stock",
    "02": "stock_in_quality_inspection",
    "04": "inventory_stock_type_04",
    "05": "inventory_stock_type_05",
    "06": "inventory_stock_type_06",
    "07": "blocked_stock",
    INBOUND: "inbound_shipping_qty",
    UNTYPED: "inventory_stock_type_blank",
}
ON_HAND_TYPES = (FREE, "02", "07")
MAIN_LOCATION_SUFFIX = "00"


def stock_rows(stock: DataFrame) -> DataFrame:
    """Return normalized stock with its ``stock_type``, exact ``qty`` and quantity rounded to whole ``units``."""
    return STOCK.normalize(
        stock.withColumn("units", parse_quantity(STOCK_QUANTITY, WHOLE_QUANTITY_TYPE))
    ).select(
        *LOCATION_KEY,
        "material_base_unit",
        coalesce("inventory_stock_type", lit(UNTYPED)).alias("stock_type"),
        col(STOCK_QUANTITY).alias("qty"),
        "units",
    )


def pivot_stock_by_type(stock: DataFrame) -> DataFrame:
    """Sum whole units per location key and base unit, with one column per stock type. Blank locations are kept."""
    stock_type = col("stock_type")
    units = col("units")
    measures = [
        sum_as_type(
            when(stock_type == code, units).otherwise(0), WHOLE_TOTAL_TYPE
        ).alias(measure)
        for code, measure in STOCK_MEASURES.items()
    ]
    return stock_rows(stock).groupBy(*LOCATION_KEY, "material_base_unit").agg(*measures)


def with_inbound_target(
    df: DataFrame, inbound_qty: Column, main_suffix: str = MAIN_LOCATION_SUFFIX
) -> DataFrame:
    """Add ``pool_qty``, the total ``inbound_qty`` with no location, and its ``target_location`` per material and plant.

    If exactly one row has a location, that is the target; otherwise it is the highest main location code, or null.
    ``df`` has one row per location key and base unit, so each window partition is bounded by one plant's locations
    regardless of how many stock rows a material has.
    """
    plant_window = Window.partitionBy(*MATERIAL_PLANT_KEY)
    has_location = all_non_blank("storage_location")
    location = when(has_location, col("storage_location"))
    located_row_count = count(location).over(plant_window)
    main_location = F.max(when(location.endswith(main_suffix), location)).over(
        plant_window
    )
    target = when(located_row_count == 1, F.max(location).over(plant_window)).otherwise(
        main_location
    )
    return df.withColumns(
        {
            "pool_qty": F.sum(when(~has_location, inbound_qty)).over(plant_window),
            "located_rows": located_row_count,
            "target_location": when(isnotnull("material") & isnotnull("plant"), target),
        }
    )


def build_inventory_position(
    stock: DataFrame, main_suffix: str = MAIN_LOCATION_SUFFIX
) -> DataFrame:
    """Return stock by type for each non-blank storage location.

    Inbound goods have no location until they arrive, so they are allocated to the most likely receiving location, on
    each of its base unit rows. If there is no such location they are dropped, like all other stock with no location.
    """
    inbound_column = STOCK_MEASURES[INBOUND]
    pivoted_df = with_inbound_target(
        pivot_stock_by_type(stock), col(inbound_column), main_suffix
    )
    allocated_qty = zero_if_null(
        when(col("storage_location") == col("target_location"), col("pool_qty"))
    )
    on_hand = sum(zero_if_null(STOCK_MEASURES[code]) for code in ON_HAND_TYPES)
    return (
        pivoted_df.filter(all_non_blank("storage_location"))
        .withColumn(
            inbound_column, (col(inbound_column) + allocated_qty).cast(WHOLE_TOTAL_TYPE)
        )
        .select(*LOCATION_KEY, "material_base_unit", *STOCK_MEASURES.values())
        .withColumn("total_on_hand", on_hand.cast(WHOLE_TOTAL_TYPE))
    )


def aggregate_located_stock(stock: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the inventory position's ``free_stock`` and ``on_hand_qty`` by ``keys``, for non-null materials and plants.

    Neither measure depends on inbound allocation, so a single aggregation is enough.
    """

    def sum_units(*stock_types: str) -> Column:
        return sum_or_zero(
            when(col("stock_type").isin(*stock_types), col("units")), WHOLE_TOTAL_TYPE
        )

    return (
        stock_rows(stock)
        .filter(
            all_non_blank("storage_location")
            & isnotnull("material")
            & isnotnull("plant")
        )
        .groupBy(*keys)
        .agg(
            sum_units(FREE).alias("free_stock"),
            sum_units(*ON_HAND_TYPES).alias("on_hand_qty"),
        )
    )
