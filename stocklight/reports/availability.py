"""Stock availability rollups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    rtrim,
)

from stocklight.functions.codes import level2_code
from stocklight.functions.quantities import WHOLE_TOTAL_TYPE, sum_as_type
from stocklight.models.products import chosen_hierarchy

# Rollup level labels, indexed by Spark's grouping ID.
_ROLLUP_LEVELS = ["plant_group", "plant", "group", "all"]


def build_availability_rollup(
    balance: DataFrame, products: DataFrame, sales_delivery: DataFrame
) -> DataFrame:
    """Aggregate the stock balance by plant and level-2 group, with subtotals and a grand total, always per unit."""
    known_materials = products.select(rtrim("product").alias("material")).distinct()
    hierarchies = known_materials.join(chosen_hierarchy(sales_delivery), "material")
    enriched_balance = balance.join(hierarchies, "material", "left").withColumn(
        "level2_code", level2_code("product_hierarchy")
    )
    unit, plant, group = keys = ["material_base_unit", "plant", "level2_code"]
    totals = enriched_balance.groupingSets(
        [keys, [unit, plant], [unit, group], [unit]], *keys
    ).agg(
        get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("rollup_level"),
        count_distinct("material").alias("material_count"),
        count_if(col("atp_with_po") < 0).alias("short_rows"),
        sum_as_type("total_on_hand", WHOLE_TOTAL_TYPE).alias("total_on_hand"),
        sum_as_type("cum_atp").alias("cum_atp"),
        sum_as_type("atp_with_po").alias("atp_with_po"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)
