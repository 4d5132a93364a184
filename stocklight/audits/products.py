"""Checks for missing and conflicting product master data and its impact on the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by, struct

from stocklight.functions.codes import all_non_blank, level2_code
from stocklight.functions.quantities import WHOLE_TOTAL_TYPE, zero_if_null
from stocklight.models.products import (
    chosen_hierarchy,
    filter_descriptions_by_language,
    product_variants,
    with_level2_names,
)
from stocklight.sources.entities import PRODUCT_SALES_DELIVERY
from stocklight.sources.hierarchy import LEVEL2_CODE, LEVEL2_NAME


def check_hierarchy_coverage(product_dimension: DataFrame) -> DataFrame:
    """Count materials per level-2 code and name in the product dimension. A null name indicates an unmapped code."""
    grouped = product_dimension.groupBy(
        level2_code("product_hierarchy").alias("level2_code"), LEVEL2_NAME
    )
    return grouped.agg(count_distinct("material").alias("material_count"))


def find_hierarchy_conflicts(sales_delivery: DataFrame) -> DataFrame:
    """Find products with multiple hierarchy codes, reporting the model's choice and the one most sales channels use."""
    code = col("product_hierarchy")
    channel_counts = (
        PRODUCT_SALES_DELIVERY.normalize(sales_delivery)
        .filter(all_non_blank(code))
        .groupBy("product", code)
        .agg(
            count_distinct(
                struct("product_sales_org", "product_distribution_chnl")
            ).alias("channels")
        )
    )
    products = channel_counts.groupBy("product").agg(
        count("*").alias("hierarchy_count"),
        count_distinct(level2_code(code)).alias("level2_count"),
        F.min(code).alias("chosen_hierarchy"),
        min_by(code, struct(-col("channels"), code)).alias("majority_hierarchy"),
    )
    return products.filter(col("hierarchy_count") > 1)


def find_mart_fanout(
    products: DataFrame,
    descriptions: DataFrame,
    sales_delivery: DataFrame,
    mapping: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Find materials with join fan-out in the mart, reporting the factor, its causes and the overstated stock.

    The factor is the product of the per-table row counts, so the duplicated rows are never materialized.
    """
    factor_columns = ["product_variants", "description_rows", "hierarchy_names"]
    variant_counts = (
        product_variants(products)
        .groupBy("material")
        .agg(count("*").alias("product_variants"))
    )
    description_counts = (
        filter_descriptions_by_language(descriptions)
        .groupBy("material")
        .agg(count("*").alias("description_rows"))
    )
    name_counts = mapping.groupBy(LEVEL2_CODE).agg(count("*").alias("hierarchy_names"))
    stock_totals = inventory.groupBy("material").agg(
        count("*").alias("rows"), F.sum("total_on_hand").alias("on_hand")
    )

    materials = variant_counts.join(description_counts, "material", "left").join(
        stock_totals, "material", "left"
    )
    fanout = (
        with_level2_names(
            materials.join(chosen_hierarchy(sales_delivery), "material", "left"),
            name_counts,
        )
        .fillna(1, factor_columns)
        .withColumn("factor", expr(" * ".join(factor_columns)))
    )
    extra_copies = col("factor") - 1
    return fanout.filter(extra_copies > 0).select(
        "material",
        "factor",
        *factor_columns,
        (extra_copies * zero_if_null("rows")).alias("extra_rows"),
        (extra_copies * zero_if_null("on_hand"))
        .cast(WHOLE_TOTAL_TYPE)
        .alias("overstated_on_hand"),
    )
