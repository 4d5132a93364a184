"""Product dimension and product hierarchy models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    when,
)

from stocklight.functions.codes import level2_code
from stocklight.operators.joins import lookup
from stocklight.sources.entities import (
    PRODUCT,
    PRODUCT_DESCRIPTION,
    PRODUCT_SALES_DELIVERY,
)
from stocklight.sources.hierarchy import LEVEL2_CODE, LEVEL2_NAME

DEFAULT_LANGUAGE = "EN"
_DIGITS_PER_LEVEL = 3


def product_variants(products: DataFrame) -> DataFrame:
    """Return the distinct group and type combinations of each material, normally one row per material."""
    variants = PRODUCT.normalize(products).selectExpr(
        "product AS material", "product_group AS material_group_code", "product_type"
    )
    return variants.distinct()


def filter_descriptions_by_language(
    descriptions: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return the product descriptions in the given language, including duplicates."""
    filtered = PRODUCT_DESCRIPTION.normalize(descriptions).filter(
        col("language_code") == language
    )
    return filtered.selectExpr("product AS material", "product_description")


def chosen_hierarchy(sales_delivery: DataFrame) -> DataFrame:
    """Select one hierarchy code per material, using the smallest non-empty code if sales organizations differ."""
    code = col("product_hierarchy")
    return (
        PRODUCT_SALES_DELIVERY.normalize(sales_delivery)
        .groupBy(col("product").alias("material"))
        .agg(
            coalesce(F.min(when(code != "", code)), F.min(code)).alias(
                "product_hierarchy"
            )
        )
    )


def with_level2_names(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join ``mapping`` on the level-2 code of ``product_hierarchy``, keeping all matches."""
    with_code = df.withColumn(LEVEL2_CODE, level2_code("product_hierarchy"))
    return lookup(with_code, mapping.filter(isnotnull(LEVEL2_CODE)), [LEVEL2_CODE])


def build_product_dimension(
    products: DataFrame,
    descriptions: DataFrame,
    sales_delivery: DataFrame,
    mapping: DataFrame,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Build the product dimension with description, group, type, hierarchy code and level-2 name.

    Master data conflicts are not resolved: two descriptions, or two names for one code, produce two rows.
    """
    enriched = (
        product_variants(products)
        .join(chosen_hierarchy(sales_delivery), "material", "left")
        .join(
            filter_descriptions_by_language(descriptions, language), "material", "left"
        )
    )
    return with_level2_names(enriched, mapping).select(
        "material",
        "product_description",
        "material_group_code",
        "product_type",
        "product_hierarchy",
        LEVEL2_NAME,
    )


def build_hierarchy_tree(
    hierarchy: DataFrame, products: DataFrame, sales_delivery: DataFrame
) -> DataFrame:
    """Return the distinct nodes of the hierarchy file with their ``parent_code`` and subtree ``material_count``."""
    levels = (2, 3, 4)
    node_exprs = [
        f"struct({n}, PH{n}Number, PH{n}Name, {f'PH{n - 1}Number' if n > 2 else 'NULL'})"
        for n in levels
    ]
    node_type = (
        "struct<hierarchy_level: int, code: string, name: string, parent_code: string>"
    )
    tree = hierarchy.select(
        inline(array(*[F.expr(expr).cast(node_type) for expr in node_exprs]))
    )

    material_hierarchy = chosen_hierarchy(sales_delivery).join(
        product_variants(products), "material", "left_semi"
    )
    code = left("product_hierarchy", _DIGITS_PER_LEVEL * col("hierarchy_level")).alias(
        "code"
    )
    by_level = material_hierarchy.withColumn(
        "hierarchy_level", explode(lit(list(levels)))
    )
    counts = by_level.groupBy("hierarchy_level", code).agg(
        count("*").alias("material_count")
    )
    with_counts = (
        tree.dropna(subset="code")
        .distinct()
        .join(counts, ["hierarchy_level", "code"], "left")
    )
    return with_counts.fillna({"material_count": 0})
