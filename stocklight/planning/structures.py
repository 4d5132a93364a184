"""Product replacement chains and sales order kit hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, struct

from stocklight.functions.codes import all_non_blank
from stocklight.functions.quantities import TOTAL_TYPE, zero_if_null
from stocklight.models.sales import SALES_ITEM_KEY
from stocklight.operators.graphs import connected_components, trace_roots
from stocklight.operators.joins import skew_join, lookup
from stocklight.sources.entities import PRODUCT, SALES_ITEM
from stocklight.storage import materialize

NO_PARENT_ITEM = "000000"


def trace_product_succession(products: DataFrame) -> DataFrame:
    """Return each product's predecessor, original product and depth in the replacement chain.

    Old IDs that match no product are ignored. If a product has several valid old IDs, the smallest is used.
    """
    product_ids = PRODUCT.normalize(products).select("product").distinct()
    links = lookup(
        _get_replacement_links(products),
        product_ids.toDF("product_old_id"),
        ["product_old_id"],
        "left_semi",
    )
    predecessors = links.groupBy("product").agg(F.min("product_old_id"))
    nodes = materialize(
        product_ids.join(predecessors, "product", "left").toDF("node", "parent")
    )
    return nodes.join(trace_roots(nodes), "node").selectExpr(
        "node AS product",
        "parent AS predecessor",
        "root AS origin",
        "int(depth) AS generation",
        "root IS NULL AS reaches_loop",
    )


def find_product_families(products: DataFrame) -> DataFrame:
    """Assign a ``family_id`` to each ``material`` linked to another by old IDs, using connected components."""
    return connected_components(_get_replacement_links(products)).toDF(
        "material", "family_id"
    )


def build_kit_structure(items: DataFrame) -> DataFrame:
    """Return each sales item's root item and depth, with the count and value of the item and its descendants.

    Most items are not part of a kit, so they are split off up front and skip the hierarchy traversal.
    """
    parent_item = nullif("higher_level_item", lit(NO_PARENT_ITEM))
    amount = zero_if_null("net_amount").cast("decimal(38,3)")
    normalized = SALES_ITEM.normalize(items).select(
        *SALES_ITEM_KEY,
        parent_item.alias("parent_item"),
        amount.alias("kit_net_amount")
    )
    parent_keys = (
        normalized.select("sales_order", "parent_item")
        .dropna()
        .distinct()
        .toDF(*SALES_ITEM_KEY)
    )
    nodes = materialize(
        normalized.distinct().join(
            parent_keys.withColumn("has_parts", lit(True)), SALES_ITEM_KEY, "left"
        )
    )
    nodes = nodes.withColumns(
        {"node": struct(*SALES_ITEM_KEY), "kit_items": lit(1).cast("bigint")}
    )

    in_kit = isnotnull("has_parts") | isnotnull("parent_item")
    parent_nodes = nodes.filter("has_parts").selectExpr(
        "sales_order", "sales_order_item AS parent_item", "node AS parent"
    )
    kit_nodes = skew_join(
        nodes.filter(in_kit),
        parent_nodes,
        ["sales_order", "parent_item"],
        nodes.count(),
        "left",
    )
    rollup_cols = ["kit_items", "kit_net_amount"]
    standalone_nodes = nodes.filter(~in_kit).selectExpr(
        "node", "node AS root", "0 AS depth", *rollup_cols
    )
    return standalone_nodes.unionByName(trace_roots(kit_nodes, rollup_cols)).select(
        "node.*",
        col("root.sales_order_item").alias("top_item"),
        col("depth").cast("int"),
        "kit_items",
        col("kit_net_amount").cast(TOTAL_TYPE),
        isnull("root").alias("reaches_loop"),
    )


def _get_replacement_links(products: DataFrame) -> DataFrame:
    return (
        PRODUCT.normalize(products)
        .filter(all_non_blank("product_old_id"))
        .select("product", "product_old_id")
    )
