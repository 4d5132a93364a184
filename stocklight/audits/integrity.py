"""Primary and foreign key checks for the staging tables. The source does not enforce these constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from stocklight.functions.quantities import zero_if_null
from stocklight.operators.columns import quote_identifier
from stocklight.operators.joins import union_by_name


class ForeignKey(NamedTuple):
    child_table: str
    child_columns: Sequence[str]
    parent_table: str
    parent_columns: Sequence[str]


_SALES_ITEM_KEY = ("sales_order", "sales_order_item")
_PURCHASE_ITEM_KEY = ("purchase_order", "purchase_order_item")
_SCHEDULED_ITEM_KEY = ("purchasing_document", "purchasing_document_item")
_DELIVERED_ITEM_KEY = ("reference_sd_document", "reference_sd_document_item")

STAGING_FOREIGN_KEYS = (
    ForeignKey("plant_stock", ["material"], "products", ["product"]),
    ForeignKey("sales_order_items", ["material"], "products", ["product"]),
    ForeignKey("purchase_order_items", ["material"], "products", ["product"]),
    ForeignKey("sales_order_items", ["sales_order"], "sales_orders", ["sales_order"]),
    ForeignKey(
        "sales_schedule_lines", _SALES_ITEM_KEY, "sales_order_items", _SALES_ITEM_KEY
    ),
    ForeignKey(
        "purchase_schedule_lines",
        _SCHEDULED_ITEM_KEY,
        "purchase_order_items",
        _PURCHASE_ITEM_KEY,
    ),
    ForeignKey(
        "inbound_delivery_items",
        _DELIVERED_ITEM_KEY,
        "purchase_order_items",
        _PURCHASE_ITEM_KEY,
    ),
)


def check_key_uniqueness(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count total rows, null-key rows, and distinct, duplicate and conflicting keys per table.

    Rows with the same key conflict if their non-key columns differ. Conflicts are detected with a 64-bit hash, so
    the only large shuffle carries keys instead of full rows.
    """

    def hash_rows(name: str) -> DataFrame:
        value_columns = [
            quote_identifier(column)
            for column in tables[name].columns
            if column not in keys[name]
        ]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_args = ", ".join(
            ["0", *value_columns, *(f"{column} IS NULL" for column in value_columns)]
        )
        return tables[name].select(
            lit(name).alias("table_name"),
            _build_nullable_key(keys[name], "{} IS NULL").alias("key"),
            expr(f"xxhash64({hash_args})").alias("fingerprint"),
        )

    key_stats = (
        union_by_name(map(hash_rows, tables))
        .groupBy("table_name", "key")
        .agg(
            count("*").alias("rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicts"),
        )
    )
    has_key = isnotnull("key")
    row_count = col("rows")
    return (
        _pad_groups(key_stats, "table_name", list(tables))
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(when(~has_key, row_count))).alias("null_key_rows"),
            count("key").alias("distinct_keys"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            count_if(has_key & col("conflicts")).alias("conflicting_keys"),
        )
        .withColumn("is_unique", col("distinct_keys") == col("row_count"))
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = STAGING_FOREIGN_KEYS,
) -> DataFrame:
    """Count child rows, blank references and orphans for each foreign key.

    Uses a union and aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """

    def select_keys(
        fk_index: int, table: str, columns: Sequence[str], is_child: bool
    ) -> DataFrame:
        key = _build_nullable_key(columns, "coalesce(rtrim({}), '') = ''")
        return (
            tables[table]
            .select(lit(fk_index), key, lit(is_child))
            .toDF("link", "key", "is_child")
        )

    key_dfs = [
        select_keys(i, fk.child_table, fk.child_columns, True)
        for i, fk in enumerate(foreign_keys)
    ]
    key_dfs += [
        select_keys(i, fk.parent_table, fk.parent_columns, False)
        for i, fk in enumerate(foreign_keys)
    ]
    key_stats = (
        union_by_name(key_dfs)
        .groupBy("link", "key")
        .agg(
            count_if("is_child").alias("rows"),
            bool_and("is_child").alias("lacks_parent"),
        )
    )
    is_orphan = isnotnull("key") & col("lacks_parent")
    row_count = col("rows")
    counts = (
        _pad_groups(key_stats, "link", list(range(len(foreign_keys))))
        .groupBy("link")
        .agg(
            zero_if_null(F.sum(row_count)).alias("child_rows"),
            zero_if_null(F.sum(when(isnull("key"), row_count))).alias("blank_rows"),
            zero_if_null(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    return counts.select(
        get(lit([fk.child_table for fk in foreign_keys]), "link").alias("child_table"),
        get(lit([fk.parent_table for fk in foreign_keys]), "link").alias(
            "parent_table"
        ),
        *counts.columns[1:],
    )


def _build_nullable_key(columns: Sequence[str], missing_template: str) -> Column:
    """Build an array of the right-trimmed columns, or null if any matches the SQL predicate ``missing_template``."""
    quoted_names = [quote_identifier(name) for name in columns]
    any_missing = " OR ".join(missing_template.format(name) for name in quoted_names)
    return expr(
        f"if({any_missing}, NULL, array({', '.join(f'rtrim({name})' for name in quoted_names)}))"
    )


def _pad_groups(df: DataFrame, column: str, groups: list) -> DataFrame:
    """Add a null placeholder row per group so that empty tables still appear in the result."""
    return union_by_name([df, df.sparkSession.tvf.explode(lit(groups)).toDF(column)])
