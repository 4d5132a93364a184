"""Skew-resistant joins and aggregations."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 100
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    many: DataFrame,
    other: DataFrame,
    key: str,
    salt_by: str,
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``key``, salting the hot keys in ``many`` to distribute their rows across tasks.

    ``key_counts`` has one row per key with the ``count`` of its rows in ``many``, and ``salt_by`` is a column of
    ``many`` that varies within a key. Only the most frequent keys are salted, which bounds the broadcast size; any key
    beyond that limit has less than ``1 / MAX_SALTED_KEYS`` of the rows. The result is the same as an unsalted join.
    """
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_SALTED_KEYS)
    )
    required_salts = least(
        ceil(col("count") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(many.sparkSession)),
    )
    salts = broadcast(hot_keys.select(key, required_salts.alias("_salts")))
    salt_count = coalesce("_salts", lit(1))
    salted_df = many.join(salts, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), salt_count)
    )
    replicated_df = other.join(salts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    many: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup_df`` if small, else salt the join. It must be materialized, with one narrow row and ``count`` per key."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return many.join(broadcast(lookup_df.drop("count")), key, how)
    return salted_join(many, lookup_df.drop("count"), key, salt_by, lookup_df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count allows, otherwise a merge join hint."""
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group across all shuffle partitions. AQE would otherwise coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
