"""Skew-tolerant joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    expr,
    lit,
    rand,
    row_number,
    struct,
    xxhash64,
)

from stocklight.session import get_shuffle_partitions
from stocklight.storage import materialize

MAX_IN_LIST_IDS = 1_000
MAX_BROADCAST_IDS = 4_000_000
HOT_KEY_ROW_THRESHOLD = 100_000
MAX_HOT_KEYS = 1_000

_COUNTERS_PER_HOT_KEY = 8
_SAMPLES_PER_RANGE = 20


def lookup(
    facts: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``facts``.

    Also use this to join per-key aggregates to skewed data. Adaptive query execution splits a skewed join partition
    only if both sides come directly from a shuffle. A regular join would reuse the aggregate's partitioning and leave
    the hot key in one task; null-safe keys hash differently, which forces a reshuffle of the small side.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup_table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    row_count: int,
    how: str = "inner",
    hub_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Inner or left join a materialized ``left`` of at most ``row_count`` rows to a ``right`` with unique ``keys``.

    A key is hot if it has more than ``hub_rows`` rows in ``left``. Its match in ``right`` is broadcast to avoid
    shuffling those rows. This applies to the top ``MAX_HOT_KEYS`` keys, so any other has under ``1 / MAX_HOT_KEYS`` of
    the rows. The result equals that of a regular join, provided the key types match on both sides.
    """
    if row_count > hub_rows:
        hot_key_counts = (
            left.groupBy(xxhash64(*keys).alias("hub"))
            .count()
            .filter(col("count") > hub_rows)
        )
        if hot_hashes := [
            row.hub
            for row in hot_key_counts.orderBy(desc("count"), "hub").take(MAX_HOT_KEYS)
        ]:
            is_hot = xxhash64(*keys).isin(hot_hashes)
            hot_joined = left.filter(is_hot).join(
                broadcast(right.dropna(subset=keys).filter(is_hot)), keys, how
            )
            return left.filter(~is_hot).join(right, keys, how).union(hot_joined)
    return left.join(right, keys, how)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching up to ``MAX_HOT_KEYS`` keys that each exceed an average shuffle partition's size.

    This scans the key columns once and shuffles only a small sketch per task. Counts are approximate, so a key near
    the threshold may be classified either way, but all its rows get the same result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(struct(*keys))
    max_keys = min(num_partitions, MAX_HOT_KEYS)
    top_k = call_function(
        "approx_top_k", key_hash, lit(max_keys), lit(_COUNTERS_PER_HOT_KEY * max_keys)
    )
    row_count, top_counts = df.agg(F.count("*"), top_k).first()
    hot_hashes = [
        hash_value
        for hash_value, count in top_counts
        if count * num_partitions > row_count
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else lit(False)


def repartition_and_deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and drop duplicate rows in one shuffle. Only hot-key rows are deduplicated beforehand."""
    is_hot = has_hot_key(df, keys)
    pre_deduplicated = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    return _deduplicate_within_partitions(
        pre_deduplicated.repartition(get_shuffle_partitions(df.sparkSession), *keys),
        keys,
    )


def join_distinct(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate and inner join both sides, with one shuffle per side. The join keys must have the same types.

    Only hot-key rows are shuffled twice: they are deduplicated first so that Spark can split any remaining skew.
    """
    is_hot = has_hot_key(left.select(*keys).union(right.select(*keys)), keys)
    hot_left, hot_right = (side.filter(is_hot).distinct() for side in (left, right))
    other_left, other_right = (
        _deduplicate_within_partitions(side.filter(~is_hot).repartition(*keys), keys)
        for side in (left, right)
    )
    return other_left.join(other_right, keys).union(hot_left.join(hot_right, keys))


def exclude_ids(
    df: DataFrame,
    ids: DataFrame,
    max_in_list: int = MAX_IN_LIST_IDS,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Drop the rows matching ``ids`` (a single non-null integer column), avoiding a shuffle of wide rows if possible.

    Uses an IN filter for up to ``max_in_list`` ids, a broadcast join up to ``max_broadcast``, and a shuffle otherwise.
    """
    return _apply_id_filter(df, ids, False, max_in_list, max_broadcast)


def filter_by_ids(
    df: DataFrame,
    ids: DataFrame,
    max_in_list: int = MAX_IN_LIST_IDS,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep only the rows matching ``ids``, using the same strategy as ``exclude_ids``."""
    return _apply_id_filter(df, ids, True, max_in_list, max_broadcast)


def build_key_range_filter(df: DataFrame, key: str, num_ranges: int = 32) -> Column:
    """Build a predicate of up to ``num_ranges`` ranges covering every ``key`` value, for data skipping in sorted files.

    A random sample determines only the split points. Bounds come from all keys; tasks shuffle only their min and max.
    """
    keys = df.select(key).dropna()
    sample = sorted(
        row[key] for row in keys.orderBy(rand(0)).take(_SAMPLES_PER_RANGE * num_ranges)
    )
    split_points = (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )
    range_index = sum(
        ((col(key) >= split_point).cast("int") for split_point in split_points), lit(0)
    )
    bounds = (
        keys.groupBy(range_index.alias("_interval"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (col(key).between(low, high) for _, low, high in bounds), lit(False)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows already partitioned by ``keys``, using a sort that a join on those keys can reuse."""
    window = Window.partitionBy(*keys, *df.drop(*keys).columns).orderBy(*keys)
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def _apply_id_filter(
    df: DataFrame,
    ids: DataFrame,
    keep_matches: bool,
    max_in_list: int,
    max_broadcast: int,
) -> DataFrame:
    [id_column] = ids.columns
    id_values = [str(row[id_column]) for row in ids.take(max_in_list + 1)]
    if len(id_values) <= max_in_list:
        is_match = (
            expr(f"{id_column} IN ({', '.join(id_values)})")
            if id_values
            else lit(False)
        )
        return df.filter(is_match if keep_matches else ~is_match)
    materialized_ids = materialize(ids)
    hinted_ids = materialized_ids.hint(
        "broadcast" if materialized_ids.count() <= max_broadcast else "merge"
    )
    return df.join(hinted_ids, id_column, "left_semi" if keep_matches else "left_anti")
