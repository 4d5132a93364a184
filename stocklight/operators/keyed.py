"""Select and replace rows by key. All key matching is null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from stocklight.operators.columns import column
from stocklight.operators.joins import lookup
from stocklight.storage import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order`` value for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based ``rank`` column.

    Spark pushes limits of up to 1,000 down to each input partition, so only candidate rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def paginate_by_keyset(
    df: DataFrame, keys: Sequence[str], cursor: Sequence[str], page_size: int
) -> DataFrame:
    """Return the first ``page_size`` distinct rows whose ``keys`` sort after ``cursor``, with a 1-based ``row_no``.

    An empty cursor returns the first page. A single shuffle-free top-N pass usually finds enough keys; all remaining
    rows are deduplicated only if that pass contains too many duplicates. The row number window covers only the page.
    """
    is_after_cursor = lit(not cursor)
    for key, value in reversed(list(zip(keys, cursor))):
        is_after_cursor = (col(key) > value) | ((col(key) == value) & is_after_cursor)
    remaining = df.filter(is_after_cursor)
    top_rows = materialize(remaining.orderBy(*keys).limit(2 * page_size))
    row_count, distinct_key_count = top_rows.agg(
        count("*"), count_distinct(struct(*keys))
    ).first()
    candidates = (
        top_rows
        if row_count < 2 * page_size or distinct_key_count > page_size
        else remaining
    )
    page = candidates.distinct().orderBy(*keys).limit(page_size)
    return page.select(row_number().over(Window.orderBy(*keys)).alias("row_no"), "*")


def replace_groups(
    current: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by group: drop all rows of ``current`` whose key is in ``replacements``, then append ``replacements``."""
    return lookup(
        current, replacements.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(replacements)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Aggregate instead of using a window, so each task reduces a hot key to one row before the shuffle.
    values = struct(*[column(name) for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(agg_func(values, struct(*order)).alias("_picked"))
    return selected.select(*keys, "_picked.*").select(*map(column, df.columns))
