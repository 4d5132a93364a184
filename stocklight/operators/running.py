"""Skew-resistant running aggregates and exact medians that spread large groups across tasks.

Range partitioning a group into slices costs an extra shuffle. If most groups are small, pass a predicate on the keys,
such as ``has_hot_key``, as ``sliced``: non-matching groups are then scanned without being split. The predicate must
never be null, and does not affect the result.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    spark_partition_id,
)

from stocklight.operators.joins import lookup
from stocklight.storage import materialize

SortOrder = Sequence[Column | str]
ColumnNames = str | Sequence[str]

_UNSLICED = -1


def running_sum(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: str,
    name: str,
    sliced: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per key, including the current row."""
    return _prefix_scan(
        frame,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda a, b: coalesce(a + b, a, b),
        True,
        sliced,
    )


def running_min(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: ColumnNames,
    name: ColumnNames,
    inclusive: bool = True,
    sliced: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the running minimum of ``value`` per key, including the current row if ``inclusive``.

    Pass equal-length sequences as ``value`` and ``name`` to compute several columns in one scan.
    """
    return _prefix_scan(
        frame, keys, order, value, name, F.min, least, inclusive, sliced
    )


def running_max(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: str,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name`` with the running maximum of ``value`` per key, including the current row if ``inclusive``."""
    return _prefix_scan(frame, keys, order, value, name, F.max, greatest, inclusive)


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str, name: str
) -> DataFrame:
    """Return the exact median of ``value`` per key as ``name``, using ``weight`` as each value's frequency.

    For an even count, the median is the mean of the two middle values. The output ``weight`` is the total per key.
    """
    cumulative = running_sum(
        histogram.select(*keys, value, weight), keys, [value], weight, "_through"
    )
    totals = cumulative.groupBy(*keys).agg(F.max("_through").alias("_size"))
    cum_weight = col("_through")
    total_weight = col("_size")
    median_rows = lookup(cumulative, totals, keys, "inner").filter(
        (2 * cum_weight >= total_weight)
        & (2 * (cum_weight - col(weight)) <= total_weight)
    )
    return median_rows.groupBy(*keys).agg(
        ((F.min(value) + F.max(value)) / 2).alias(name),
        F.max(total_weight).alias(weight),
    )


def _prefix_scan(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: ColumnNames,
    name: ColumnNames,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
    inclusive: bool,
    sliced: Column | None = None,
) -> DataFrame:
    """Compute running aggregates with a two-level prefix scan.

    Range partitioning splits the sorted rows into similarly sized slices, so a large group can span several. Each
    slice is scanned independently, then combined with the group's aggregate from preceding slices. The local scan is
    materialized because partition boundaries are sampled and must be identical for both levels.
    """
    output_to_input = (
        {name: value} if isinstance(name, str) else dict(zip(name, value, strict=True))
    )
    sliced = lit(True) if sliced is None else sliced
    sliced_rows = (
        frame.filter(sliced)
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    unsliced_rows = frame.filter(~sliced).withColumn("_slice", lit(_UNSLICED))

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    scan_exprs = {
        output_col: agg_func(input_col).over(running_window)
        for output_col, input_col in output_to_input.items()
    }
    is_last = lead("_slice").over(slice_window).isNull()
    scanned = materialize(
        sliced_rows.union(unsliced_rows).withColumns(scan_exprs | {"_is_last": is_last})
    )

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = {
        f"_carried_{output_col}": (
            col(output_col)
            if inclusive
            else combine_func(col(output_col), col(input_col))
        )
        for output_col, input_col in output_to_input.items()
    }
    carried_totals = (
        scanned.filter(col("_is_last") & (col("_slice") > _UNSLICED))
        .withColumns(slice_totals)
        .select(
            *keys,
            "_slice",
            *[
                agg_func(total_col).over(carry_window).alias(total_col)
                for total_col in slice_totals
            ],
        )
        .filter(reduce(or_, map(isnotnull, slice_totals)))
    )
    # Only a slice's first group can continue from a preceding slice, so the broadcast has at most one row per slice.
    joined = lookup(scanned, broadcast(carried_totals), [*keys, "_slice"])
    output_exprs = {
        output_col: combine_func(col(output_col), col(f"_carried_{output_col}"))
        for output_col in output_to_input
    }
    return joined.withColumns(output_exprs).drop("_slice", "_is_last", *slice_totals)
