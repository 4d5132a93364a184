"""Planning segments: k-means on how often, in what size and how recently each material is ordered.

Planners need the same segments from the same data. MLlib's k-means draws its starting points per partition, so its
result changes with the cluster. Here the starting points come from a coarse grid of bounded size, the passes over
the materials are plain aggregations, and all sums are exact decimals.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    struct,
)

from stocklight.functions.dates import days_before
from stocklight.functions.quantities import zero_if_null
from stocklight.models.sales import filter_created_before, get_ordered_items
from stocklight.storage import materialize

NUM_SEGMENTS = 5
MEASURES = ("item_count", "mean_qty", "idle_days")

_FEATURE_COLUMNS = [f"{name}_score" for name in MEASURES]
_EXACT_DECIMAL_TYPE = "decimal(14,8)"
# Cells are a quarter of a standard deviation wide and reach four either way, so there are at most 33**3 of them.
_CELLS_PER_DEVIATION, _OUTERMOST_CELL = 4, 16
_STARTS, _MAX_PASSES = 8, 1_000
# Refinement stops once at most this share of the materials would still change segment.
_CONVERGENCE_TOLERANCE = 0.005


def order_profiles(
    orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Per material ordered before ``as_of``: ``item_count``, ``mean_qty`` and ``idle_days`` since the last order."""
    return (
        get_ordered_items(filter_created_before(orders, as_of), items)
        .groupBy("material")
        .agg(
            count("*"),
            F.sum("qty").cast("double") / count("*"),
            days_before(F.max("order_day"), as_of),
        )
        .toDF("material", *MEASURES)
    )


def segment_materials(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each material's ``segment``, found on the standardized logarithms of its measures."""
    points = _standardize(profiles)
    edge = lit(_OUTERMOST_CELL)
    cell = [
        least(greatest(floor(col(axis) * _CELLS_PER_DEVIATION), -edge), edge)
        for axis in _FEATURE_COLUMNS
    ]
    _, sizes, sums = _collect_group_sums(points, cell)
    if not len(sizes):
        return profiles.withColumn("segment", lit(0))
    centres = _refine_centroids(points, _init_centroids(sizes, sums, segments))
    return points.select(*profiles.columns, _nearest_centroid(centres).alias("segment"))


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Each segment's size and its centre, turned back from logarithms into the units of the measures."""
    centre = [expm1(avg(log1p(name))).alias(name) for name in MEASURES]
    return segmented.groupBy("segment").agg(count("*").alias("materials"), *centre)


def _standardize(profiles: DataFrame) -> DataFrame:
    stored = materialize(profiles)
    logs = [log1p(name).cast(_EXACT_DECIMAL_TYPE) for name in MEASURES]
    moments = stored.agg(
        *[struct(zero_if_null(avg(log)), zero_if_null(avg(log * log))) for log in logs]
    ).first()
    scores = {}
    for name, axis, (mean, mean_square) in zip(MEASURES, _FEATURE_COLUMNS, moments):
        variance = float(mean_square - mean * mean)
        scores[axis] = (
            (log1p(name) - float(mean)) / variance**0.5 if variance > 0 else lit(0.0)
        )
    return stored.withColumns(scores)


def _collect_group_sums(
    points: DataFrame, keys: list[Column]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, size and coordinate sums of each group, in key order. The keys must have few possible values."""
    rows = (
        points.groupBy(*keys)
        .agg(
            count("*"),
            *[F.sum(col(axis).cast(_EXACT_DECIMAL_TYPE)) for axis in _FEATURE_COLUMNS],
        )
        .collect()
    )
    table = np.array(sorted(rows), dtype=float).reshape(
        -1, len(keys) + 1 + len(_FEATURE_COLUMNS)
    )
    return table[:, : len(keys)], table[:, len(keys)], table[:, len(keys) + 1 :]


def _nearest_centroid(centres: np.ndarray) -> Column:
    squares = [
        [
            f"pow({axis} - ({value!r}D), 2)"
            for axis, value in zip(_FEATURE_COLUMNS, centre)
        ]
        for centre in centres.tolist()
    ]
    distances = array(*[expr(" + ".join(terms)) for terms in squares])
    return array_position(distances, array_min(distances)).cast("int") - 1


def _init_centroids(sizes: np.ndarray, sums: np.ndarray, segments: int) -> np.ndarray:
    """The best of several weighted k-means runs on the grid's cells, from seeded k-means++ starts."""
    cells = sums / sizes[:, None]
    random = np.random.default_rng(0)

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run() -> np.ndarray:
        centres, odds = cells[:0], sizes
        while len(centres) < segments and odds.any():
            centres = np.vstack([centres, random.choice(cells, p=odds / odds.sum())])
            odds = sizes * distances(centres).min(axis=1)
        for _ in range(_MAX_PASSES):
            previous = centres
            centres = _update_centroids(
                centres, distances(centres).argmin(axis=1), sizes, sums
            )
            if np.array_equal(previous, centres):
                return centres
        raise RuntimeError(
            f"The starting centres did not settle in {_MAX_PASSES} passes."
        )

    best = min(
        (run() for _ in range(_STARTS)),
        key=lambda centres: sizes @ distances(centres).min(axis=1),
    )
    return np.array(sorted(best.tolist()))


def _refine_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Lloyd's passes over all materials, until the segments' own means would keep nearly all of them in place."""
    previous = centres
    for _ in range(_MAX_PASSES):
        moves, sizes, sums = _collect_group_sums(
            points,
            [
                _nearest_centroid(previous).alias("before"),
                _nearest_centroid(centres).alias("after"),
            ],
        )
        before, after = moves.T
        if (
            previous is not centres
            and sizes[before != after].sum() <= _CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            return previous
        previous = centres
        centres = _update_centroids(centres, after, sizes, sums)
    raise RuntimeError(f"The segments did not settle in {_MAX_PASSES} passes.")


def _update_centroids(
    centres: np.ndarray, labels: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Move each centre to the mean of its members; one without members stays."""
    members = [labels == segment for segment in range(len(centres))]
    return np.array(
        [
            sums[m].sum(axis=0) / sizes[m].sum() if m.any() else old
            for m, old in zip(members, centres)
        ]
    )
