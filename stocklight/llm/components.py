"""Connected components of an undirected edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocklight.operators.graphs import connected_components
from stocklight.storage import MaterializedFrame, materialize

EDGES_PER_TASK = 1_000_000
_SCHEMA = "node bigint, component bigint"


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in undirected ``edges`` (two integer columns) with its smallest reachable id, ``component``.

    Each task first contracts its edges into star graphs, leaving fewer edges than nodes. If the remaining edges fit in
    one task, a second contraction gives the result; otherwise fall back to the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    with MaterializedFrame(
        edges.mapInArrow(contract_partition, _SCHEMA).filter("node != component")
    ) as star_edges:
        if star_edges.frame.count() > edges_per_task:
            return materialize(connected_components(star_edges.frame))
        return materialize(
            star_edges.frame.coalesce(1).mapInArrow(contract_partition, _SCHEMA)
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node via the undirected edges ``src[i]``-``dst[i]``."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    ).astype(np.int64)
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*np.split(node_indices, 2), len(nodes))
    return pa.record_batch({"node": nodes, "component": nodes[roots]})
