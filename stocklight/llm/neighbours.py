"""Approximate nearest neighbour search by Euclidean distance, using one Vamana graph per shard.

Rows are hash-partitioned by id, so shards stay balanced even if the vectors are clustered or duplicated. The index is
a regular table that can be persisted. Queries are replicated to every shard in blocks, and the results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from stocklight.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from stocklight.llm.proximity_graph import GraphSettings, ProximityGraph, build_graph
from stocklight.llm.skew import repartition_and_group
from stocklight.llm.vectors import as_matrix, is_valid_embedding
from stocklight.storage import materialize

SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 32_768
SEARCH_WIDTH = 128

_SEARCH_BATCH_SIZE = 256


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index over (``vec_id``, ``embedding``) with one row per ``shard`` and ``node``, listing ``neighbours``.

    Identical vectors in a shard share a node, which lists their ``vec_ids``. Rows with a null id, or a vector that is
    null, zero or has non-finite values, are dropped. Shorter vectors are zero-padded, duplicate rows are removed, other
    columns are ignored, and an empty table produces an empty index.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(embeddings.count() / shard_rows), 1)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors = as_matrix(shard["embedding"])
        keys = np.column_stack([shard["order"].to_numpy(), vectors])
        _, first_idx, nodes, counts = np.unique(
            keys, axis=0, return_index=True, return_inverse=True, return_counts=True
        )
        graph = build_graph(
            _normalize_to_float32(vectors[first_idx], vectors[first_idx]), settings
        )
        has_edge = graph.edges >= 0
        columns = {
            "shard": shard["shard"][: len(first_idx)],
            "node": np.arange(len(first_idx)),
            "vec_ids": to_list_array(
                shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
                lengths_to_offsets(counts),
            ),
            "embedding": shard["embedding"].take(first_idx),
            "neighbours": to_list_array(
                graph.edges[has_edge].astype(np.int32),
                lengths_to_offsets(has_edge.sum(axis=1)),
            ),
            "is_entry": np.isin(np.arange(len(first_idx)), graph.entries),
        }
        return pa.table(columns)

    sharded_df = valid_df.withColumns(
        {"shard": pmod(xxhash64("vec_id"), num_shards), "order": F.hash("embedding")}
    )
    schema = "shard bigint, node bigint, vec_ids array<bigint>, embedding {}, neighbours array<int>, is_entry boolean"
    return materialize(
        repartition_and_group(sharded_df, "shard").applyInArrow(
            build_shard, schema.format(valid_df.dtypes[1][1])
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and distance as ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, and is filtered, padded and deduplicated as in ``build_index``. A query
    never matches the row with its own id. Distances are exact, in double precision, and ties go to the smaller id. A
    larger ``beam_width`` improves recall.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            results += _search_shard(
                shard.sort_by("node"), query_block, k, max(beam_width, k + 1)
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    query_blocks_df = _filter_valid_embeddings(queries).withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    )
    cogrouped = repartition_and_group(
        index.withColumn("block", _explode_range(num_blocks)), "shard", "block"
    ).cogroup(
        repartition_and_group(
            query_blocks_df.withColumn("shard", _explode_range(num_shards)),
            "shard",
            "block",
        )
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[tuple[np.ndarray, ...]]:
    """Search one shard and return (repeated query id, neighbour ids, distances) arrays for each query."""
    queries = as_matrix(query_block["embedding"])
    vectors = as_matrix(shard["embedding"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
    ids, id_offsets = flatten_lists(shard["vec_ids"].combine_chunks())
    neighbours, edge_offsets = flatten_lists(shard["neighbours"].combine_chunks())
    degrees = np.diff(edge_offsets)
    edges = np.full((len(shard), degrees.max(initial=1)), -1)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = neighbours
    graph = ProximityGraph(
        _normalize_to_float32(vectors, vectors),
        edges,
        np.flatnonzero(shard["is_entry"].to_numpy()),
    )

    results = []
    query_ids = query_block["vec_id"].to_numpy()
    normalized = _normalize_to_float32(queries, vectors)
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        for query_id, query, beam in zip(
            query_ids[batch],
            queries[batch],
            graph.search(normalized[batch], beam_width)[0],
        ):
            nodes = beam[beam >= 0]
            # Duplicates tie on distance, so only a node's smallest ids can rank. Take k + 1 to allow for a self-match.
            id_positions = id_offsets[nodes, None] + np.arange(k + 1)
            row, column = np.nonzero(id_positions < id_offsets[nodes + 1, None])
            candidates = ids[id_positions[row, column]]
            distances = np.sqrt(np.square(vectors[nodes] - query).sum(axis=1))[row]
            order = np.lexsort((candidates, distances))
            top_k = order[candidates[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), candidates[top_k], distances[top_k])
            )
    return results


def _normalize_to_float32(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Scale and centre relative to the shard so the float32 cast neither overflows nor loses small differences."""
    scale = np.abs(shard_vectors).max()
    centre = np.median(shard_vectors / scale, axis=0)
    return np.clip(vectors / scale - centre, -1e15, 1e15).astype(np.float32)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_valid_embedding()).distinct()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))
