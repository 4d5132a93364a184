"""Cluster near-duplicate embeddings using a pivot-permutation index.

Each distinct vector is added to the inverted lists of its nearest pivots. Two vectors in a list are a candidate pair if
they share enough pivots, and are linked if their exact cosine similarity meets the threshold. Tasks return link counts
and spanning trees, never the full set of pairs. Oversized lists are split into blocks, and each pair of blocks (a tile)
is compared in a separate task. Core blocks need no comparison with each other: a core is a cluster of near-identical
vectors that is linked through its pivot alone, in linear time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocklight.llm.arrays import flatten_lists, matrix_to_list_array, to_struct_array
from stocklight.llm.components import find_connected_components, find_component_roots
from stocklight.llm.pivots import Pivots, count_shared_pivots
from stocklight.llm.rows import hash_sample
from stocklight.llm.skew import (
    broadcast_or_salted_join,
    repartition_and_group,
    salted_join,
)
from stocklight.llm.vectors import as_matrix, is_valid_embedding, normalize_rows
from stocklight.storage import materialize

_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PivotIndex:
    """Index settings: each vector is indexed by its ``nearest`` pivots, and candidates must share ``min_shared``.

    The pivot count is about four times the square root of the row count, which balances indexing and verification
    costs, capped at ``max_pivots``. Pivots are chosen from a sample of twice as many rows. The block size is twice the
    average inverted list length, clamped to ``block_rows``.

    Similar vectors share fewer pivots as the pivot count grows. One shared pivot already puts them in the same list,
    so raising ``min_shared`` does not reduce the shuffle and lowers recall as the table grows.
    """

    nearest: int = 8
    min_shared: int = 1
    max_pivots: int = 16_384
    block_rows: tuple[int, int] = (128, 16_384)


def find_embedding_duplicates(
    embeddings_df: DataFrame, threshold: float, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept``. Similarity is computed in double precision. There are no
    false positives, but a few links near the threshold may be missed.

    Rows with a null id or label, or with a vector that is null, zero or has non-finite values, get no links and are
    kept. Shorter vectors are zero-padded. Duplicate rows are linked to each other; different vectors must not share an
    id. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    is_valid = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_embedding()
    )
    input_df = embeddings_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )
    digest = struct(
        xxhash64("label", "embedding").alias("wide"),
        F.hash("label", "embedding").alias("narrow"),
    )
    valid_df = input_df.filter(is_valid).withColumn("digest", digest)

    pivot_count = min(
        4 * math.isqrt(input_df.count()) + index.nearest, index.max_pivots
    )
    sample = (
        hash_sample(valid_df, xxhash64("vec_id"), 2 * pivot_count, "digest")
        .select("embedding")
        .toArrow()
    )
    pivots = Pivots.choose(
        normalize_rows(as_matrix(sample["embedding"])), pivot_count, threshold
    )
    nodes_df = _build_indexed_nodes(valid_df, pivots, index)

    edges_df = materialize(
        _find_inverted_list_edges(nodes_df, threshold, index).union(
            _find_core_edges(nodes_df)
        )
    )
    components_df = find_connected_components(edges_df.select("node", "root"))
    digest_links_df = (
        nodes_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "digest",
            "count - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )
    linked_df = salted_join(
        valid_df.select("vec_id", "digest"),
        digest_links_df,
        "digest",
        "vec_id",
        nodes_df,
    ).drop("digest")
    invalid_df = input_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return linked_df.unionByName(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _build_indexed_nodes(
    valid_df: DataFrame, pivots: Pivots, index: PivotIndex
) -> DataFrame:
    """Return one ``node`` per distinct label and vector, with its row ``count``, ``pivots`` and ``in_core`` flag."""

    @arrow_udf("struct<pivots: array<int>, in_core: boolean>")
    def assign_pivots(embeddings: pa.Array) -> pa.Array:
        nearest, in_core = pivots.describe(
            normalize_rows(as_matrix(embeddings, pivots.points.shape[1])), index.nearest
        )
        return to_struct_array(pivots=matrix_to_list_array(nearest), in_core=in_core)

    nodes_df = valid_df.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("count"),
        first("label").alias("label"),
        first("embedding").alias("embedding"),
    )
    return materialize(
        nodes_df.withColumn("described", assign_pivots("embedding")).select(
            *nodes_df.columns, "described.*"
        )
    )


def _find_core_edges(nodes_df: DataFrame) -> DataFrame:
    members_df = nodes_df.filter("in_core").selectExpr(
        "node", "count AS copies", "struct(label, pivots[0] AS pivot) AS core"
    )
    cores_df = members_df.groupBy("core").agg(
        count("*").alias("count"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    joined_df = broadcast_or_salted_join(
        members_df, materialize(cores_df.filter("count > 1")), "core", "node"
    )
    return joined_df.selectExpr("node", "rows - copies AS links", "root")


def _find_inverted_list_edges(
    nodes_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per tile and linked ``node``, its linked row count (``links``) and smallest reachable node (``root``)."""
    postings_df = nodes_df.withColumn("pivot", explode("pivots")).selectExpr(
        "struct(label, pivot) AS list",
        "node",
        "count AS copies",
        "in_core",
        "pivots",
        "embedding",
    )
    list_sizes_df = materialize(
        postings_df.groupBy("list").agg(
            count("*").alias("count"), count_if("in_core").alias("cores")
        )
    )
    min_rows, max_rows = index.block_rows
    block_rows = min(
        max(2 * (list_sizes_df.agg(avg("count")).first()[0] or 0), min_rows), max_rows
    )
    oversized_df = list_sizes_df.filter(col("count") > block_rows).select(
        "list",
        "count",
        ceil((col("count") - col("cores")) / block_rows).alias("loose_blocks"),
        ceil(col("cores") / block_rows).alias("core_blocks"),
    )
    joined_df = broadcast_or_salted_join(
        postings_df, oversized_df, "list", "node", "left"
    ).fillna({"loose_blocks": 1, "core_blocks": 0})

    non_core_blocks = col("loose_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    in_core_block = col("in_core") & (core_blocks > 0)
    block_id = when(
        in_core_block, non_core_blocks + pmod(node_hash, core_blocks)
    ).otherwise(pmod(node_hash, non_core_blocks))
    paired_block_ids = sequence(
        lit(0),
        when(in_core_block, non_core_blocks).otherwise(non_core_blocks + core_blocks)
        - 1,
    )
    replicated_df = (
        joined_df.filter(non_core_blocks > 0)
        .withColumn("block", block_id)
        .withColumn("partner", explode(paired_block_ids))
    )
    tile_key = struct(
        "list.*",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    tiles_df = replicated_df.select(
        tile_key.alias("tile"),
        "block",
        "node",
        "copies",
        "in_core",
        "pivots",
        "embedding",
    )

    def verify_candidates(members: pa.Table) -> pa.Table:
        return _verify_tile(
            members.sort_by("node").combine_chunks().to_batches()[0],
            threshold,
            index.min_shared,
        )

    return repartition_and_group(tiles_df, "tile").applyInArrow(
        verify_candidates, "node bigint, links bigint, root bigint"
    )


def _verify_tile(
    members: pa.RecordBatch, threshold: float, min_shared: int
) -> pa.Table:
    tile_key = members["tile"][0].as_py()
    block_ids, nodes, row_counts, in_core = (
        members[name].to_numpy(False) for name in ("block", "node", "copies", "in_core")
    )
    pivot_ids = flatten_lists(members["pivots"])[0].reshape(len(nodes), -1)
    vectors = normalize_rows(as_matrix(members["embedding"]))
    all_left = np.flatnonzero(block_ids == tile_key["low"])
    right = np.flatnonzero(block_ids == tile_key["high"])

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left in np.array_split(
        all_left, len(all_left) * len(right) // _PAIR_BATCH_SIZE + 1
    ):
        if not len(left) or not len(right):
            continue
        shared_counts = count_shared_pivots(
            pivot_ids[left], pivot_ids[right], tile_key["pivot"]
        )
        is_candidate = (shared_counts >= min(min_shared, pivot_ids.shape[1])) & ~(
            in_core[left, None] & in_core[right]
        )
        if tile_key["low"] == tile_key["high"]:
            is_candidate &= left[:, None] < right
        has_candidate = is_candidate.any(axis=0)
        row, column = np.nonzero(
            is_candidate[:, has_candidate]
            & (vectors[left] @ vectors[right[has_candidate]].T >= threshold)
        )
        src, dst = left[row], right[has_candidate][column]
        np.add.at(link_counts, src, row_counts[dst])
        np.add.at(link_counts, dst, row_counts[src])
        roots = find_component_roots(roots[src], roots[dst], len(nodes))[roots]
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": nodes[roots[link_counts > 0]],
        }
    )
