"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Only the connected components are needed, which avoids an all-pairs comparison within each component:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one representative, the best-connected node in its buckets. This connects most of any
   near-duplicate cluster, regardless of its size, in linear time.
3. The remaining candidates share a bucket but belong to different components. Large buckets, such as those caused by
   boilerplate, are first split by their nodes' rarest shingles. This prefix filtering is exact: two similar sets always
   share one of their rarest shingles. The few nodes that could still join a component are then compared with its
   members block by block, without enumerating pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocklight.llm.arrays import (
    SLICE_BYTES,
    iter_row_slices,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from stocklight.llm.components import find_connected_components, find_component_roots
from stocklight.llm.minhash import MinHash
from stocklight.llm.skew import (
    broadcast_or_salted_join,
    broadcast_if_small,
    salted_join,
)
from stocklight.storage import MaterializedFrame, materialize

MAX_SMALL_BUCKET_SIZE = 8
SHINGLES_PER_CHUNK = 250_000
# A block's overlap matrix grows with its node count, so every text counts as at least this many shingles.
_MIN_BLOCK_WEIGHT = 200


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    max_small_bucket_size: int = MAX_SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    ``max_small_bucket_size`` only affects performance. Rows with a null id, a null text or no words match nothing and
    are kept. Duplicate rows each get the same result; different texts must not share an id. Texts are never
    truncated, extra columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize(
        texts.select("doc_id", minhash.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("count"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    components = _cluster_nodes(
        nodes.filter("size > 0 AND node IS NOT NULL"),
        texts.toDF("node", "text"),
        minhash,
        max_small_bucket_size,
    )

    component_by_digest = _with_component(nodes, components).select(
        "digest", "component"
    )
    labeled = salted_join(
        sketches.drop("buckets"), component_by_digest, "digest", "doc_id", nodes
    )
    component = when(
        (col("size") > 0) & col("doc_id").isNotNull(), col("component")
    ).otherwise(col("doc_id"))
    return labeled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns. Repeated rows are deduplicated."""
    components = find_near_duplicates(documents, minhash).filter(
        col("doc_id").isNotNull()
    )
    kept_counts = components.groupBy("doc_id").agg(count_if("kept").alias("kept_rows"))
    dropped_or_repeated = materialize(kept_counts.filter("kept_rows != 1"))
    unique_docs = documents.join(
        broadcast_if_small(dropped_or_repeated.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dropped_or_repeated.filter("kept_rows > 1").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.to(documents.schema)
    deduplicated = documents.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.union(deduplicated).to(documents.schema)


def _cluster_nodes(
    nodes: DataFrame, all_texts: DataFrame, minhash: MinHash, max_small_bucket_size: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one edge."""
    with _find_shared_buckets(nodes) as buckets, _get_bucket_members(
        nodes, buckets.frame
    ) as members:
        candidate_nodes = broadcast_if_small(
            members.frame.filter("is_first").select("node")
        )
        with MaterializedFrame(
            all_texts.join(candidate_nodes, "node", "left_semi").dropna().distinct()
        ) as texts:
            candidate_pairs = materialize(
                _pair_with_representatives(members.frame, buckets.frame)
            )
            components = find_connected_components(
                _verify_pairs(candidate_pairs, texts.frame, minhash)
            )

            is_small = col("count") <= max_small_bucket_size
            size_limit = _max_candidate_size(col("size"), col("size"), minhash).alias(
                "room"
            )
            small_bucket_members = members.frame.filter(is_small).select(
                "bucket", "node", "size", size_limit
            )
            large_bucket_nodes = members.frame.filter(
                col("is_first") & ~is_small
            ).select("node", "size")
            rebucketed = small_bucket_members.unionByName(
                _bucket_by_rare_shingles(large_bucket_nodes, texts.frame, minhash)
            )
            unresolved = _find_unresolved_candidates(
                materialize(_with_component(rebucketed, components))
            )
            return find_connected_components(
                _links_in_circles(unresolved, texts.frame, minhash).union(components)
            )


def _find_shared_buckets(nodes: DataFrame) -> MaterializedFrame:
    return MaterializedFrame(
        nodes.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )


def _get_bucket_members(nodes: DataFrame, buckets: DataFrame) -> MaterializedFrame:
    """Return the nodes in each shared bucket. ``mates`` sums a node's bucket sizes; ``is_first`` marks its largest."""
    postings = nodes.select("node", "size", explode("buckets").alias("bucket"))
    node_window = Window.partitionBy("node")
    is_first = row_number().over(node_window.orderBy(desc("count"), "bucket")) == 1
    members = salted_join(postings, buckets, "bucket", "node", buckets)
    return MaterializedFrame(
        members.withColumns(
            {"mates": F.sum("count").over(node_window), "is_first": is_first}
        )
    )


def _pair_with_representatives(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each node with at most one representative: its best-connected neighbor, the most likely original."""
    representatives = members.groupBy("bucket").agg(
        F.max(struct("mates", "node")).alias("leader")
    )
    candidates = salted_join(
        members.select("bucket", "node"), representatives, "bucket", "node", buckets
    )
    return (
        candidates.groupBy("node")
        .agg(F.max("leader")["node"].alias("leader"))
        .filter("node != leader")
    )


def _find_unresolved_candidates(members: DataFrame) -> DataFrame:
    """Return nodes that could still match across components, keyed by their bucket's largest component (``circle``).

    Only nodes outside that component (``is_outside``) probe for matches, and only among nodes within their size limit.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("count", "component")).alias("main"),
        F.sum("count").alias("count"),
        F.min("smallest").alias("smallest"),
    )
    mixed_buckets = materialize(buckets.filter("main.count < count"))
    candidates = broadcast_or_salted_join(
        members, mixed_buckets, "bucket", "node"
    ).filter("room >= smallest")
    candidates = candidates.selectExpr(
        "*", "main.component AS circle", "component != main.component AS is_outside"
    )
    max_size_limit = F.max(when(col("is_outside"), col("room"))).alias("most_room")
    bucket_limits = materialize(
        candidates.groupBy("bucket")
        .agg(max_size_limit, count("*").alias("count"))
        .filter("count > 1")
    )
    eligible = broadcast_or_salted_join(
        candidates, bucket_limits, "bucket", "node"
    ).filter("is_outside OR size <= most_room")
    return materialize(
        eligible.select("circle", "node", "size", "is_outside").distinct()
    )


def _links_in_circles(
    circles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges by comparing the ``is_outside`` nodes of each candidate group (``circle``) with all of its nodes.

    Both sides are split into blocks, and each block pair is compared in a task of bounded size. A task emits a star
    graph for each component it finds, so it never returns more edges than it has nodes.
    """
    weight = least(greatest("size", lit(_MIN_BLOCK_WEIGHT)), lit(SHINGLES_PER_CHUNK))
    block_counts = circles.groupBy("circle").agg(
        count("*").alias("count"),
        ceil(F.sum(when(col("is_outside"), weight)) / SHINGLES_PER_CHUNK).alias("rows"),
        ceil(F.sum(weight) / SHINGLES_PER_CHUNK).alias("columns"),
    )
    candidates = broadcast_or_salted_join(
        circles, materialize(block_counts), "circle", "node"
    ).join(texts, "node")
    join_sides = candidates.withColumn(
        "seeks", explode(array_distinct(array(lit(False), "is_outside")))
    )

    def assign_blocks(count_col: str, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("node"), count_col))
        all_blocks = sequence(lit(0), col(count_col) - 1)
        return explode(when(is_partitioned, hashed_block).otherwise(all_blocks))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes, first_rows, node_indices = np.unique(
            tile["node"].to_numpy(), return_index=True, return_inverse=True
        )
        sets = minhash.shingle_sets(tile["text"].take(first_rows).combine_chunks())
        is_probe = tile["seeks"].to_numpy()
        roots = find_component_roots(
            *minhash.similar_pairs(
                sets, node_indices[is_probe], node_indices[~is_probe]
            ),
            len(nodes),
        )
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    row_blocks = join_sides.withColumn("row", assign_blocks("rows", col("seeks")))
    tiles = row_blocks.withColumn(
        "column", assign_blocks("columns", ~col("seeks"))
    ).groupBy("circle", "row", "column")
    return materialize(tiles.applyInArrow(find_tile_edges, "node bigint, root bigint"))


def _bucket_by_rare_shingles(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Apply prefix filtering: assign each node a ``bucket`` for each of its rarest shingles shared with another node.

    If that shingle is the rarest one two sets share, their overlap is at most the length of the suffix starting there,
    which limits the size of a match (``room``). Shingle counts are pre-aggregated per chunk before the shuffle.
    """
    num_chunks = max(
        math.ceil((nodes.agg(F.sum("size")).first()[0] or 0) / SHINGLES_PER_CHUNK), 1
    )
    node_texts = texts.join(
        broadcast_if_small(nodes.select("node")), "node", "left_semi"
    )
    chunks = node_texts.withColumn("chunk", pmod(xxhash64("node"), num_chunks)).groupBy(
        "chunk"
    )

    def count_shingles(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            _flatten_shingle_sets(chunk, minhash)[0], return_counts=True
        )
        return pa.table(
            {
                "chunk": pa.repeat(key[0], len(shingles)),
                "shingle": shingles,
                "holders": doc_freqs,
            }
        )

    def extract_prefixes(chunk: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles, offsets = _flatten_shingle_sets(chunk, minhash)
        lookup = shared_shingles.sort_by("shingle")
        positions = np.searchsorted(lookup["shingle"].to_numpy(), shingles)
        is_shared = np.append(lookup["shingle"].to_numpy(), 0)[positions] == shingles
        doc_freqs = np.where(
            is_shared, np.append(lookup["holders"].to_numpy(), 1)[positions], 1
        )
        rows = offsets_to_row_indices(offsets)
        freq_order = np.lexsort((shingles, doc_freqs, rows))
        sizes = np.diff(offsets)[rows]
        suffix_lengths = offsets[1:][rows] - np.arange(len(rows))
        prefix_mask = is_shared[freq_order] & (
            100 * suffix_lengths >= minhash.threshold_percent * sizes
        )
        columns = {
            "bucket": shingles[freq_order],
            "node": chunk["node"].to_numpy()[rows],
            "size": sizes,
            "left": suffix_lengths,
        }
        return pa.table(columns).filter(prefix_mask)

    partial_counts = materialize(
        chunks.applyInArrow(
            count_shingles, "chunk bigint, shingle bigint, holders bigint"
        )
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), count("*").alias("count")
    )
    totals = materialize(totals.filter("holders > 1"))
    shared_shingles = salted_join(
        partial_counts.drop("holders"), totals.drop("count"), "shingle", "chunk", totals
    )
    prefixes = chunks.cogroup(shared_shingles.groupBy("chunk")).applyInArrow(
        extract_prefixes, "bucket bigint, node bigint, size bigint, left bigint"
    )
    return prefixes.withColumn(
        "room", _max_candidate_size(col("size"), col("left"), minhash)
    ).drop("left")


def _flatten_shingle_sets(
    chunk: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    sets = minhash.shingle_sets(chunk["text"].combine_chunks())
    return np.concatenate(sets).view(np.int64), lengths_to_offsets(
        np.array([len(shingles) for shingles in sets])
    )


def _max_candidate_size(size: Column, overlap: Column, minhash: MinHash) -> Column:
    """Return the maximum size of a set that can match one of ``size`` shingles while sharing at most ``overlap``."""
    threshold = minhash.threshold_percent
    return floor(overlap * (100 + threshold) / threshold) - size


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter the materialized ``pairs`` to those whose exact Jaccard similarity meets the threshold.

    The result is also materialized: a later Python UDF in the same task would start a second worker that stays alive.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(
                flatten_bytes(batch["text"])[1]
                + flatten_bytes(batch["leader_text"])[1],
                SLICE_BYTES,
            ):
                sub_batch = batch[row_slice]
                encoded = pa.concat_arrays(
                    [sub_batch["text"], sub_batch["leader_text"]]
                ).dictionary_encode()
                sets = minhash.shingle_sets(encoded.dictionary)
                index_pairs = encoded.indices.to_numpy().reshape(2, -1).T
                yield sub_batch.select(["node", "leader"]).filter(
                    [minhash.are_similar(sets[a], sets[b]) for a, b in index_pairs]
                )

    pair_counts = pairs.groupBy("leader").count()
    with_texts = salted_join(
        pairs.join(texts, "node"),
        texts.toDF("leader", "leader_text"),
        "leader",
        "node",
        pair_counts,
    )
    return materialize(
        with_texts.mapInArrow(verify_batches, "node bigint, leader bigint")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
