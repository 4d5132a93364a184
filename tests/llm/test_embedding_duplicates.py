import math

import numpy as np
import pytest

from stocklight.llm.embedding_duplicates import PivotIndex, find_embedding_duplicates
from stocklight.llm.pivots import Pivots, count_shared_pivots
from stocklight.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    components,
    to_multiset,
    embeddings,
    read_table_as_dict,
    generate_unit_vectors,
)


def generate_vectors_at_cosine(vectors, cosines, seed):
    """Generate unit vectors with exactly the given cosine similarities to ``vectors``."""
    orthogonal = generate_unit_vectors(seed, *vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def find_duplicates_brute_force(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]


def test_pair_is_counted_only_for_its_lowest_shared_pivot():
    left = np.array([[5, 2, 9], [5, 7, 8]])
    right = np.array([[9, 5, 1], [2, 5, 9], [5, 3, 99]])
    assert count_shared_pivots(left, right, 5).tolist() == [[2, 0, 1], [1, 1, 1]]


@pytest.mark.parametrize("dimensions", [2, 8, 64, 256])
def test_shared_pivots_give_high_recall_at_similarity_threshold(dimensions):
    vectors = generate_unit_vectors(1, 2_000, dimensions)
    pivots = Pivots.choose(generate_unit_vectors(2, 2_000, dimensions), 1_000, 0.93)
    assert np.triu(pivots.points @ pivots.points.T, 1).max() < math.cos(
        2 * math.acos(0.93)
    )
    left_pivots, right_pivots = (
        pivots.describe(side, 8)[0]
        for side in (vectors, generate_vectors_at_cosine(vectors, 0.93, 3))
    )
    assert np.array_equal(left_pivots[:, 0], (vectors @ pivots.points.T).argmax(axis=1))
    assert (
        np.mean([len(set(a) & set(b)) >= 2 for a, b in zip(left_pivots, right_pivots)])
        > 0.98
    )


def test_finds_pairs_at_threshold_with_max_pivots(spark, monkeypatch):
    pivots = Pivots(
        generate_unit_vectors(2, PivotIndex().max_pivots, 64), math.acos(0.93)
    )
    monkeypatch.setattr(Pivots, "choose", lambda *_: pivots)
    base_vectors = generate_unit_vectors(1, 1_000, 64)
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, 0.930001, 3)]
    )
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    assert (
        find_embedding_duplicates(embeddings_df, 0.93)
        .filter("vec_id = component_id + 1000")
        .count()
        >= 995
    )


@pytest.mark.parametrize("block_rows", [(40, 40), (5_000, 5_000)])
def test_link_counts_match_brute_force_with_skewed_cluster_sizes(spark, block_rows):
    base_vectors = generate_unit_vectors(1, 500, 32)
    cluster = generate_vectors_at_cosine(
        np.tile(base_vectors[0], (400, 1)), np.linspace(0.9, 1, 400) ** 0.5, 2
    )
    neighbours = generate_vectors_at_cosine(
        base_vectors[1:101], np.repeat([0.9299, 0.9301, 0.97, 0.999], 25), 3
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            3 * neighbours,
            np.tile(cluster[-5:], (20, 1)),
            np.tile(base_vectors[30], (9, 1)),
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 3).astype(int)
    embeddings_df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    result_df = find_embedding_duplicates(
        embeddings_df, 0.93, PivotIndex(block_rows=block_rows)
    )
    assert sorted(result_df.collect()) == find_duplicates_brute_force(vectors, labels)


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unlinked_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 10)
    ] + [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None)]
    unlinked_rows += [(None, [1.0, 0.0], 0), (32, [1.0, 0.0], 1)]
    linked_rows = [
        (3, [1e200, 0.0], 0),
        (2, [1e-200, 0.0, 0.0], 0),
        (4, [1.0], 0),
        (4, [1.0], 0),
    ]
    actual = find_embedding_duplicates(
        embeddings(spark, unlinked_rows + linked_rows), 0.93
    ).collect()
    assert to_multiset(actual) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows]
        + [(vec_id, 3, 2, vec_id == 2) for vec_id, *_ in linked_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, []), 0.93).collect() == []


def test_corpus_components_match_brute_force(spark, extract):
    vectors, labels = (
        read_table_as_dict(extract, "embeddings", "vec_id", name)
        for name in ("embedding", "label")
    )
    result_df = embedding_duplicates(spark, extract)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    sorted_columns = (
        np.array([column[vec_id] for vec_id in sorted(column)])
        for column in (vectors, labels)
    )
    assert sorted(result_df.collect()) == find_duplicates_brute_force(*sorted_columns)
