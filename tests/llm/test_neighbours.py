from collections import defaultdict

import numpy as np
import pytest

from stocklight.llm.neighbours import build_index, search_index
from stocklight.llm.proximity_graph import GraphSettings, build_graph, robust_prune
from stocklight.llm.queries import nearest_neighbours
from tests.llm.corpus import embeddings, read_table_as_dict, generate_unit_vectors


def find_exact_neighbours(vectors, query_id, k=10):
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        (float(np.linalg.norm(np.subtract(vectors[vec_id], vectors[query_id]))), vec_id)
        for vec_id in candidate_ids
    )[:k]


def collect_neighbours_by_query(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
    return neighbours_by_query


def recall(vectors, neighbours_by_query):
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        for score, vec_id in neighbours:
            assert score == pytest.approx(
                np.linalg.norm(np.subtract(vectors[vec_id], vectors[query_id])),
                abs=1e-12,
            )
        hits += len(
            {key for _, key in neighbours}
            & {key for _, key in find_exact_neighbours(vectors, query_id)}
        )
    return hits / (10 * len(neighbours_by_query))


def test_pruning_keeps_diverse_edges_and_relaxation_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [0, 2], [10, 0]], np.float32)

    def prune_edges(relaxation):
        settings = GraphSettings(degree=4, relaxation=relaxation)
        return robust_prune(
            points, np.array([0]), np.array([[4, 2, -1, 3, 1]]), settings
        )[0].tolist()

    assert prune_edges(1.0) == [1, 3, -1, -1]
    assert prune_edges(1.2) == [1, 3, 4, -1]


def test_all_points_are_reachable_after_aggressive_pruning():
    points = generate_unit_vectors(1, 300, 16).astype(np.float32)
    graph = build_graph(points, GraphSettings(degree=2, build_width=4))
    assert graph.edges.shape == (300, 3)
    assert sorted(graph.search(points[:1], 300)[0][0]) == list(range(300))


def test_recall_across_shards_and_blocks_with_many_near_duplicates(spark):
    matrix = generate_unit_vectors(2, 3_000, 48)
    matrix[:1_000] = matrix[0] + 0.05 * generate_unit_vectors(3, 1_000, 48)
    vectors = dict(enumerate(matrix))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in vectors.items()]
    )
    index_df = build_index(embeddings_df, shard_rows=1_500)
    assert index_df.selectExpr(
        "count(DISTINCT shard)", "sum(size(vec_ids))"
    ).first() == (2, 3_000)
    neighbours_by_query = collect_neighbours_by_query(
        search_index(index_df, embeddings_df.filter("vec_id % 60 = 0"), block_rows=20)
    )
    assert len(neighbours_by_query) == 50
    assert recall(vectors, neighbours_by_query) >= 0.95


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = {vec_id: [1.0, 1.0] for vec_id in range(20, 0, -1)} | {
        30: [4.0, 5.0],
        31: [1e150, 0.0],
        32: [2.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *(vectors | {32: [2.0]}).items(),
        *enumerate(invalid_vectors, 40),
        (None, [1.0, 1.0]),
        (30, [4.0, 5.0]),
    ]
    embeddings_df = embeddings(spark, [(*row, 0) for row in rows])
    index_df = build_index(embeddings_df, shard_rows=12)
    assert collect_neighbours_by_query(search_index(index_df, embeddings_df, k=3)) == {
        vec_id: find_exact_neighbours(vectors, vec_id, 3) for vec_id in vectors
    }
    assert collect_neighbours_by_query(
        search_index(index_df, embeddings_df.filter("vec_id = 30"), k=99)
    ) == {30: find_exact_neighbours(vectors, 30, 99)}


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert search_index(build_index(embeddings_df), embeddings_df).collect() == []


def test_nearest_neighbours_queries_every_hundredth_vector(spark, extract):
    vectors = read_table_as_dict(extract, "embeddings", "vec_id", "embedding")
    result_df = nearest_neighbours(spark, extract)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    neighbours_by_query = collect_neighbours_by_query(result_df)
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert recall(vectors, neighbours_by_query) >= 0.95
