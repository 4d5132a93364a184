import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklight.llm import minhash, near_duplicates
from stocklight.llm.minhash import UNIVERSE_SIZE, MinHash
from stocklight.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stocklight.llm.queries import text_duplicates
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
    get_shingles,
    read_table_as_dict,
    cluster_texts_brute_force,
)


def compute_expected_rows(rows, shingle_size):
    clusters = cluster_texts_brute_force(
        {doc_id: text for doc_id, text in rows if doc_id is not None}, shingle_size
    ) | {None: None}
    return to_multiset(
        (
            doc_id,
            len(get_shingles(text, shingle_size)),
            clusters[doc_id],
            clusters[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def build_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \n\xa0", max_size=25), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, shingle_size):
    left_hashes, right_hashes = MinHash(shingle_size).shingle_sets(pa.array(texts))
    shingles = [get_shingles(text, shingle_size) for text in texts]
    assert [
        len(left_hashes),
        len(right_hashes),
        len(np.intersect1d(left_hashes, right_hashes)),
    ] == [*map(len, shingles), len(shingles[0] & shingles[1])]


def test_signature_uses_circular_shifts_of_one_permutation():
    initial_permutation, shifted_ranks = minhash._permutations(0, 160)
    ranks = shifted_ranks[:, 0]
    assert np.array_equal(np.sort(ranks), np.arange(UNIVERSE_SIZE)) and np.array_equal(
        np.sort(initial_permutation), np.arange(UNIVERSE_SIZE)
    )
    hashes = np.append(np.arange(5_000), initial_permutation.argmax()).astype(np.uint64)
    expected = [
        ranks[(initial_permutation[hashes] + shift) % UNIVERSE_SIZE].min()
        for shift in range(160)
    ]
    assert MinHash().signature(hashes).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = MinHash(shingle_words=1)
    texts = [
        build_numbered_words(1_000 * pair + shift, 1_000 * pair + shift + 90)
        for pair in range(100)
        for shift in (0, 10)
    ]
    signatures = np.array(
        [hasher.signature(hashes) for hashes in hasher.shingle_sets(pa.array(texts))]
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)


def test_handles_thresholds_transitive_matches_and_edge_cases(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        *[(1, build_numbered_words(0, 14)), (2, build_numbered_words(0, 12))],
        *[(3, build_numbered_words(100, 203)), (4, build_numbered_words(100, 183))],
        *[
            (20 - step, build_numbered_words(300 + 8 * step, 400 + 8 * step))
            for step in range(8)
        ],
        *[
            (30, "Two  WORDS"),
            (31, "two\nwords "),
            (32, "two words more"),
            (33, "É"),
            (34, "é"),
        ],
        *[
            (40, None),
            (41, None),
            (42, ""),
            (43, " \t"),
            (None, "two words"),
            (31, "two\nwords "),
        ],
        *[
            (50, long_text),
            (51, replace_random_words(long_text, 500, 1)),
            (52, long_text[:20_000] + generate_text(2, 100_000)),
        ],
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(actual) == compute_expected_rows(rows, 5)
    assert {row.doc_id for row in actual if not row.kept} == {2, *range(14, 21), 31, 51}


def test_skewed_buckets_preserve_clusters_and_limit_blockwise_comparisons(
    spark, monkeypatch
):
    original = generate_text(1, 150)
    shared_passage = generate_text(2, 90)
    variant = replace_random_words(original, 6, 0)
    texts = [original] * 100 + [
        replace_random_words(base, 1 + seed % 7, seed)
        for base in (original, variant)
        for seed in range(150)
    ]
    texts += [
        replace_random_words(texts[100 + seed], 2, -seed) for seed in range(0, 300, 5)
    ]
    texts += [
        f"{generate_text(seed, 5 + seed % 40)} {shared_passage}"
        for seed in range(1_000, 1_200)
    ]
    texts += [replace_random_words(text, 1, 0) for text in texts[-30:]] + [
        original[: len(original) * 85 // 100]
    ]
    words = original.split()
    texts += [
        replace_random_words(" ".join(words[:gap] + words[gap + 4 :]), gap % 4, gap)
        for gap in range(140)
    ]
    max_outlier_counts = []
    original_find_edges = near_duplicates._links_in_circles

    def spy_find_edges(groups_df, *args):
        max_outlier_counts.append(
            groups_df.filter("is_outside")
            .groupBy("circle")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_find_edges(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_circles", spy_find_edges)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_CHUNK", 4_000)
    rows = list(enumerate(reversed(texts)))
    assert to_multiset(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == compute_expected_rows(rows, 5)
    assert 20 < max_outlier_counts[0] < len(rows) / 4


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (2, text),
            (1, replace_random_words(text, 1, 0)),
            (3, "x"),
            (3, "x"),
            (4, None),
            (5, ""),
            (None, text),
        ],
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 2").distinct().collect()
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_text_duplicates_matches_brute_force_clustering(spark, extract):
    result_df = text_duplicates(spark, extract)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(result_df.collect()) == compute_expected_rows(
        read_table_as_dict(extract, "documents", "doc_id", "text").items(), 4
    )
