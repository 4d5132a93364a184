import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklight.llm.queries import toxicity_scores
from stocklight.llm.segments import SegmentNullModel, find_maximal_segments
from stocklight.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    fit_isotonic_regression,
)
from tests.llm.corpus import documents, generate_text, read_table_as_dict, table

# Nonsense words used as placeholder insults.
INSULTS = ["grobnak", "zwindle", "fluxwit"]


def generate_toxic_text(seed):
    return " ".join(random.Random(seed).choices(INSULTS, k=3))


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_toxic_text(n) if n % 5 == 0 else ''} {generate_text(-n, 60)}",
        )
        for n in range(500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (600, 0),
        (601, None),
        (None, 1),
        (0, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, *[rows[0]] * 250, (600, None), (601, "")]),
        labels(spark, label_rows),
    )


def find_best_segments_brute_force(scores, offset=0):
    """Find maximal segments by definition: take the shortest top-scoring segment, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, -a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    score, _, negated_start, stop = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best_segment = (offset - negated_start, offset + stop, score)
    return [
        *find_best_segments_brute_force(scores[:-negated_start], offset),
        best_segment,
        *find_best_segments_brute_force(scores[stop:], offset + stop),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, -1, 1, 2, 4]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -1
    ) == find_best_segments_brute_force(scores)


def test_p_values_are_calibrated_for_short_and_long_random_sequences():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length):
        positions = np.flatnonzero(rng.random(length) < 0.02).tolist()
        return [
            segment.score
            for segment in find_maximal_segments(
                positions, rng.exponential(2, len(positions)).tolist(), -1
            )
        ]

    null_scores = [score for _ in range(400) for score in sample_segment_scores(500)]
    null_model = SegmentNullModel.fitted(400 * 500, len(null_scores), sum(null_scores))
    for length in (100, 3_000):
        false_positives = [
            null_model.p_value(max(sample_segment_scores(length), default=0), length)
            <= 0.05
            for _ in range(1_000)
        ]
        assert 0.02 < np.mean(false_positives) < 0.09


def test_isotonic_regression_pools_adjacent_violators():
    assert fit_isotonic_regression([1, 3, 0, 4], [10, 4, 2, 4]) == [0.1, 0.5, 0.5, 1.0]


def test_finds_all_toxic_passages_with_offsets_in_long_text(spark, model):
    text = f"Ünï😀 “GROBNAK, zwindle!” {generate_text(900, 100_000)} fluxwits grobnak—{generate_text(901, 20)}"
    texts = [
        text,
        generate_text(902, 100_000),
        "",
        None,
        "zwindle",
        f"{generate_text(903, 120)} {generate_toxic_text(903)}",
    ]
    assessments = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.assess()).collect()
    )
    assert [
        text[passage.start : passage.stop] for passage in assessments[0].passages
    ] == ["GROBNAK, zwindle", "fluxwits grobnak"]
    assert all(
        passage.p_value < 0.05 < passage.log_odds for passage in assessments[0].passages
    )
    assert (
        min(assessments[0].score, assessments[4].score) >= THRESHOLD
        and assessments[5].score > 0.9
    )
    assert assessments[1] == assessments[2] == assessments[3] == (0.0, [])


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs_df = documents(
        spark, [(1, "fine"), (1, "fine"), (2, generate_toxic_text(2)), (None, None)]
    )
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.filter("doc_id IS DISTINCT FROM 2").collect()
    )


@pytest.mark.parametrize(
    "rows, known", [([], []), ([(1, "grobnak"), (2, "fine")], [(2, 0)])]
)
def test_flags_nothing_without_toxic_examples(spark, rows, known):
    docs_df = documents(spark, rows)
    assert docs_df.select(
        fit_toxicity_model(docs_df, labels(spark, known)).assess()
    ).collect() == [((0.0, []),)] * len(rows)


def test_held_out_accuracy_on_the_corpus(spark, extract):
    true_labels = read_table_as_dict(extract, "labels", "doc_id", "toxic")
    result_df = toxicity_scores(spark, extract)
    assert result_df.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            > min_recall
        )
