import zlib

import numpy as np
import pyarrow as pa
import pytest

from stocklight.llm.quality import (
    fit_positive_unlabelled,
    fit_quality_model,
    filter_by_quality,
)
from stocklight.llm.queries import quality_scores
from stocklight.llm.text_features import FEATURE_COUNT, text_features
from tests.llm.corpus import documents, generate_text, read_table_as_dict


def generate_corrupted_text(seed, word_count=120):
    """Generate synthetic, deliberately corrupted text."""
    text = generate_text(seed, word_count)
    return (
        text.upper().replace(" ", "?! "),
        text.replace(" ", " @@ "),
        generate_text(seed, 3) * (word_count // 3),
    )[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            (
                generate_corrupted_text(seed)
                if seed % 4 == 0
                else generate_text(seed, 120)
            ),
        )
        for seed in range(1_200)
    ]
    corpus_df = documents(
        spark,
        [
            *rows,
            *[rows[0]] * 600,
            (2_000, None),
            (2_001, ""),
            (None, generate_text(0, 50)),
        ],
    )
    positive_ids_df = spark.createDataFrame(
        [(seed,) for seed in (*range(1, 1_200, 4), 1, None, 9_999)], "doc_id bigint"
    )
    return fit_quality_model(
        corpus_df, positive_ids_df, max_positives=250, shard_rows=600
    )


@pytest.mark.parametrize("good_share", [0.3, 0.6, 0.9])
def test_learns_prior_and_decision_boundary_without_negative_labels(good_share):
    clean_count = round(1_500 * good_share)
    unlabelled_features = text_features(
        pa.array(
            [
                (
                    generate_text(seed, 80)
                    if seed < clean_count
                    else generate_corrupted_text(seed, 80)
                )
                for seed in range(1_500)
            ]
        )
    )
    positive_features = text_features(
        pa.array([generate_text(seed, 80) for seed in range(2_000, 2_500)])
    )
    classifier = fit_positive_unlabelled(
        positive_features, np.random.default_rng(0).permutation(unlabelled_features)
    )
    assert classifier.prior == pytest.approx(good_share, abs=0.03)
    assert (
        np.mean(
            (unlabelled_features @ classifier.weights + classifier.bias >= 0)
            == (np.arange(1_500) < clean_count)
        )
        >= 0.99
    )


def test_accepts_all_documents_in_clean_corpus():
    features = text_features(
        pa.array([generate_text(seed, 20 + seed % 200) for seed in range(900)])
    )
    classifier = fit_positive_unlabelled(features[::3], features)
    assert (features @ classifier.weights + classifier.bias > 0).all()


def test_features_are_independent_of_batching():
    texts = ["", generate_corrupted_text(2), "a a", "a", " \n ", generate_text(1, 30)]
    unbatched_features = np.vstack([text_features(pa.array([text])) for text in texts])
    assert unbatched_features.shape == (6, FEATURE_COUNT)
    assert np.array_equal(unbatched_features, text_features(pa.array(texts)))


def test_duplicates_do_not_bias_prior_in_sharded_training(model):
    assert model.prior == pytest.approx(0.75, abs=0.04)


def test_scores_full_text_and_treats_null_as_empty(spark, model):
    texts = [
        None,
        "",
        generate_text(5_001, 150_000),
        generate_text(5_002, 500) + " " + generate_corrupted_text(5_001, 150_000),
    ]
    scores = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[3] < 0.5 < scores[2]


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(6_000, 90)),
            (1, generate_text(6_000, 90)),
            (2, generate_corrupted_text(6_000)),
            (None, generate_text(6_001, 90)),
        ],
    )
    assert (
        filter_by_quality(docs_df, model).collect()
        == docs_df.filter("doc_id IS DISTINCT FROM 2").collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_rejects_nothing_without_positive_examples(spark, rows):
    docs_df = documents(spark, rows)
    neutral_model = fit_quality_model(docs_df, docs_df.limit(0))
    assert docs_df.select(neutral_model.score()).collect() == [(0.5,)] * len(rows)
    assert filter_by_quality(docs_df, neutral_model).count() == len(rows)


def test_held_out_accuracy_on_the_corpus(spark, extract):
    labels = read_table_as_dict(extract, "labels", "doc_id", "quality")
    result_df = quality_scores(spark, extract)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
