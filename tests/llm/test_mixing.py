import math
from collections import Counter
from itertools import groupby

import pytest

from stocklight.llm.mixing import count_words, plan_mixture
from stocklight.llm.queries import MAX_EPOCHS, source_mixture
from tests.llm.corpus import to_multiset, generate_text, read_table_as_dict, table

SOURCES = ["web"] * 1_600 + ["books"] * 300 + [None] * 100
ROWS = [(doc_id, source, 10 + doc_id * 7 % 31) for doc_id, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    name: sum(n_tokens for _, source, n_tokens in ROWS if source == name)
    for name in set(SOURCES)
}
MAX_DOC_TOKENS = 40


def create_token_counts_df(spark, rows=ROWS):
    return table(spark, rows, "doc_id bigint, source string, n_tokens bigint")


@pytest.fixture(scope="module")
def mixture(spark):
    return plan_mixture(
        create_token_counts_df(spark), target_entropy=0.9, block_documents=32
    )


@pytest.fixture(scope="module")
def draws(spark, mixture):
    return (
        mixture.draw(create_token_counts_df(spark))
        .select("position", "document.*", "epoch", "block")
        .orderBy("position")
        .collect()
    )


@pytest.fixture(scope="module")
def weights(mixture):
    return dict(mixture.sources.select("source", "weight").collect())


def test_weights_are_temperature_scaled_to_target_entropy(mixture, weights):
    raw_weights = {
        source: tokens**mixture.exponent for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert weights == pytest.approx(
        {
            source: weight / sum(raw_weights.values())
            for source, weight in raw_weights.items()
        }
    )
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.9, abs=1e-6)


def test_each_source_meets_token_budget_within_half_a_document(draws, weights):
    for source, weight in weights.items():
        sampled_tokens = sum(row.n_tokens for row in draws if row.source == source)
        assert (
            abs(sampled_tokens - round(weight * sum(TOKENS_BY_SOURCE.values())))
            <= MAX_DOC_TOKENS / 2
        )


def test_documents_repeat_only_after_source_is_exhausted(draws):
    sample_counts = Counter(row.doc_id for row in draws)
    assert {sample_counts[doc_id] for doc_id, source, _ in ROWS if source == "web"} == {
        0,
        1,
    }
    assert {sample_counts[doc_id] for doc_id, source, _ in ROWS if source is None} == {
        3,
        4,
    }


def test_blocks_stay_contiguous_and_are_reshuffled_each_epoch(draws):
    epoch_blocks = [
        key
        for key, _ in groupby((row[-2], row[-1]) for row in draws if row.source is None)
    ]
    assert len(epoch_blocks) == len(set(epoch_blocks))
    block_orders = [
        tuple(block for epoch, block in epoch_blocks if epoch == target_epoch)
        for target_epoch in range(3)
    ]
    assert (
        all(sorted(order) == [0, 1, 2, 3] for order in block_orders)
        and len(set(block_orders)) > 1
    )


def test_first_half_of_mixture_matches_target_weights(draws, weights):
    first_half = draws[: len(draws) // 2]
    for source, weight in weights.items():
        share = sum(row.n_tokens for row in first_half if row.source == source) / sum(
            row.n_tokens for row in first_half
        )
        assert share == pytest.approx(weight, abs=0.03)


def test_mixing_preserves_columns_and_is_independent_of_partitioning(
    spark, mixture, draws
):
    mixed_df = mixture.mixed(create_token_counts_df(spark, ROWS[::-1]).repartition(5))
    assert mixed_df.columns == create_token_counts_df(spark).columns
    assert [(row.doc_id, row.epoch) for row in mixed_df.collect()] == [
        (row.doc_id, "other") for row in draws
    ]


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    source_rows = plan_mixture(
        create_token_counts_df(spark),
        target_entropy=0.99,
        max_epochs=1.5,
        budget=30_000,
    ).sources.collect()
    assert max(
        row.weight * 30_000 / row.tokens for row in source_rows
    ) == pytest.approx(1.5, abs=1e-5)
    with pytest.raises(ValueError, match="cannot be drawn"):
        plan_mixture(create_token_counts_df(spark), max_epochs=1.5, budget=10**6)


def test_handles_null_empty_long_and_duplicate_documents(spark):
    rows = [
        (1, "a", generate_text(1, 100_000)),
        (2, "a", None),
        (3, "a", " \n"),
        (None, "b", "x y"),
        (4, "b", "z"),
        (4, "b", "z"),
    ]
    docs_df = table(
        spark, [*rows, (5, "silent", "")], "doc_id bigint, source string, text string"
    )
    word_counts_df = count_words(docs_df)
    assert sorted(row.n_tokens for row in word_counts_df.collect()) == [
        0,
        0,
        0,
        1,
        1,
        2,
        100_000,
    ]
    proportional_mixture = plan_mixture(word_counts_df, target_entropy=0.0)
    assert proportional_mixture.exponent == 1
    assert to_multiset(
        proportional_mixture.mixed(docs_df).select("doc_id", "source", "text").collect()
    ) == to_multiset(rows)


def test_empty_input_returns_empty_mixture(spark):
    assert (
        plan_mixture(create_token_counts_df(spark, []), 0.9, 2)
        .mixed(create_token_counts_df(spark, []))
        .collect()
        == []
    )


def test_source_mixture_matches_corpus_size_without_python_udfs(spark, extract):
    word_counts = [
        len(text.split())
        for text in read_table_as_dict(extract, "documents", "doc_id", "text").values()
    ]
    result_df = source_mixture(spark, extract)
    rows = result_df.collect()
    assert sum(row.n_tokens for row in rows) == pytest.approx(
        sum(word_counts), rel=0.02
    )
    assert 0 < max(row.epoch for row in rows) < MAX_EPOCHS
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "RDD")
    )
