import hashlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, read_table_as_dict, cluster_texts_brute_force

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, "x y", "a"),
    (3, "x y", "a"),
    (4, "X y", "b"),
    (None, "z z", None),
]


@pytest.fixture(scope="module")
def passed_on(spark, extract):
    """Run the pipeline once and return each stage's input rows, keyed by stage name, plus the final result."""
    captured_rows = {}

    def capture_stage_input(name, stage):
        def run(spark, docs_df, sf_dir):
            captured_rows[name] = docs_df.collect()
            return stage(spark, docs_df, sf_dir)

        return name, run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [capture_stage_input(*stage) for stage in corpus_pipeline.STAGES],
        )
        captured_rows["result"] = corpus_pipeline.run(spark, extract).collect()
    return captured_rows


def test_stages_run_in_order_without_modifying_documents(passed_on):
    assert list(passed_on) == [
        "quality",
        "toxicity",
        "near_duplicates",
        "mixing",
        "byte_bpe",
        "result",
    ]
    stage_inputs = list(passed_on.values())[:-1]
    for input_rows, output_rows in zip(stage_inputs, stage_inputs[1:]):
        assert output_rows[0].__fields__ == input_rows[0].__fields__
        assert set(output_rows) < set(input_rows)


@pytest.mark.parametrize(
    "stage, after, label, bad",
    [
        ("quality", "toxicity", "quality", 0),
        ("toxicity", "near_duplicates", "toxic", 1),
    ],
)
def test_filters_drop_bad_documents_and_keep_clean_ones(
    extract, passed_on, stage, after, label, bad
):
    labels = read_table_as_dict(extract, "labels", "doc_id", label)
    retained_ids = {row.doc_id for row in passed_on[after]}

    def get_retention_rate(label_value):
        return np.mean(
            [
                row.doc_id in retained_ids
                for row in passed_on[stage]
                if labels.get(row.doc_id) == label_value
            ]
        )

    assert get_retention_rate(bad) < 0.15 and get_retention_rate(1 - bad) > 0.97


def test_deduplication_keeps_one_document_per_cluster(passed_on):
    cluster_ids = cluster_texts_brute_force(
        {row.doc_id: row.text for row in passed_on["near_duplicates"]}, 5
    )
    assert sorted(row.doc_id for row in passed_on["mixing"]) == sorted(
        set(cluster_ids.values())
    )


def test_mixing_rebalances_sources_and_preserves_corpus_size(passed_on):
    def count_words_by_source(rows):
        return [
            sum(len(row.text.split()) for row in rows if row.source == source)
            for source in {row.source for row in rows}
        ]

    before = count_words_by_source(passed_on["mixing"])
    after = count_words_by_source(passed_on["byte_bpe"])
    assert sum(after) == pytest.approx(sum(before), rel=0.02)
    assert np.std(after) < 0.75 * np.std(before)


def test_every_sampled_document_is_tokenized_and_round_trips(passed_on):
    expected = (
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in passed_on["byte_bpe"]
    )
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in passed_on["result"]
    ) == to_multiset(expected)
    assert all(row.n_tokens == len(row.token_ids) for row in passed_on["result"])
    assert sorted(row.position for row in passed_on["result"]) == list(
        range(len(passed_on["byte_bpe"]))
    )


def test_tokenize_preserves_positions_of_long_and_repeated_documents(spark, extract):
    rows = [
        (7, "long " * 20_000),
        (3, "short"),
        (7, "long " * 20_000),
        (None, None),
        (3, "short"),
    ]
    tokens_df = corpus_pipeline.tokenize(
        spark, spark.createDataFrame(rows, "doc_id bigint, text string"), extract
    )
    assert sorted(tokens_df.select("position", "doc_id").collect()) == list(
        enumerate(doc_id for doc_id, _ in rows)
    )


@pytest.mark.parametrize(
    "rows, survivors",
    [([], []), (EDGE_CASE_ROWS, [1, 2, 3, None])],
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, survivors):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs_df.selectExpr("*", "0 AS score", "0 AS key").coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.sql(
        "SELECT 1L AS doc_id, int(NULL) AS quality, int(NULL) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    ) == to_multiset(zip(survivors))
