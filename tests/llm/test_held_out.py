import pytest
from pyspark.sql.functions import col

from stocklight.llm import queries


@pytest.mark.parametrize(
    "query, held_out",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_scores_are_independent_of_holdout_labels_language_and_source(
    spark, small_extract, tmp_path, query, held_out
):
    docs_df, labels_df = (
        queries.read_table(spark, small_extract, name)
        for name in ("documents", "labels")
    )
    flipped_labels = {
        name: col(name).bitwiseXOR(held_out.contains().cast("int"))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_scores, actual_scores = (
        dict(query(spark, str(input_dir)).select("doc_id", "score").collect())
        for input_dir in (small_extract, tmp_path)
    )
    assert len(set(baseline_scores.values())) > 1
    assert actual_scores == pytest.approx(baseline_scores, abs=1e-9)
