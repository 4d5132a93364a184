"""Convert raw documents to training tokens: filter for quality and toxicity, deduplicate, mix sources, tokenize.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's full,
materialized output, so losing an executor only recomputes part of one stage. All stages except the last preserve
the input columns. See each stage's operator for edge case handling. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stocklight.llm import queries
from stocklight.llm.mixing import count_words, plan_mixture
from stocklight.llm.near_duplicates import drop_near_duplicates
from stocklight.llm.quality import filter_by_quality
from stocklight.llm.rows import add_row_index
from stocklight.llm.toxicity import drop_toxic
from stocklight.session import build_session
from stocklight.storage import MaterializedFrame


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on trusted documents versus all of ``docs`` and keep documents scoring at least 0.5."""
    return filter_by_quality(
        docs,
        queries.train_quality_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity probability, derived from their passages, is at least 0.3."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each connected component of documents sharing 80% of their five-word shingles."""
    queries.prepare_session(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count, in training order: downsample large sources, upsample small ones up to 2x."""
    return plan_mixture(
        count_words(docs), queries.TARGET_ENTROPY, queries.MAX_EPOCHS
    ).mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return byte-level BPE token IDs for each sampled document, with digests of the IDs and the decoded text.

    Long texts are encoded separately, so each row carries its zero-based ``position`` in the mixture.
    """
    queries.prepare_session(spark)
    return queries.encode_and_decode(
        add_row_index(docs, "position"), keys=("doc_id", "position")
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each stage's files once the next is materialized."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = MaterializedFrame(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
