"""Labelled text sampling and holdout splits for training classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from stocklight.llm.rows import hash_sample
from stocklight.storage import MaterializedFrame, materialize


@dataclass(frozen=True)
class HoldoutSplit:
    """A deterministic holdout set: documents where the CRC-32 of the id string modulo ``folds`` is ``remainder``."""

    folds: int
    remainder: int

    def contains(self, id_col: str = "doc_id") -> Column:
        return (
            crc32(col(id_col).cast("string").cast("binary")) % self.folds
            == self.remainder
        )


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Return ``digest``, ``text`` and ``label`` for at most ``limit`` distinct texts, sampled by digest.

    ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1; rows with a null or no matching document are ignored. Texts
    are deduplicated and take the majority label (1 on a tie), so that a heavily duplicated page cannot dominate a
    model. Null text is treated as empty. Texts are not shuffled: only the sampled ids are broadcast.
    """
    text = coalesce("text", lit(""))
    texts_df = documents_df.select(
        "doc_id", text.alias("text"), xxhash64(text).alias("digest")
    )
    labelled_df = (
        texts_df.drop("text")
        .groupBy("doc_id", "digest")
        .count()
        .join(labels_df.dropna(), "doc_id")
    )
    deduplicated_df = labelled_df.groupBy("digest").agg(
        F.min(struct("count", "doc_id")).alias("row"),
        (avg("label") >= 0.5).cast("int").alias("label"),
    )
    with MaterializedFrame(
        deduplicated_df.select("digest", "label", "row.*")
    ) as candidates:
        sample_df = materialize(hash_sample(candidates.frame, col("digest"), limit))

    def fetch_texts(keys_df: DataFrame) -> DataFrame:
        matched_df = texts_df.join(broadcast(keys_df), ["doc_id", "digest"])
        return matched_df.select(
            "digest", make_valid_utf8("text").alias("text"), "label"
        )

    duplicate_keys_df = sample_df.filter("count > 1")
    if duplicate_keys_df.isEmpty():
        return fetch_texts(sample_df)
    return fetch_texts(sample_df.filter("count = 1")).union(
        fetch_texts(duplicate_keys_df).dropDuplicates(["digest"])
    )
