"""Queries that run each operator on a full table in a corpus folder, with the same settings as the corpus pipeline.

A corpus folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, sha2, size, to_json

from stocklight.llm import quality, toxicity
from stocklight.llm.arrays import BATCH_BYTES
from stocklight.llm.byte_bpe import ByteVocabulary, encode_documents
from stocklight.llm.embedding_duplicates import find_embedding_duplicates
from stocklight.llm.html_text import extract_main_text
from stocklight.llm.labelled import HoldoutSplit
from stocklight.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses
from stocklight.llm.minhash import MinHash
from stocklight.llm.mixing import count_words, plan_mixture
from stocklight.llm.near_duplicates import find_near_duplicates
from stocklight.llm.neighbours import build_index, search_index
from stocklight.llm.token_store import write_token_store
from stocklight.llm.tokenizer import TextTokenizer
from stocklight.session import ship_library
from stocklight.storage import new_scratch_folder

QUALITY_HOLDOUT = HoldoutSplit(folds=3, remainder=1)
TOXICITY_HOLDOUT = HoldoutSplit(folds=4, remainder=2)
# Weight sources almost uniformly, subject to a limit of two epochs per source.
TARGET_ENTROPY = 0.999
MAX_EPOCHS = 2.0
DUPLICATE_COSINE_THRESHOLD = 0.93
QUERY_SAMPLE_INTERVAL = 100
END_OF_DOCUMENT_ID = 2
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def license_scan(
    spark: SparkSession, folder: str, license_dir: str | None = None
) -> DataFrame:
    """Find known licence texts and notices in each document.

    ``license_dir`` is a folder with one ``<identifier>.txt`` per licence, which are added to the built-in catalogue.
    """
    catalog = load_builtin_licenses(spark)
    if license_dir:
        catalog = catalog.union(read_licenses(spark, license_dir))
    return scan_licenses(read_table(spark, folder, "documents"), catalog)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k=10,
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a training mixture the size of the corpus and return each sample's document, epoch and position."""
    word_counts_df = count_words(read_table(spark, folder, "documents"))
    mixture = plan_mixture(word_counts_df, TARGET_ENTROPY, MAX_EPOCHS)
    exponent = lit(mixture.exponent).alias("exponent")
    return mixture.draw(word_counts_df).select(
        "document.*", "epoch", "block", "position", "weight", exponent
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    score = train_quality_model(documents, read_table(spark, folder, "labels")).score()
    scored_df = documents.select(
        "doc_id", QUALITY_HOLDOUT.contains().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def token_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``target``, then read back each one's offset, length and checksum."""
    tokenizer = TextTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    target = target or new_scratch_folder(spark, "tokens").path
    store = write_token_store(
        read_table(spark, folder, "documents"), target, tokenizer, END_OF_DOCUMENT_ID
    )
    return store.documents().selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1, its toxic passages, and whether its label was held out."""
    documents = read_table(spark, folder, "documents")
    assessment = train_toxicity_model(
        documents, read_table(spark, folder, "labels")
    ).assess()
    return documents.select("doc_id", assessment.alias("found")).select(
        "doc_id",
        TOXICITY_HOLDOUT.contains().alias("held_out"),
        "found.score",
        (col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "found.passages",
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicate documents, linking pairs that share 80% of their 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of embeddings, linking pairs with the same label and cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("token_ids")


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality model using the positive labels outside the holdout set. Negative labels are ignored."""
    return quality.fit_quality_model(
        documents, labels.filter((col("quality") == 1) & ~QUALITY_HOLDOUT.contains())
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    train_labels_df = labels.filter(~TOXICITY_HOLDOUT.contains()).select(
        "doc_id", col("toxic").alias("label")
    )
    return toxicity.fit_toxicity_model(documents, train_labels_df)


def encode_and_decode(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 of the comma-separated ids and of the decoded bytes."""
    vocabulary = ByteVocabulary.from_file(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return encode_documents(documents, vocabulary, round_trip=True, keys=keys).select(
        *keys,
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Prepare the session and read a Parquet table from the corpus folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file on the submitting machine. The directory defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}, or pass that folder."
        )
    return Path(folder, filename)
