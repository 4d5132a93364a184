"""Store a corpus as a single entropy-coded stream of token ids that can be decoded in parallel.

A store is a directory of three Parquet tables, so Spark handles the commits and any file system it supports will work:

- ``frequencies``: the frequency table (slots per token id) shared by all blocks.
- ``blocks``: whole documents, about a million tokens per row: the rANS ``stream``, its ``checkpoints`` with their
  checksums, the document ids and lengths, and the block's ``position`` within its ``part``.
- ``parts``: the stream offset of each part (one task's output). It is written last and marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from stocklight.llm.arrays import (
    WIDE_SLICE_BYTES,
    to_binary_array,
    iter_row_slices,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from stocklight.llm.rans import Checkpoint, CorruptBlockError, FrequencyTable
from stocklight.llm.skew import broadcast_if_small
from stocklight.llm.tokenizer import TextTokenizer
from stocklight.storage import Folder, MaterializedFrame

BLOCK_TOKENS = 1 << 20

_CHECKPOINT_TYPE = pa.struct(
    {
        name: pa.binary() if name == "states" else pa.int64()
        for name in Checkpoint._fields
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "position": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing store. Ids are returned in ``token_ids``, a binary column of little-endian uint32s."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset) and ``token_ids``. Corrupt data fails the job."""
        frequency_table = self._frequency_table()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                ids = np.concatenate(
                    [
                        frequency_table.decode(block["stream"], Checkpoint(**fields))
                        for fields in block["checkpoints"]
                    ]
                )
                offsets = lengths_to_offsets(block["doc_tokens"])
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "The documents' lengths do not add up to their block."
                    )
                doc_ids = pa.array(block["doc_ids"], pa.int64())
                starts = block["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "token_ids": to_binary_array(ids, offsets),
                    }
                )

        return self._blocks().mapInArrow(
            decode, "doc_id bigint, start bigint, token_ids binary"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return rows of ``start`` and ``token_ids`` for ``[start, stop)``. Only overlapping spans are decoded."""
        frequency_table = self._frequency_table()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                for checkpoint in (
                    Checkpoint(**fields) for fields in block["checkpoints"]
                ):
                    span_start = block["start"] + checkpoint.first_token
                    low = max(start, span_start)
                    high = min(stop, span_start + checkpoint.n_tokens)
                    if low < high:
                        ids = frequency_table.decode(block["stream"], checkpoint)[
                            low - span_start : high - span_start
                        ]
                        yield pa.record_batch(
                            {"start": [low], "token_ids": [ids.tobytes()]}
                        )

        blocks = self._blocks().where(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return blocks.mapInArrow(decode, "start bigint, token_ids binary")

    def _table_path(self, name: str) -> str:
        return (Folder(self.spark, self.path) / name).path

    def _blocks(self) -> DataFrame:
        blocks, parts = (
            self.spark.read.parquet(self._table_path(name))
            for name in ("blocks", "parts")
        )
        return blocks.join(broadcast_if_small(parts), "part").withColumn(
            "start", col("start") + col("position")
        )

    def _frequency_table(self) -> FrequencyTable:
        rows = (
            self.spark.read.parquet(self._table_path("frequencies"))
            .toArrow()
            .sort_by("token_id")
        )
        return FrequencyTable(rows["frequency"].to_numpy().astype(np.uint64))


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: TextTokenizer,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> TokenStore:
    """Tokenize each text without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not already contain a store. A null or empty text produces only ``end_id``, and a text longer than
    ``block_tokens`` gets an oversized block. Null document ids sort first; rows with duplicate ids are all written,
    ordered by their tokens. Other columns are ignored, and empty input produces an empty store.
    """
    store = TokenStore(documents.sparkSession, path)
    vocab_size = max(tokenizer.id_count, end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        return to_binary_array(
            np.insert(ids.astype(id_dtype), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    ids = map_texts("text", tokenize, "binary", WIDE_SLICE_BYTES)
    tokenized_df = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), ids.alias("ids")
    )
    with MaterializedFrame(tokenized_df, compression="zstd") as materialized:
        frequency_table = FrequencyTable.from_counts(
            _count_ids(materialized.frame, id_dtype, vocab_size)
        )
        frequencies = pa.table(
            {
                "token_id": np.arange(vocab_size),
                "frequency": frequency_table.frequencies.astype(np.int64),
            }
        )
        store.spark.createDataFrame(frequencies).coalesce(1).write.parquet(
            store._table_path("frequencies")
        )
        sorted_df = materialized.frame.repartitionByRange(
            "doc_id"
        ).sortWithinPartitions("doc_id", "ids")
        blocks = _encode_blocks(
            sorted_df.withColumn("part", spark_partition_id()),
            frequency_table,
            id_dtype,
            block_tokens,
        )
        blocks.write.parquet(store._table_path("blocks"), compression="none")

    # There is only one row per write task, so an unpartitioned window is safe for the running total.
    part_sizes = (
        store.spark.read.parquet(store._table_path("blocks"))
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", start.alias("start")).write.parquet(
        store._table_path("parts")
    )
    return store


def _count_ids(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Each task emits one partial count per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), BLOCK_TOKENS):
                counts += np.bincount(
                    ids[start : start + BLOCK_TOKENS], minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = tokenized_df.select("ids").mapInArrow(
        count_partition, "token_id bigint, seen bigint"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _encode_blocks(
    sorted_df: DataFrame,
    frequency_table: FrequencyTable,
    id_dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            data, byte_offsets = flatten_bytes(batch["ids"])
            ids = data.view(id_dtype)
            offsets = byte_offsets // id_dtype.itemsize
            for row_slice in iter_row_slices(offsets, block_tokens):
                doc_offsets = offsets[row_slice.start : row_slice.stop + 1]
                stream, checkpoints = frequency_table.encode(
                    ids[doc_offsets[0] : doc_offsets[-1]]
                )
                block = {
                    "part": batch["part"][0].as_py(),
                    "position": position,
                    "n_tokens": doc_offsets[-1] - doc_offsets[0],
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "doc_tokens": np.diff(doc_offsets),
                    "checkpoints": [checkpoint._asdict() for checkpoint in checkpoints],
                    "stream": stream,
                }
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
                position += block["n_tokens"]

    return sorted_df.mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
