"""Byte-level BPE for texts of any length, producing the same token ids as tiktoken does on the full text.

Long texts are split into overlapping chunks that are pre-tokenized in separate tasks. A chunk starts at an arbitrary
byte, so its first pretokens may be wrong. However, the pattern has no lookbehind: once adjacent chunks share a
boundary, all later boundaries agree, so the chunks are joined there. BPE merges never cross pretoken boundaries, so
each distinct pretoken is then encoded independently. Texts that fit in one chunk need no reassembly or shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from stocklight.llm.arrays import (
    to_binary_array,
    iter_row_slices,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_texts,
    to_struct_array,
)
from stocklight.llm.pretokens import (
    UNSTABLE_TRAILING_STARTS,
    character_classes,
    find_pretoken_starts,
)

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

# A pretoken never contains a letter next to a digit, so this can safely delimit many pretokens in one encoder call.
_PRETOKEN_SEPARATOR = "<|end0of0piece|>"
_DECODE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """The contents of a BPE rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""

    ranks: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a rank file. Its contents are sent to the executors, so only the driver needs the file."""
        return cls(Path(path).read_bytes())

    def encode_pieces(
        self, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text at ``offsets`` in ``data``, given the pretoken offsets ``starts``."""
        pretokens = (
            to_binary_array(data, np.append(starts, len(data)))
            .view(pa.string())
            .dictionary_encode()
        )
        encoder = _build_bpe_encoder(self.ranks)
        distinct_pretokens = pretokens.dictionary.to_numpy(zero_copy_only=False)
        delimited_ids = encoder.encode_to_numpy(
            _PRETOKEN_SEPARATOR.join(["", *distinct_pretokens, ""]),
            allowed_special="all",
        )
        sep_indices = np.flatnonzero(delimited_ids == encoder.max_token_value)
        ids_by_pretoken = to_list_array(
            np.delete(delimited_ids, sep_indices).astype(np.int32),
            sep_indices - np.arange(len(sep_indices)),
        )
        ids, pretoken_offsets = flatten_lists(ids_by_pretoken.take(pretokens.indices))
        return to_list_array(ids, pretoken_offsets[np.searchsorted(starts, offsets)])

    def decode_lists(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists decode as empty; null or unknown ids raise an error."""
        token_bytes = _build_decode_table(self.ranks).take(token_ids.flatten())
        if token_bytes.null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        data, token_offsets = flatten_bytes(token_bytes)
        return to_binary_array(data, token_offsets[flatten_lists(token_ids)[1]])

    def decode(self, token_ids: Column | str) -> Column:
        """Apply ``decode_lists`` to a column of token ids."""

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in iter_row_slices(
                    flatten_lists(id_lists)[1], _DECODE_BATCH_SIZE
                ):
                    yield self.decode_lists(id_lists[row_slice])

        return decode_batches(token_ids)


def encode_documents(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    round_trip: bool = False,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keys`` and ``token_ids`` for each row, without special tokens. The ids do not depend on chunk size.

    ``round_trip`` adds a ``decoded`` bytes column, computed in the same UDF to avoid a second Python worker per task.
    Null or empty texts produce no ids, and invalid UTF-8 bytes become replacement characters. Duplicate rows and rows
    with null keys are preserved, other columns are ignored, and empty input produces an empty result.
    """
    if chunk_bytes < 1 or overlap_bytes < 0:
        raise ValueError(
            "Chunks must hold at least one byte, and their overlap cannot be negative."
        )
    char_classes = character_classes()
    result_fields = "token_ids array<int>" + (", decoded binary" if round_trip else "")

    def encode(
        data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        ids = vocabulary.encode_pieces(data, starts, offsets)
        return {"token_ids": ids} | (
            {"decoded": vocabulary.decode_lists(ids)} if round_trip else {}
        )

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        return to_struct_array(
            **encode(data, find_pretoken_starts(data, offsets, char_classes), offsets)
        )

    @arrow_udf("binary")
    def build_boundary_bitmaps(chunks: pa.Array) -> pa.Array:
        bitmaps = []
        for chunk in chunks:
            is_start = np.zeros(
                len(data := np.frombuffer(chunk.as_py(), np.uint8)), bool
            )
            is_start[_scan_chunk(data, 0, len(data), char_classes)] = True
            bitmaps.append(np.packbits(is_start).tobytes())
        return pa.array(bitmaps, pa.binary())

    def encode_chunks(chunks: pa.Table) -> pa.Table:
        rows = chunks.sort_by("offset").select(["offset", "bytes", "bits"]).to_pylist()
        data = np.frombuffer(
            b"".join(row["bytes"][:chunk_bytes] for row in rows), np.uint8
        )
        starts_by_chunk = [
            row["offset"]
            + np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8)))
            for row in rows
        ]
        encoded = encode(
            data,
            merge_chunk_starts(data, starts_by_chunk, char_classes),
            np.array([0, len(data)]),
        )
        return pa.table({name: chunks[name][:1] for name in (*keys, "count")} | encoded)

    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes + overlap_bytes
    encoded_col = map_texts(
        "text", encode_short_texts, f"struct<{result_fields}>"
    ).alias("encoded")
    short_df = (
        documents.filter(~is_long).select(*keys, encoded_col).select(*keys, "encoded.*")
    )

    bytes_df = documents.filter(is_long).select(
        *keys, make_valid_utf8("text").cast("binary").alias("whole")
    )
    offsets = explode(sequence(lit(0), length("whole") - 1, lit(chunk_bytes)))
    exploded_df = bytes_df.withColumn("digest", xxhash64("whole")).withColumn(
        "offset", offsets
    )
    chunk = substring("whole", col("offset") + 1, chunk_bytes + overlap_bytes).alias(
        "bytes"
    )
    scanned_df = (
        exploded_df.groupBy(*keys, "digest", "offset", chunk)
        .count()
        .withColumn("bits", build_boundary_bitmaps("bytes"))
    )
    schema = f"{documents.select(*keys).schema.toNullable().toDDL()}, count bigint, {result_fields}"
    merged_df = scanned_df.groupBy(*keys, "digest").applyInArrow(encode_chunks, schema)
    long_df = merged_df.withColumn("copy", explode(sequence(lit(1), "count"))).drop(
        "count", "copy"
    )
    return short_df.union(long_df)


def merge_chunk_starts(
    data: np.ndarray, starts_by_chunk: Sequence[np.ndarray], char_classes: np.ndarray
) -> np.ndarray:
    """Merge the pretoken starts found independently in overlapping chunks into the correct starts for ``data``.

    A pretoken longer than the overlap leaves adjacent chunks without a common boundary. In that case, rescan from the
    last stable boundary, doubling the window until the scan shares a boundary with the next chunk or passes it.
    """
    finalized, current_starts = [], starts_by_chunk[0]
    for next_starts in starts_by_chunk[1:]:
        stop = next_starts[0] + 1
        while not len(
            common := np.intersect1d(
                _stable_starts(current_starts),
                _stable_starts(next_starts),
                assume_unique=True,
            )
        ):
            stable = _stable_starts(current_starts)
            if stable[-1] >= next_starts[-1]:
                break
            stop = min(2 * max(stop, current_starts[-1] + 1) - stable[-1], len(data))
            finalized.append(stable[:-1])
            current_starts = _scan_chunk(data, stable[-1], stop, char_classes)
            if stop == len(data):
                return np.concatenate([*finalized, current_starts])
        if len(common) and next_starts[-1] >= current_starts[-1]:
            finalized.append(current_starts[current_starts < common[0]])
            current_starts = next_starts[next_starts >= common[0]]
    stable = _stable_starts(current_starts)
    return np.concatenate(
        [
            *finalized,
            stable[:-1],
            _scan_chunk(data, stable[-1], len(data), char_classes),
        ]
    )


def _stable_starts(starts: np.ndarray) -> np.ndarray:
    """Return the starts that bytes after the scanned range cannot change, assuming the first start is correct."""
    return starts[: max(len(starts) - UNSTABLE_TRAILING_STARTS, 1)]


def _scan_chunk(
    data: np.ndarray, start: int, stop: int, char_classes: np.ndarray
) -> np.ndarray:
    return start + find_pretoken_starts(
        data[start:stop], np.array([0, stop - start]), char_classes
    )


def _parse_ranks(ranks: bytes) -> dict[bytes, int]:
    fields = ranks.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


@lru_cache(maxsize=1)
def _build_bpe_encoder(ranks: bytes) -> tiktoken.Encoding:
    """Build an encoder that applies BPE merges within each delimited pretoken, without splitting it further."""
    token_to_id = _parse_ranks(ranks)
    special_tokens = {_PRETOKEN_SEPARATOR: max(token_to_id.values()) + 1}
    return tiktoken.Encoding(
        "pieces",
        pat_str=r"[\s\S]+",
        mergeable_ranks=token_to_id,
        special_tokens=special_tokens,
    )


@lru_cache(maxsize=1)
def _build_decode_table(ranks: bytes) -> pa.Array:
    id_to_token = {rank: token for token, rank in _parse_ranks(ranks).items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
