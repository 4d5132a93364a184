import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stocklight.llm.arrays import flatten_bytes
from stocklight.llm.byte_bpe import ByteVocabulary, encode_documents, merge_chunk_starts
from stocklight.llm.pretokens import (
    SPLIT_PATTERN,
    character_classes,
    find_pretoken_starts,
)
from stocklight.llm.queries import (
    BYTE_RANKS_FILE,
    byte_bpe_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.corpus import to_multiset, documents, generate_text, read_table_as_dict

FRAGMENTS = [
    "'",
    "'ll",
    "'re",
    "s",
    "l",
    "d",
    "a" * 9,
    " ",
    " " * 9,
    "\n",
    "\xa0",
    "　",
    "1",
    "²",
    "!",
    "é",
    "😀",
    "\0",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def get_piece_starts(data):
    return find_pretoken_starts(data, np.array([0, len(data)]), character_classes())


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_unchunked_token_ids_match_tiktoken(vocabulary, library_ids, texts):
    data, offsets = flatten_bytes(pa.array(texts))
    token_ids = vocabulary.encode_pieces(
        data, find_pretoken_starts(data, offsets, character_classes()), offsets
    )
    assert token_ids.to_pylist() == list(map(library_ids, texts))


@settings(deadline=None, database=None, max_examples=600)
@given(EDGE_CASE_TEXT_STRATEGY.filter(bool), st.integers(1, 30), st.integers(0, 20))
def test_merged_chunk_starts_match_single_scan_for_any_chunking(
    text, chunk_bytes, overlap_bytes
):
    data = np.frombuffer(text.encode(), np.uint8)
    chunk_starts = [
        offset + get_piece_starts(data[offset : offset + chunk_bytes + overlap_bytes])
        for offset in range(0, len(data), chunk_bytes)
    ]
    assert (
        merge_chunk_starts(data, chunk_starts, character_classes()).tolist()
        == get_piece_starts(data).tolist()
    )


@pytest.mark.parametrize("chunk_bytes, overlap_bytes", [(997, 16), (32_768, 256)])
def test_edge_case_documents_round_trip(
    spark, vocabulary, library_ids, chunk_bytes, overlap_bytes
):
    long_text = generate_text(1, 60_000).replace("e", "é")
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, "<|endoftext|><|end0of0piece|>"),
        (None, long_text),
        (5, long_text),
        (5, long_text),
    ]
    rows += [
        (5, "ab" * 50_000 + " end"),
        (6, "a" + " " * 40_000 + "b"),
        (7, "".join(FRAGMENTS) * 1_000),
    ]
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, chunk_bytes, overlap_bytes
    )
    actual = (
        encoded_df.withColumn("decoded", vocabulary.decode("token_ids"))
        .toArrow()
        .to_pylist()
    )
    assert to_multiset(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    ) == to_multiset(
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(
    spark, vocabulary, library_ids
):
    token_ids = library_ids("\U000e0100")
    ids_df = spark.createDataFrame(
        [(token_ids[:1],), (token_ids[1:],), (None,)], "ids array<int>"
    )
    head, tail, decoded_null = (
        row[0] for row in ids_df.select(vocabulary.decode("ids")).collect()
    )
    assert head and tail and (head + tail, decoded_null) == ("\U000e0100".encode(), b"")
    with pytest.raises(PythonException):
        spark.sql("SELECT array(999999) AS ids").select(
            vocabulary.decode("ids")
        ).collect()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_corpus_digests_match_tiktoken(spark, extract, library_ids):
    def build_expected_row(doc_id, text):
        token_ids = library_ids(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, token_ids)), text)
            ),
        )

    result_df = byte_bpe_round_trip(spark, extract)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(result_df.collect()) == sorted(
        build_expected_row(*row)
        for row in read_table_as_dict(extract, "documents", "doc_id", "text").items()
    )
