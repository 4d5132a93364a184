import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stocklight.llm import rans, tokenizer
from stocklight.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_files,
    resolve_tokenizer_path,
)
from stocklight.llm.rans import PRECISION_BITS, CorruptBlockError, FrequencyTable
from stocklight.llm.token_store import TokenStore, write_token_store
from stocklight.llm.tokenizer import TextTokenizer
from tests.llm.corpus import documents, generate_text, read_table_as_dict


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def by_word():
    return TextTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True
    )


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize("count", [1, 511, 513, 5_000, 1_200_001])
def test_spans_decode_independently_to_original_ids(count):
    ids = generate_skewed_ids(count)
    table = FrequencyTable.from_counts(np.bincount(ids))
    assert table.frequencies.sum() == 1 << PRECISION_BITS
    stream, checkpoints = table.encode(ids)
    assert len(checkpoints) == -(-count // (rans.MAX_LANES * rans.STEPS_PER_SPAN))
    spans = [table.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)]
    assert np.array_equal(np.concatenate(spans[::-1]), ids)


def test_encoded_block_size_is_close_to_entropy_bound():
    counts = np.bincount(ids := generate_skewed_ids(1_000_000))
    stream, checkpoints = FrequencyTable.from_counts(counts).encode(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.03 * entropy_bytes
    )


def test_single_symbol_encodes_to_empty_stream_and_unseen_symbol_raises():
    table = FrequencyTable.from_counts(np.array([0, 0, 9]))
    stream, [checkpoint] = table.encode(np.full(900, 2))
    assert stream == b"" and table.decode(stream, checkpoint).tolist() == [2] * 900
    with pytest.raises(ValueError, match="no slot"):
        table.encode(np.array([1]))


def test_decode_detects_corruption():
    table = FrequencyTable.from_counts(np.bincount(ids := generate_skewed_ids(5_000)))
    stream, [checkpoint] = table.encode(ids)
    for corrupted_stream in (
        stream[:100] + bytes([stream[100] ^ 1]) + stream[101:],
        stream[:-9],
    ):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupted_stream, checkpoint)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\xa0 ́'sΣσİßAe1.<|>世😀") | st.text(), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(library_ids, by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(library_ids, by_word, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 50)
    for text in (
        generate_text(1, 40),
        generate_text(2, 200),
        generate_text(1, 40) + " <|endoftext|>",
    ):
        assert by_word.encode(pa.array([text]))[0].tolist() == library_ids(text)
        assert TextTokenizer(by_word.definition).encode(pa.array([text]))[
            0
        ].tolist() == library_ids(text)


def test_edge_case_documents_round_trip_in_id_order_across_partitions_and_blocks(
    spark, settings, tmp_path, library_ids, by_word
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (5, "twice"),
        (5, "twice"),
        (6, generate_text(6, 30_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 200)]
    write_token_store(
        documents(spark, rows[::-1]),
        str(tmp_path),
        by_word,
        end_id=70_000,
        block_tokens=500,
    )

    store = TokenStore(spark, str(tmp_path))
    expected = [[*library_ids(text), 70_000] for _, text in rows]
    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, expected))][
        :-1
    ]
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in stored_rows
    ] == expected

    start = stored_rows[6].start - 7
    stop = stored_rows[40].start + 3
    range_bytes = b"".join(
        row.token_ids for row in sorted(store.tokens_between(start, stop).collect())
    )
    assert np.frombuffer(range_bytes, "<u4").tolist() == sum(expected, [])[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, rows[:1]), str(tmp_path), by_word, end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path, by_word):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), by_word, end_id=2)
        .documents()
        .collect()
        == []
    )


def test_token_files_match_reference_tokenizer(spark, small_extract, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_as_dict(small_extract, "documents", "doc_id", "text").items()
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_files(spark, small_extract).collect()) == expected
