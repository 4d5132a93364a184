"""Batch tokenization with the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stocklight.llm.arrays import iter_row_slices, flatten_bytes, flatten_lists
from stocklight.llm.words import split_words

REMEMBERED_WORDS = 1_000_000
_BYTES_PER_CALL = 100_000


@dataclass(frozen=True)
class TextTokenizer:
    """Batch tokenizer built from ``definition``, the contents of a ``tokenizer.json``.

    Special tokens are never added, and any that appear in the input are encoded as ordinary text.

    Set ``by_word`` only for a tokenizer that splits on whitespace and discards it. Texts are then encoded word by
    word using an LRU cache, which is several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> Self:
        """Load a ``tokenizer.json``. Its contents are sent to the executors, so only the driver needs the file."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    @property
    def id_count(self) -> int:
        return max(_get_encoder(self.definition).tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if not self.by_word:
            return flatten_lists(_get_encoder(self.definition).encode(texts))
        words = split_words(texts.cast(pa.string()))
        ids, word_offsets = flatten_lists(
            _get_encoder(self.definition).recall(words.vocabulary).take(words.codes)
        )
        return ids, word_offsets[words.offsets]


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for row_slice in iter_row_slices(flatten_bytes(texts)[1], _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for ``words``, which must be distinct. Encode cache misses and update the LRU cache."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self.encode(words.take(cache_misses))]).take(
            cache_indices
        )
        self._words = pa.concat_arrays([words, self._words.filter(input_indices < 0)])[
            :REMEMBERED_WORDS
        ]
        self._ids = pa.concat_arrays([ids, self._ids.filter(input_indices < 0)])[
            :REMEMBERED_WORDS
        ]
        return ids


_get_encoder = lru_cache(maxsize=1)(_Encoder)
