"""Vectorized word splitting and shingling. Dictionary encoding lets string operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stocklight.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_code = pc.index(vocabulary, "").as_py()
    if empty_code < 0:
        return TokenizedTexts(vocabulary, codes, offsets)
    empty_positions = np.flatnonzero(codes == empty_code)
    codes = np.delete(codes, empty_positions)
    vocabulary = pa.concat_arrays(
        [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
    )
    return TokenizedTexts(
        vocabulary,
        codes - (codes > empty_code),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``shingle_size`` words. A shorter text yields one hash, and a text without words none."""
    row_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(word_hashes))
    remaining_words = offsets[1:][row_indices] - positions
    hashes = word_hashes
    for step in range(1, shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + np.roll(word_hashes, -step) * (
            remaining_words > step
        )
    word_counts = np.diff(offsets)
    is_shingle_start = (remaining_words >= shingle_size) | (
        positions == offsets[row_indices]
    )
    return mix64(hashes[is_shingle_start]), lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new row offsets."""
    sorted_values = values.copy()
    for row in np.split(sorted_values, offsets[1:-1]):
        row.sort()
    is_first_occurrence = np.ones(len(sorted_values) + 1, bool)
    is_first_occurrence[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first_occurrence[offsets] = True
    return (
        sorted_values[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )
