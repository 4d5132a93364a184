"""Fixed-length, document-level style features for the quality classifier.

Each feature is the square root of a per-word frequency, quantized to one byte. Frequencies have a natural scale, so
they are not standardised: regularisation then favours large differences over rare patterns. Semantic features are
deliberately excluded, or the model would reject every language and topic missing from its small trusted sample.
"""

import string

import numpy as np
import pyarrow as pa

from stocklight.llm.arrays import flatten_bytes, offsets_to_row_indices
from stocklight.llm.words import distinct_per_row, hash_shingles, mix64, split_words

# Two more byte classes are implicit: one for non-ASCII bytes and one for all remaining symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_WORD_LENGTH_BINS = (2, 3, 4, 6, 8, 11, 16, 25)
_REPETITION_NGRAM_SIZES = (2, 5)
# Added to every word count so that very short texts are not treated as strong evidence.
_SMOOTHING_WORDS = 4

FEATURE_COUNT = (
    _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES
    + _NUM_BYTE_CLASSES
    + len(_WORD_LENGTH_BINS)
    + 1
    + len(_REPETITION_NGRAM_SIZES)
    + 2
)

_BYTE_TO_CLASS = np.where(
    np.arange(256) < 128, _NUM_BYTE_CLASSES - 1, _NUM_BYTE_CLASSES - 2
).astype(np.uint8)
for _kind, _characters in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a uint8 feature vector per text, covering word shapes, word lengths, repetition and line breaks."""
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    byte_classes = _BYTE_TO_CLASS[vocab_bytes]
    word_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))[
        words.codes
    ]

    def histogram(word_bins: np.ndarray, num_bins: int) -> np.ndarray:
        flat_indices = row_indices * num_bins + word_bins.astype(np.int64)[words.codes]
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            len(texts), num_bins
        )

    def count_duplicate_shingles(shingle_size: int) -> np.ndarray:
        shingles, offsets = hash_shingles(word_hashes, words.offsets, shingle_size)
        return np.diff(offsets - distinct_per_row(shingles, offsets)[1])

    class_masks = np.bitwise_or.reduceat(1 << byte_classes, vocab_offsets[:-1])
    mask_to_classes = (
        np.arange(1 << _NUM_BYTE_CLASSES)[:, None] >> np.arange(_NUM_BYTE_CLASSES)
    ) & 1
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    text_bytes, text_offsets = flatten_bytes(texts)
    counts = np.column_stack(
        [
            histogram(
                byte_classes[vocab_offsets[:-1]] * _NUM_BYTE_CLASSES
                + byte_classes[vocab_offsets[1:] - 1],
                _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES,
            ),
            histogram(class_masks, 1 << _NUM_BYTE_CLASSES) @ mask_to_classes,
            histogram(
                np.digitize(np.diff(vocab_offsets), _WORD_LENGTH_BINS),
                len(_WORD_LENGTH_BINS) + 1,
            ),
            *map(count_duplicate_shingles, _REPETITION_NGRAM_SIZES),
            np.bincount(row_indices[1:][is_adjacent_repeat], minlength=len(texts)),
            np.diff(
                np.searchsorted(np.flatnonzero(text_bytes == ord("\n")), text_offsets)
            ),
        ]
    )
    frequencies = np.minimum(counts / (words.counts[:, None] + _SMOOTHING_WORDS), 1)
    return np.rint(255 * np.sqrt(frequencies)).astype(np.uint8)
