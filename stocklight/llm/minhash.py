"""Text shingling and circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash uses two: the first maps shingles to positions
in a circular universe, and the second, shifted by one position per coordinate, ranks them. All ranks of a shingle are
therefore contiguous in one table, so a signature costs one row lookup per shingle and no additional hashing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from stocklight.llm.arrays import map_texts, matrix_to_list_array, to_struct_array
from stocklight.llm.words import (
    GOLDEN_RATIO_64,
    distinct_per_row,
    hash_shingles,
    hash_strings,
    mix64,
    split_words,
)

UNIVERSE_SIZE = 1 << 20
_LOOKUP_ROWS = 2_048
_STRIP_COLUMNS = 1_024


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity settings and LSH banding parameters for candidate generation.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. With the defaults,
    this false negative rate is 3e-6 at a similarity of 0.8 and below 1e-12 at 0.9.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold_percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"The threshold must be 1 to 100 percent and all sizes positive: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        shingles, offsets = distinct_per_row(
            *hash_shingles(word_hashes, words.offsets, self.shingle_words)
        )
        return np.split(shingles, offsets[1:])[:-1]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute coordinate ``k`` as the minimum ``ranks[(permutation[x] + k) % UNIVERSE_SIZE]`` over shingles ``x``."""
        length = self.bands * self.band_rows
        permutation, shifted_ranks = _permutations(self.seed, length)
        positions = permutation[shingles % UNIVERSE_SIZE]
        min_ranks = np.full(length, UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _LOOKUP_ROWS):
            np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _LOOKUP_ROWS]].min(axis=0),
                out=min_ranks,
            )
        return min_ranks

    def sketch(self, text: Column | str) -> Column:
        """Return a struct column with the shingle set's ``size``, ``digest`` and LSH ``buckets`` (one per band)."""
        return map_texts(
            text,
            self._sketches,
            "struct<size: bigint, digest: binary, buckets: array<bigint>>",
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        return self._suffices(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def similar_pairs(
        self, sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in ``left`` x ``right`` whose ``sets`` meet the threshold, using matrix products."""
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[shingle_ids]
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        cols = np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]]
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for block in np.unique(cols // _STRIP_COLUMNS):
            in_block = cols // _STRIP_COLUMNS == block
            incidence = np.zeros((len(sets), _STRIP_COLUMNS), np.float32)
            incidence[rows[in_block], cols[in_block] % _STRIP_COLUMNS] = 1
            overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
        left_matches, right_matches = np.nonzero(
            self._suffices(overlaps, sizes[left, None] + sizes[right])
        )
        return left[left_matches], right[right_matches]

    def _suffices(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= self.threshold_percent * (size_sum - overlap)
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(
                buckets * GOLDEN_RATIO_64 + signatures[:, row :: self.band_rows]
            )
        return to_struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            buckets=matrix_to_list_array(buckets.view(np.int64)),
        )


@lru_cache(maxsize=1)
def _permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a circular window view whose row ``p`` holds ``length`` ranks starting at ``p``."""
    rng = np.random.RandomState(seed)
    permutation, ranks = (
        rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
    )
    return permutation, sliding_window_view(
        np.concatenate((ranks, ranks[: length - 1])), length
    )
