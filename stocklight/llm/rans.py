"""Static range asymmetric numeral system (rANS) coding for a block of token ids (Duda, 2013; Giesen, 2014).

Tokens are interleaved round-robin across lanes. Each lane has a 64-bit state and all share one stream of 32-bit words,
so each vectorized step codes one token per lane. A checkpoint stores the lane states and stream offset at the start of
a span of tokens, plus the span's checksum, so spans can be decoded independently and corruption is detected.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

PRECISION_BITS = 22
MAX_LANES = 1_024
STEPS_PER_SPAN = 512

_WORD_BITS = 32
_MIN_STATE = 1 << 31
_STATE_BITS = 63


class CorruptBlockError(ValueError):
    """Raised when a stored block is truncated or fails checksum validation."""


class Checkpoint(NamedTuple):
    first_token: int
    n_tokens: int
    first_word: int
    states: bytes
    crc32: int


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized token frequencies: each token id gets ``frequencies[id]`` of the ``2 ** PRECISION_BITS`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table that gives each observed id one slot and allocates the rest in proportion to ``counts``."""
        is_observed = counts > 0
        remaining_slots = (1 << PRECISION_BITS) - int(is_observed.sum())
        if remaining_slots < 0:
            raise ValueError(
                f"More than {1 << PRECISION_BITS} different token ids cannot be coded."
            )
        cumulative_slots = np.rint(
            np.cumsum(counts) / max(counts.sum(), 1) * remaining_slots
        )
        return cls(
            (is_observed + np.diff(cumulative_slots, prepend=0)).astype(np.uint64)
        )

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block into a stream and its checkpoints. Encoding runs backwards so that decoding runs forwards."""
        num_lanes = min(len(ids) // STEPS_PER_SPAN + 1, MAX_LANES)
        span_size = num_lanes * STEPS_PER_SPAN
        states = np.full(num_lanes, _MIN_STATE, np.uint64)
        words, num_words, checkpoints = [np.empty(0, "<u4")], 0, []
        for span_start in reversed(range(0, len(ids), span_size)):
            tokens = ids[span_start : span_start + span_size]
            frequencies = self.frequencies[tokens]
            first_slots = self._first_slots[tokens]
            if not frequencies.all():
                raise ValueError("A token id has no slot in the frequency table.")
            state_limits = frequencies << (_STATE_BITS - PRECISION_BITS)
            for start in reversed(range(0, len(tokens), num_lanes)):
                step = slice(start, start + num_lanes)
                active_states = states[: len(tokens) - start]
                renorm_lanes = np.flatnonzero(active_states >= state_limits[step])
                words.append(active_states[renorm_lanes].astype("<u4"))
                num_words += len(renorm_lanes)
                active_states[renorm_lanes] >>= _WORD_BITS
                quotients, remainders = np.divmod(active_states, frequencies[step])
                active_states[:] = (
                    (quotients << PRECISION_BITS) + remainders + first_slots[step]
                )
            state_bytes = states.astype("<u8").tobytes()
            checkpoints.append(
                Checkpoint(
                    span_start, len(tokens), -num_words, state_bytes, _crc(tokens)
                )
            )
        rebased_checkpoints = [
            ckpt._replace(first_word=num_words + ckpt.first_word)
            for ckpt in reversed(checkpoints)
        ]
        return np.concatenate(words[::-1]).tobytes(), rebased_checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode one span and return its token ids as little-endian unsigned 32-bit integers."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)[checkpoint.first_word :]
        states = np.frombuffer(checkpoint.states, "<u8").astype(np.int64)
        frequencies = self.frequencies.view(np.int64)
        first_slots = self._first_slots.view(np.int64)
        ids = np.empty(checkpoint.n_tokens, "<u4")
        for start in range(0, len(ids), len(states)):
            states = states[: len(ids) - start]
            slots = states & ((1 << PRECISION_BITS) - 1)
            ids[start : start + len(states)] = tokens = self._id_of_slot[slots].astype(
                np.int64
            )
            states = (
                frequencies[tokens] * (states >> PRECISION_BITS)
                + slots
                - first_slots[tokens]
            )
            renorm_lanes = np.flatnonzero(states < _MIN_STATE)
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream ends before its tokens do.")
            states[renorm_lanes] = (states[renorm_lanes] << _WORD_BITS) | words[
                : len(renorm_lanes)
            ]
            words = words[len(renorm_lanes) :]
        if _crc(ids) != checkpoint.crc32:
            raise CorruptBlockError("The decoded tokens do not match their checksum.")
        return ids


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
