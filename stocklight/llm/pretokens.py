r"""Vectorized pre-token boundary detection for the split pattern of GPT-2-style byte-level vocabularies.

The pattern only compares a character's class with that of its neighbours, so it can be evaluated for millions of
characters at once, which is many times faster than matching one pre-token at a time:

- A pre-token starts where the class changes, except after a plain space, which attaches to the following text.
- The last whitespace character before other text also starts a pre-token (``\s+(?!\S)`` does not consume it).
- An English contraction whose apostrophe starts a pre-token forms a pre-token of its own.
"""

import sys
from functools import cache

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncating a text can invalidate at most this many of its trailing pre-token starts.
UNSTABLE_TRAILING_STARTS = 2

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITESPACE_CLASS = 1
_CHAR_CLASS_PATTERNS = {_WHITESPACE_CLASS: r"\s", 2: r"\p{L}", 3: r"\p{N}"}
_SURROGATES = range(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, computed with tiktoken's regex engine to match its Unicode version."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(characters)).decode()
        class_lookup[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = class_id
    return class_lookup


def find_pretoken_starts(
    data: np.ndarray, offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the sorted byte positions where pre-tokens start, for the texts stored in ``data`` at ``offsets``.

    Invalid UTF-8 bytes, such as those at a chunk boundary, are treated as symbols.
    """
    texts = [
        data[a:b].tobytes().decode(errors="surrogateescape")
        for a, b in zip(offsets, offsets[1:])
    ]
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    char_classes = class_lookup[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.cumsum([0, *map(len, texts)])] = True

    is_start = is_text_boundary.copy()
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[1:-1]
    is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_start[:-2] |= class_changes & (char_classes[:-1] == _WHITESPACE_CLASS)

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(contraction, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction) + 1] = False, True

    multibyte = np.flatnonzero(code_points > 0x7F)
    multibyte = multibyte[
        (code_points[multibyte] < _SURROGATES.start)
        | (code_points[multibyte] >= _SURROGATES.stop)
    ]
    continuation_idx = np.repeat(
        multibyte + 1,
        1 + (code_points[multibyte] > 0x7FF) + (code_points[multibyte] > 0xFFFF),
    )
    return np.flatnonzero(np.insert(is_start[:-1], continuation_idx, False))
