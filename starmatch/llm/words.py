"""Word tokenization, word offsets in the original text, and n-gram hashing.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased, so normalization
preserves character offsets and the n-th word of a text always corresponds to its n-th span.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_ASCII_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte).isalnum() else " ") for byte in range(128)
)
_BYTE_NORMALIZATION_TABLE = _ASCII_NORMALIZATION_TABLE + bytes(range(128, 256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and exclusive end offset of each word, in code points."""
    return [match.span() for match in _WORD_PATTERN.finditer(text)]


def hash_ngrams(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``ngram_size`` words, in order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_ngrams = max(len(words) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers, so that similar inputs give uncorrelated outputs."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
