"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes separately."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each match of this pattern is one word: a contraction, or a run of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


class Pretokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` by comparing the character classes of adjacent characters.

    This is about ten times as fast as running the regex, and avoids allocating a Python object per word.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = _split_at_code_points(
            code_points.tobytes().decode("utf-32-le", "replace"),
            np.arange(len(code_points) + 1),
        ).cast(pa.string())
        self._kinds = np.full(len(code_points), _SIGN, np.uint8)
        self._kinds[pc.indices_nonzero(pc.utf8_is_alpha(all_chars))] = _LETTER
        self._kinds[pc.indices_nonzero(pc.utf8_is_numeric(all_chars))] = _NUMBER
        self._kinds[_WHITESPACE_CODE_POINTS] = _SPACE

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of words, encoded as UTF-8 bytes."""
        strings = texts.to_pylist()
        # Pad the end so that lookahead from the last character stays in bounds.
        joined = "".join([*strings, "\0\0\0"])
        text_starts = np.cumsum([0, *map(len, strings)])
        word_starts = self._word_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts),
            _split_at_code_points(joined, word_starts),
        )

    def _word_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[text_starts] = True
        is_word_start = is_text_start | (char_classes != np.roll(char_classes, 1))
        # Split the last whitespace character before a word off its run. A plain space becomes that word's prefix.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_word_start[: text_starts[-1] + 1])


def _split_at_code_points(text: str, positions: np.ndarray) -> pa.Array:
    """Return the UTF-8 byte slices of ``text`` between consecutive code point ``positions``."""
    data = np.frombuffer(text.encode() + b"\0", np.uint8)
    offsets = np.flatnonzero(data & 0xC0 != 0x80)[positions].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
