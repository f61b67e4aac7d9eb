"""Reverse leetspeak, inserted separators and repeated letters with a noisy channel decoder.

Each input character has a few candidate decodings, each with a cost: "1" may be "i" or "l", and a repeated letter or a
separator may be deleted. The candidates for a span of text form a lattice, and the Viterbi algorithm finds the path
that minimizes the sum of those costs and the surprisal under a character language model. Spans that look obfuscated
are decoded first. Then every remaining doubled letter and space is considered for deletion (see ``insertions``).
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc

from starmatch.llm.character_model import (
    WORD_BOUNDARY,
    CharNgramModel,
    advance_context,
    char_to_symbol,
)
from starmatch.llm.insertions import (
    FURTHER_REPEAT_COST,
    REPEAT_COST,
    SPLIT_COST,
    NgramCosts,
    DecodedText,
    drop_insertions,
)

# The letters that each digit or symbol can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"},
}
# Channel edit costs in nats, the same unit as the language model's surprisal.
_HOMOGLYPH_COST = 1.5
_SPACING_COST = 0.3
# Clean text rarely has a digit or symbol next to a letter, or two isolated letters in a row.
_ANOMALY_COST = 4.0

_LEET_CHAR_PATTERN = "[0-9@$!|+*]"
_LETTER_PATTERN = r"[a-z\x{C0}-\x{24F}\x{370}-\x{52F}]"
_GLYPH_PATTERN = f"[{_LEET_CHAR_PATTERN[1:-1]}{_LETTER_PATTERN[1:-1]}]"
_NON_GLYPH_PATTERN = f"[^{_GLYPH_PATTERN[1:]}"
_SEPARATORS = " .,_~/-"
_REPEATABLE_LETTERS = string.ascii_lowercase + "áàâäçéèêíñóôöúüß"
_DOUBLE, _TRIPLE = (
    "|".join(letter * n for letter in _REPEATABLE_LETTERS) for n in (2, 3)
)
_ANOMALOUS_WORD_PATTERN = f"{_GLYPH_PATTERN}*(?:{_LEET_CHAR_PATTERN}{_LETTER_PATTERN}|{_LETTER_PATTERN}[0-9@$|+]|{_TRIPLE}|(?:{_DOUBLE}){{3}}){_GLYPH_PATTERN}*"
_SPLIT_WORD_PATTERN = (
    f"{_GLYPH_PATTERN}*{_LETTER_PATTERN}{_GLYPH_PATTERN}*(?:[._~-]{_GLYPH_PATTERN}+)+"
)
_SPACED_WORD_PATTERN = f"(?:^|{_NON_GLYPH_PATTERN})(?:{_GLYPH_PATTERN}[{_SEPARATORS}]{{1,3}}){{2,}}{_GLYPH_PATTERN}(?:{_NON_GLYPH_PATTERN}|$)"
_OBFUSCATION_PATTERN = (
    f"{_SPACED_WORD_PATTERN}|{_SPLIT_WORD_PATTERN}|{_ANOMALOUS_WORD_PATTERN}"
)
# Invisible characters that get inserted into words, plus the null character, which is used below to delimit spans.
_INVISIBLE_CHAR_PATTERN = r"[\x00\xAD\x{200B}-\x{200F}\x{2060}\x{FEFF}]"
_REMEMBERED_STRETCHES = 1 << 16
_REMEMBERED_LENGTH = 64


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization, convert to lowercase and remove invisible characters."""
    lowered = pa.array(
        [unicodedata.normalize("NFKC", text).lower() for text in texts.to_pylist()],
        pa.string(),
    )
    return pc.replace_substring_regex(lowered, _INVISIBLE_CHAR_PATTERN, "")


def undisguised_parts(texts: pa.Array) -> list[str]:
    """Return the normalized texts without suspicious spans, so that a language model does not learn the noise."""
    return pc.replace_substring_regex(
        normalize_texts(texts), _OBFUSCATION_PATTERN, " "
    ).to_pylist()


def stretch_grams(texts: pa.Array) -> set[str]:
    """Collect the n-grams on all paths through the lattices of the suspicious spans."""
    ngrams = set()
    for span in {
        span for parts in _split_at_suspicious_spans(texts) for span in parts[1::2]
    }:
        contexts = {advance_context("", WORD_BOUNDARY)}
        for candidates in [*build_lattice(span), [(WORD_BOUNDARY, 0.0)]]:
            symbols = [
                char_to_symbol(candidate) for candidate, _ in candidates if candidate
            ]
            ngrams.update(
                context + symbol for context in contexts for symbol in symbols
            )
            next_contexts = {
                advance_context(context, symbol)
                for context in contexts
                for symbol in symbols
            }
            contexts = (
                next_contexts | contexts
                if len(symbols) < len(candidates)
                else next_contexts
            )
    return ngrams


def _split_at_suspicious_spans(texts: pa.Array) -> list[list[str]]:
    """Split each normalized text into parts, with the suspicious spans at odd indices."""
    delimited = pc.replace_substring_regex(
        normalize_texts(texts), _OBFUSCATION_PATTERN, "\x00\\0\x00"
    )
    return [text.split("\x00") for text in delimited.to_pylist()]


class Deobfuscator:
    def __init__(self, ngrams: Mapping[str, int] | CharNgramModel):
        self._model = (
            ngrams if isinstance(ngrams, CharNgramModel) else CharNgramModel(ngrams)
        )
        self._surprisal = lru_cache(4 * _REMEMBERED_STRETCHES)(self._model.surprisal)
        self._decode_short = lru_cache(_REMEMBERED_STRETCHES)(self.decode)

    def restore(self, texts: pa.Array) -> list[str]:
        """Normalize and deobfuscate the texts."""
        return [
            decoded.text
            for decoded in self.decode_insertions(self.decode_stretches(texts))
        ]

    def decode_insertions(self, texts: Sequence[str]) -> list[DecodedText]:
        return drop_insertions(texts, self._gram_costs)

    @cached_property
    def _gram_costs(self) -> NgramCosts:
        return NgramCosts(self._model)

    def decode_stretches(self, texts: pa.Array) -> list[str]:
        """Normalize the texts and replace each suspicious span with its most likely decoding."""
        decoded_texts = []
        for parts in _split_at_suspicious_spans(texts):
            parts[1::2] = [
                (
                    self.decode(part)
                    if len(part) > _REMEMBERED_LENGTH
                    else self._decode_short(part)
                )
                for part in parts[1::2]
            ]
            decoded_texts.append("".join(parts))
        return decoded_texts

    def decode(self, span: str) -> str:
        """Return the minimum-cost decoding of a span. One path is kept per model context, as a linked list."""
        paths = {advance_context("", WORD_BOUNDARY): (0.0, None)}
        for candidates in [*build_lattice(span), [(WORD_BOUNDARY, 0.0)]]:
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for candidate, cost in candidates:
                    state = context
                    total = path_cost + cost
                    symbol = char_to_symbol(candidate)
                    if candidate and not symbol == context[-1] == WORD_BOUNDARY:
                        state = advance_context(context, symbol)
                        total = total + self._surprisal(context + symbol)
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = total, (candidate, path)
            paths = next_paths
        ((_, (_, path)),) = paths.values()
        decoded_chars = []
        while path:
            candidate, path = path
            decoded_chars.append(candidate)
        return "".join(reversed(decoded_chars))


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings of each character, with their costs."""
    padded = f"   {span}   "
    is_glyph = [char.isalpha() or char in HOMOGLYPHS for char in padded]
    for pos, char in enumerate(span, 3):
        prev_char = padded[pos - 1]
        next_char = padded[pos + 1]
        between_isolated_glyphs = not (
            is_glyph[pos - 1]
            and is_glyph[pos - 2]
            or is_glyph[pos + 1]
            and is_glyph[pos + 2]
        )
        is_interior = 3 < pos < len(span) + 2
        if char in HOMOGLYPHS:
            candidates = [
                (
                    char,
                    (
                        _ANOMALY_COST
                        if any(map(str.isalpha, padded[pos - 2 : pos + 3]))
                        else 0.0
                    ),
                )
            ]
            candidates += [(letter, _HOMOGLYPH_COST) for letter in HOMOGLYPHS[char]]
            if char == "*" and is_interior:
                candidates.append(("", _HOMOGLYPH_COST))
        elif char in _SEPARATORS and is_interior and between_isolated_glyphs:
            candidates = [(char, _ANOMALY_COST), ("", _SPACING_COST)]
        elif char in _SEPARATORS and is_interior:
            candidates = [(char, 0.0), ("", SPLIT_COST)]
        else:
            candidates = [(char, _ANOMALY_COST * (prev_char == char == next_char))]
        if char == prev_char and is_glyph[pos]:
            candidates.append(
                ("", FURTHER_REPEAT_COST if char == padded[pos - 2] else REPEAT_COST)
            )
        yield candidates
