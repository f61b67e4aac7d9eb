"""The two feature views used for co-training: text content and page metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmatch.llm.rows import let, elementwise_udf, text_or_empty
from starmatch.llm.words import GOLDEN_RATIO_64, hash_ngrams

# Character classes whose relative frequencies are used as features.
_PUNCTUATION_GROUPS = (".,;:", "!?", "\"'()-", "#$%&*@^~", "|/\\<>=+_[]{}`")
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_PUNCTUATION_GROUPS,
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
_WORD_BUCKETS = 48
_CATEGORY_BUCKETS = 32
# Added to the byte or word count in ratio denominators, since ratios are noisy for very short texts.
_LENGTH_SMOOTHING = 10


def content_view() -> Column:
    """Build content features: relative frequencies of character classes, repeated words and phrases, and hashed words."""
    return elementwise_udf(_extract_content_features, "ARRAY<FLOAT>")(text_or_empty())


def metadata_view(categories: Sequence[str]) -> Column:
    """Build metadata features: page size, layout and the hashed ``categories`` columns. Word content is not used."""
    text = text_or_empty()

    def count_segments(separator: str) -> Column:
        return (
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1
        )

    def layout_features(n: Column) -> Column:
        logs = [
            F.log1p(value)
            for value in (n.chars, n.lines, n.chars / n.lines, n.gaps / n.lines)
        ]
        ratios = [
            n.gaps / (n.chars + _LENGTH_SMOOTHING),
            n.lines / (n.chars + _LENGTH_SMOOTHING),
            n.chars / (n.bytes + _LENGTH_SMOOTHING),
        ]
        return F.array(*logs, *ratios, *(value * value for value in logs + ratios))

    def one_hot(buckets: Column) -> Column:
        bucket_ids = F.sequence(F.lit(0), F.lit(_CATEGORY_BUCKETS - 1))
        return F.transform(
            bucket_ids,
            lambda bucket_id: F.array_contains(buckets, bucket_id).cast("double"),
        )

    sizes = {
        "chars": F.length(text),
        "bytes": F.octet_length(text),
        "lines": count_segments("\n"),
        "gaps": count_segments(" "),
    }
    buckets = F.array(
        *(
            F.pmod(F.hash(F.lit(name), name), F.lit(_CATEGORY_BUCKETS))
            for name in categories
        )
    )
    numeric_features = let(
        F.struct(*(size.alias(name) for name, size in sizes.items())), layout_features
    )
    return F.concat(numeric_features, let(buckets.cast("array<int>"), one_hot)).cast(
        "array<float>"
    )


def _extract_content_features(text: str) -> np.ndarray:
    data = text.encode()
    char_class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    words = hash_ngrams(data.lower().split(), 1)
    trigrams = np.sort(
        (words[:-2] * GOLDEN_RATIO_64 + words[1:-1]) * GOLDEN_RATIO_64 + words[2:]
    )
    repeat_counts = [
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(words[2:] == words[:-2]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    ]
    bucket_counts = np.bincount(
        (words % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    ratios = np.concatenate(
        [
            char_class_counts / (len(data) + _LENGTH_SMOOTHING),
            np.array(repeat_counts) / (len(words) + _LENGTH_SMOOTHING),
        ]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), bucket_counts / (len(words) + _LENGTH_SMOOTHING)],
        dtype=np.float32,
    )
