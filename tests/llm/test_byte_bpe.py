"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes back to the original bytes."""

import hashlib
import random
from itertools import compress

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmatch.llm import byte_bpe, queries
from starmatch.llm.byte_bpe import MAX_NATIVE_WORD_BYTES, ByteBPE
from starmatch.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    collect_sorted,
    prose,
    write_corpus,
)
from tests.support import get_physical_plan

PRETOKENIZER = Pretokenizer()
_TEXT_FRAGMENTS = [
    *"'''  \n\t\x1c\x85\xa0　\0stmdlrevA1²٣é漢🍜́!.",
    "'re",
    "'ll",
    "<|endoftext|>",
]


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def texts():
    """Return synthetic prose, noise, and words with lengths around and above ``MAX_NATIVE_WORD_BYTES``."""
    rng = random.Random(10)
    noise = ["".join(rng.choices(_TEXT_FRAGMENTS, k=60)) for _ in range(100)]
    boundary_words = [
        character * (MAX_NATIVE_WORD_BYTES + offset)
        for character in "a ="
        for offset in (-1, 0, 1)
    ]
    long_words = [
        "".join(rng.choices("abcdeé", k=size)) for size in (100, 200, 5_000)
    ] + ["漢字" * 400]
    return [
        None,
        "",
        *(prose(rng, 150) for _ in range(30)),
        *noise,
        *boundary_words,
        *long_words,
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenizer_matches_split_regex(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert PRETOKENIZER.split(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("start", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_unicode_character_classes_match_tiktoken(start, kind):
    alphabet = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    word_counts = PRETOKENIZER.split(
        pa.array([start + character for character in alphabet])
    ).value_lengths()
    same_class_chars = "".join(compress(alphabet, word_counts.to_numpy() == 1))
    assert same_class_chars == matcher.decode(
        matcher.encode_ordinary("".join(alphabet))
    )


def test_report_matches_tiktoken_and_round_trips(
    spark, vocabulary, texts, tmp_path, monkeypatch
):
    plans, original_stage = [], queries.stage
    monkeypatch.setattr(
        queries,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    encode = make_tiktoken_encoder(vocabulary).encode_ordinary
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        token_ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    folder = write_corpus(tmp_path, {"documents": make_document_rows(texts)})
    report = queries.byte_bpe_round_trip(spark, folder)
    assert collect_sorted(report) == expected
    # The vocabulary must not be inlined in the plan string or copied into every document row.
    assert len(plans[-1]) < 100_000 and "AS pieces" not in plans[-1]


def test_report_does_not_modify_session_arrow_batch_size(spark, tmp_path):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    queries.byte_bpe_round_trip(
        spark, write_corpus(tmp_path, {"documents": make_document_rows(["one text"])})
    )
    assert spark.conf.get(config_key, None) is None


def test_encode_matches_tiktoken_with_small_blocks_and_few_common_words(
    spark, vocabulary, texts
):
    encoded = vocabulary.encode(
        make_documents_df(spark, texts), block_bytes=12_000, common_words=150
    )
    expected = make_tiktoken_encoder(vocabulary).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [row.token_ids for row in collect_sorted(encoded)] == expected


def test_consecutive_common_words_are_packed_into_one_part():
    lookup_batch = pa.record_batch(
        {
            "word": [[b"a", b" a"]],
            "ids": pa.array([[[1], [2, 3]]], pa.list_(pa.list_(pa.int32()))),
        }
    )
    compressed_batches = next(byte_bpe._compress_batches([lookup_batch]))[
        "lot"
    ].to_pylist()
    text_batch = pa.record_batch(
        {"text": ["a a a odd rare a", "", " rare"], "row": [0, 1, 2]}
    )
    (block,) = next(
        byte_bpe._pack_blocks([text_batch], 1_000, compressed_batches, {})
    ).to_pylist()
    assert block["words"] == [b" odd", b" rare"]
    parts = [
        [part["ids"] or part["position"] for part in document["parts"]]
        for document in block["documents"]
    ]
    assert parts == [[[1, 2, 3, 2, 3], 0, 1, [2, 3]], [], [1]]


def test_ties_merge_leftmost_first_and_in_vocabulary_words_skip_merging(spark):
    tokenizer = ByteBPE(
        {
            **{bytes([byte]): byte for byte in range(256)},
            b"aa": 256,
            b"ab": 257,
            b"aab": 258,
            b"xyz": 300,
        }
    )
    encoded = tokenizer.encode(
        make_documents_df(spark, ["aaa", "aaab", "aabb", "xyz", "xyzz"])
    )
    expected = [[256, 97], [256, 257], [258, 98], [300], [120, 121, 122, 122]]
    assert [row.token_ids for row in collect_sorted(encoded)] == expected
    token_ids_df = literal_table(
        spark, [([195, 169, 195, 299, 999],), (None,)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in tokenizer.decode(token_ids_df).collect()] == [
        b"\xc3\xa9\xc3" + "\ufffd\ufffd".encode(),
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBPE({b"a": 0})
