"""Test cached token counts against the tokenizer libraries. All texts are synthetic."""

import random

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmatch.llm import __main__ as command_line
from starmatch.llm import queries
from starmatch.llm.corpus import PIECE_BPE_FILE, resolve_tokenizer_path
from starmatch.llm.token_counts import TokenCountCache, TokenizerFile
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    collect_sorted,
    prose,
    write_corpus,
)


@pytest.fixture(scope="module")
def pieces():
    return TokenizerFile.load(resolve_tokenizer_path(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def counters(pieces):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=pieces.content
    )
    return pieces.counter(), lambda text: len(reference_tokenizer.encode(text))


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from([*"   ▁\n\t\0a.éﬁ🍜\xa0", "the", " " * 15, "<s>"]), max_size=12
    ).map("".join)
)
def test_per_word_token_count_matches_full_text_count(counters, text):
    assert counters[0](text) == counters[1](text)


def test_report_matches_sentencepiece(spark, counters, tmp_path):
    texts = [
        None,
        "",
        " ",
        "é🍜 <s>",
        prose(random.Random(11), 300),
        " ".join("a" * 4_096),
        " ".join("a" * 4_097),
    ] * 2
    rows = collect_sorted(
        queries.cached_token_counts(
            spark, write_corpus(tmp_path, {"documents": make_document_rows(texts)})
        )
    )
    assert [row[1:3] for row in rows] == [
        (len((text or "").encode()), counters[1](text or "")) for text in texts
    ]
    assert [row.over_limit for row in rows[:7]] == [False] * 6 + [True]


def test_encodes_and_appends_only_distinct_cache_misses(
    spark, pieces, tmp_path, without_broadcasts
):
    cache = TokenCountCache(str(tmp_path), pieces)
    assert (
        cache.add_missing(make_documents_df(spark, ["one", "two", "one", None, ""]))
        == 3
    )
    assert cache.add_missing(make_documents_df(spark, ["two", "three"])) == 1
    assert cache.add_missing(make_documents_df(spark, ["three", "one"])) == 0
    assert cache.stored(spark).count() == 4


def test_cache_is_keyed_by_tokenizer_and_normalized_text(spark, pieces, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["Ünïcödé <|endoftext|>", "  Ünïcödé <|endoftext|> "]
    docs = make_documents_df(spark, texts)
    TokenCountCache(str(tmp_path), pieces).add_missing(docs)
    cache = TokenCountCache(
        str(tmp_path), TokenizerFile.load(tokenizer_path), normalize=F.trim
    )
    expected = len(
        tokenizers.Tokenizer.from_file(str(tokenizer_path)).encode(
            texts[0], add_special_tokens=False
        )
    )
    assert [row.n_tokens for row in cache.count(docs).collect()] == [expected] * 2
    assert cache.stored(spark).count() == 1


def test_cli_writes_report_and_persists_cache(
    spark, pieces, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    corpus_dir = write_corpus(tmp_path, {"documents": make_document_rows(["one two"])})
    command_line.main(
        [
            "cached_token_counts",
            corpus_dir,
            f"{tmp_path}/out",
            "--cache",
            f"{tmp_path}/cache",
        ]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).collect() == [
        (0, 7, 2, False)
    ]
    assert TokenCountCache(f"{tmp_path}/cache", pieces).stored(spark).count() == 1


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        TokenizerFile.load("vocabulary.txt")
