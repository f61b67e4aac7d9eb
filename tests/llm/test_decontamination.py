"""Tests comparing the automaton with a brute-force n-gram search. All benchmark items and texts are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmatch.llm import queries
from starmatch.llm.decontamination import (
    BenchmarkScanner,
    ContaminationParams,
    find_contamination,
)
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    collect_sorted,
    prose,
    make_table_df,
    words,
    write_corpus,
)
from tests.support import assert_rows_equal


def brute_force_contamination(text, items, window=13):
    """Return the word count, the matched word positions and the ids of the matching benchmark items."""

    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower().decode()
        )

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(window, len(item := tokenize(item)))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(tokens) - size + 1) if size else ():
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(tokens), hit_positions, item_ids


_TEXTS = st.lists(
    st.sampled_from(["a ", "A, ", "a\n", "b ", "ab-", "É "]), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=_TEXTS, items=st.lists(_TEXTS, max_size=4), window=st.integers(1, 6))
def test_scanner_matches_brute_force(text, items, window):
    n_words, matches = BenchmarkScanner(enumerate(items), window)(text)
    hit_positions = {
        position for start, end, *_ in matches for position in range(start, end)
    }
    assert (
        n_words,
        hit_positions,
        {match[-1] for match in matches},
    ) == brute_force_contamination(text, enumerate(items), window)


@pytest.fixture(scope="module")
def leaky():
    rng = random.Random(1)
    items = [
        (item_id, " ".join(words(rng, size)))
        for item_id, size in zip((2, 10, 7, 100, 31), (40, 13, 5, 25, 14))
    ]
    items += [(10, items[0][1]), (5, None), (6, "..."), items[2]]
    texts = [None, "", items[1][1].upper(), " ".join(items[1][1].split()[:12])]
    for _ in range(40):
        excerpts = [
            " ".join(rng.choice(items[:5])[1].split()[rng.randrange(3) :])
            for _ in range(rng.randrange(4))
        ]
        texts.append(
            f" {prose(rng, rng.choice([0, 3, 300]))} ".join(["", *excerpts, ""])
        )
    return texts, items


def test_report_matches_brute_force(spark, leaky, tmp_path):
    texts, items = leaky
    expected = []
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, item_ids = brute_force_contamination(text, items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            )
        )
    folder = write_corpus(
        tmp_path, {"documents": make_document_rows(texts), "benchmark": items}
    )
    assert_rows_equal(
        queries.benchmark_contamination(spark, folder).drop("spans"), expected
    )


def test_sharded_benchmark_matches_single_automaton(spark, leaky, without_broadcasts):
    docs = make_documents_df(spark, leaky[0])
    benchmark = make_table_df(spark, "benchmark", leaky[1])
    sharded_result = find_contamination(
        docs, benchmark, params=ContaminationParams(max_automaton_bytes=300)
    )
    assert collect_sorted(sharded_result) == collect_sorted(
        find_contamination(docs, benchmark)
    )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    items = [("q1", "Who wrote 🍜 it?", "Édith Nobody"), (None, "no id", None)]
    benchmark = literal_table(
        spark, items, "item_id STRING, question STRING, answer STRING"
    )
    text = "🍜🍜 -- WHO   wrote\n🍜, it!? Surely Édith (nobody). No id."
    row = find_contamination(
        make_documents_df(spark, [text]), benchmark, ("question", "answer")
    ).first()
    assert [text[match.start : match.end] for match in row.matches] == [
        "WHO   wrote\n🍜, it",
        "Édith (nobody",
        "No id",
    ]
    assert (row.n_hit, row.item_ids) == (8, ["q1"])


def test_five_percent_threshold_is_inclusive_and_empty_benchmark_flags_nothing(spark):
    docs = make_documents_df(spark, ["leak" + " x" * 19, "leak" + " x" * 20])
    for items, expected in (([(1, "leak")], [True, False]), ([], [False, False])):
        result = find_contamination(docs, make_table_df(spark, "benchmark", items))
        assert [row.contaminated for row in collect_sorted(result)] == expected
