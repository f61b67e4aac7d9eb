"""Test every operator on nulls, empty and long texts, duplicate rows, column name collisions and empty tables."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from starmatch.llm.byte_bpe import ByteBPE
from starmatch.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, resolve_tokenizer_path
from starmatch.llm.decontamination import find_contamination
from starmatch.llm.licenses import scan_licenses
from starmatch.llm.line_rules import apply_line_rules
from starmatch.llm.main_text import extract_main_text
from starmatch.llm.near_duplicates import find_near_duplicates
from starmatch.llm.quality import QualityModel, QualityParams
from starmatch.llm.secrets import scan_secrets
from starmatch.llm.token_counts import TokenCountCache, TokenizerFile
from starmatch.llm.toxicity import ToxicityModel
from starmatch.plans.staging import literal_table, new_scratch_path
from tests.llm.made_up_texts import junk, prose, make_table_df

# All texts are synthetic, including the insult and the password. The expected matches are at the very end of LONG_TEXT.
_RNG = random.Random(17)
LONG_TEXT = (
    prose(_RNG, 60_000)
    + " "
    + "x" * 50_000
    + " the leaked answer, idiot. password=k9Qz7Lm3Xw All rights reserved."
)
PLAIN_TEXT = prose(_RNG, 80)
EDGE_CASE_ROWS = {
    "null": (None, None, None, None, None),
    "empty": (1, "", "en", "web", 0),
    "long": (2, LONG_TEXT, None, "web", len(LONG_TEXT)),
    "plain": (3, PLAIN_TEXT, "en", "web", 1),
    "repeat": (3, PLAIN_TEXT, "en", "web", 1),
    "same id": (3, prose(_RNG, 80), "en", None, None),
    "no id": (None, prose(_RNG, 80), "en", "web", -1),
    **{
        f"good {n}": (10 + n, prose(_RNG, 50 * n + 50), "en", "web", 0)
        for n in range(12)
    },
    **{
        f"bad {n}": (30 + n, junk(_RNG, 60) + " idiot", "en", "web", 0)
        for n in range(8)
    },
}
LABELS = [
    (row[0], int("good" in case), int("bad" in case))
    for case, row in EDGE_CASE_ROWS.items()
    if (row[0] or 0) >= 10
]
LABELS += [(None, 1, 1), (1, None, None), LABELS[0]]
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = "key key_ row Fields digest class content label words positions encoded host line layout found a.b".split()


class OperatorCase(NamedTuple):
    """An operator, its expected output column values for a null text, and a predicate for the long text's row."""

    apply: Callable
    for_null: dict
    holds_for_long: Callable

    def __hash__(self):
        return id(self)


def labels(docs):
    return make_table_df(docs.sparkSession, "labels", LABELS)


def count_tokens(docs):
    tokenizer = TokenizerFile.load(resolve_tokenizer_path(PIECE_BPE_FILE))
    return TokenCountCache(
        new_scratch_path(docs.sparkSession, "cache"), tokenizer
    ).count(docs)


OPERATOR_CASES = {
    "decontamination": OperatorCase(
        lambda docs: find_contamination(
            docs,
            make_table_df(docs.sparkSession, "benchmark", [(7, "The leaked answer")]),
        ),
        {
            "n_words": 0,
            "matches": [],
            "n_hit": 0,
            "item_ids": [],
            "contaminated": False,
        },
        lambda row: row.item_ids == [7],
    ),
    "toxicity": OperatorCase(
        lambda docs: ToxicityModel.fit(docs, labels(docs)).score(docs),
        {"score": pytest.approx(0, abs=0.1), "toxic_terms": []},
        lambda row: "idiot" in row.toxic_terms,
    ),
    "near duplicates": OperatorCase(
        find_near_duplicates,
        {"class_id": 1, "is_duplicate": True},
        lambda row: row.class_id == 2,
    ),
    "licenses": OperatorCase(
        scan_licenses,
        {"n_words": 0, "matches": [], "license_ids": []},
        lambda row: row.matches[0].end == len(LONG_TEXT) - 1,
    ),
    "secrets": OperatorCase(
        scan_secrets,
        {"secrets": []},
        lambda row: LONG_TEXT[row.secrets[0].start :].startswith("k9Qz7Lm3Xw"),
    ),
    "main text": OperatorCase(
        lambda docs: extract_main_text(
            docs.withColumns({"html": F.col("text"), "url": F.col("source")})
        ),
        {},
        lambda row: row.text == " ".join(LONG_TEXT.split()),
    ),
    "byte BPE": OperatorCase(
        lambda docs: ByteBPE.load(resolve_tokenizer_path(BYTE_BPE_FILE)).encode(docs),
        {"token_ids": []},
        lambda row: len(row.token_ids) > 60_000,
    ),
    "token counts": OperatorCase(
        count_tokens, {"n_bytes": 0, "n_tokens": 0}, lambda row: row.n_tokens > 60_000
    ),
    "line rules": OperatorCase(
        apply_line_rules,
        {
            "n_words": 0,
            "removed_lines": [],
            "clean_text": "",
            "base_failed": True,
            "depleted": False,
            "kept": False,
        },
        lambda row: row.n_words == len(LONG_TEXT.split())
        and row.clean_text == LONG_TEXT,
    ),
    "quality": OperatorCase(
        lambda docs: QualityModel.fit(
            docs, labels(docs), QualityParams(exchanges=1)
        ).score(docs),
        {"score": 0.0, "accepted": False},
        lambda row: 0 <= row.score <= 1,
    ),
}
parametrize_operators = pytest.mark.parametrize(
    "query", OPERATOR_CASES.values(), ids=list(OPERATOR_CASES)
)


def make_edge_case_documents_df(spark, rows_by_case):
    schema = "case STRING, doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return literal_table(
        spark, [(case, *row) for case, row in rows_by_case.items()], schema
    ).coalesce(2)


@parametrize_operators
def test_handles_edge_case_rows_and_column_name_collisions(spark, side_by_side, query):
    def check_operator(case):
        colliding_columns = dict.fromkeys(
            [*INTERNAL_COLUMN_NAMES, *case.for_null], F.lit("mine")
        )
        result_df = case.apply(
            make_edge_case_documents_df(spark, EDGE_CASE_ROWS).withColumns(
                colliding_columns
            )
        )
        assert len({name.lower() for name in result_df.columns}) == len(
            result_df.columns
        )
        rows = result_df.collect()
        rows_by_case = {row.case: row for row in rows}
        assert (
            len(rows) == len(EDGE_CASE_ROWS)
            and rows_by_case.keys() == EDGE_CASE_ROWS.keys()
        )
        assert all(
            row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
        )
        assert {
            name: rows_by_case["null"][name] for name in case.for_null
        } == case.for_null
        assert {**rows_by_case["plain"].asDict(), "case": "repeat"} == rows_by_case[
            "repeat"
        ].asDict()
        assert case.holds_for_long(rows_by_case["long"])

    side_by_side(check_operator, query)


@parametrize_operators
def test_empty_input_returns_no_rows(spark, side_by_side, query):
    def check_operator(case):
        result_df = case.apply(make_edge_case_documents_df(spark, {}))
        assert result_df.collect() == [] and set(case.for_null) <= set(
            result_df.columns
        )

    side_by_side(check_operator, query)
