"""Test the quality rules against pure-Python reference implementations. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrameWriter

from starmatch.llm import queries
from starmatch.llm.line_rules import LineRules, apply_line_rules
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    collect_sorted,
    prose,
    words,
    write_corpus,
)
from tests.support import get_physical_plan


def base_statistics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        tokens
    ) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_report_matches_brute_force_and_uses_no_python_udfs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(12)
    plans = []
    original_write = DataFrameWriter.parquet
    random_texts = [
        "".join(rng.choices("aaAb🍜#<|    \n\n\t\r\v\xa0\x1c", k=rng.randrange(400)))
        for _ in range(150)
    ]
    unique_words = [f"w{i}" for i in range(31)]
    texts = [
        "",
        "a b c",
        "a a a a",
        *(" ".join(["x"] * 30 + unique_words[:size]) for size in (29, 30, 31)),
        *random_texts,
    ]
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_physical_plan(writer._df)),
            original_write(writer, path),
        ),
    )
    report_df = queries.line_rule_verdicts(
        spark, write_corpus(tmp_path, {"documents": make_document_rows(texts)})
    )
    rows = collect_sorted(report_df)
    assert [row[1:7] for row in rows] == list(map(base_statistics, texts))
    assert [row.kept for row in rows[:6]] == [False] * 4 + [True] * 2
    assert not any(row.kept and row.base_failed for row in rows)
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        "".join([*plans, get_physical_plan(report_df)]),
    )


def test_removes_lines_over_host_limits_and_rejects_depleted_documents(
    spark, without_broadcasts
):
    rng = random.Random(13)
    footer = " ".join(words(rng, 60))
    allowed_line = "seen exactly four times"
    duplicate_text = prose(rng, 80)
    bodies = [prose(rng, 80) + f"\n\n{allowed_line}" * (i < 4) for i in range(6)] + [
        "a stub of six words only"
    ]
    texts = [
        f"Posted  on {n}.{n * 7}\n{body}\n{footer.upper() if n else footer}"
        for n, body in enumerate(bodies)
    ]
    texts += [duplicate_text] * 6 + [texts[0]]
    docs = make_documents_df(spark, texts, ["busy"] * 13 + [None])
    rows = collect_sorted(apply_line_rules(docs))
    assert [row.clean_text for row in rows] == bodies + texts[7:]
    assert [row.kept for row in rows] == [True] * 6 + [False] + [True] * 7
    assert (rows[6].removed_lines, rows[6].n_removed_words, rows[6].base_failed) == (
        [0, 2],
        63,
        False,
    )

    # The footer is in 7 of the host's 8 distinct texts, below max_host_share, so only max_documents can remove it.
    for limit, expected_removed_words in ((7, 0), (6, 63)):
        rules = LineRules(max_documents=limit, max_host_share=0.9)
        assert (
            collect_sorted(apply_line_rules(docs, rules=rules))[0].n_removed_words
            == expected_removed_words
        )


def test_removed_lines_match_brute_force_counts_per_host(spark):
    rng = random.Random(14)
    rules = LineRules(max_documents=20, always_allowed=3, max_host_share=0.3)
    line_templates = [prose(rng, 3) + " {}" for _ in range(30)] + ["", " \t"]

    def make_random_line():
        line = rng.choices(line_templates, range(1, 33))[0].format(rng.randrange(999))
        return rng.choice([line, line.upper(), line.replace(" ", "  ")])

    def normalize_lines(text):
        return [
            " ".join(re.sub("[0-9]+", "0", line).lower().split())
            for line in text.split("\n")
        ]

    texts = ["\n".join(make_random_line() for _ in range(8)) for _ in range(120)] * 2
    hosts = ["large"] * 8 + ["small"] * 3 + [None]
    rows = collect_sorted(
        apply_line_rules(make_documents_df(spark, texts, hosts), rules=rules)
    )
    for host in set(hosts):
        host_rows = [row for row in rows if row.source == host]
        distinct_texts = {row.text for row in host_rows}
        counts = Counter(
            line
            for text in distinct_texts
            for line in set(normalize_lines(text))
            if line
        )
        limit = max(3, min(20, 0.3 * len(distinct_texts)))
        assert min(counts.values()) <= limit < max(counts.values())
        for row in host_rows:
            assert row.removed_lines == [
                i
                for i, line in enumerate(normalize_lines(row.text))
                if counts[line] > limit
            ]
