"""Quality rules from built-in functions alone: repetition within a text, and lines that a host repeats across texts.

Only hashes of lines are shuffled. Their counts are summed within each task first, so a line on every page of the
largest host costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import add_struct_fields, attach, let, row_key, text_or_empty
from starmatch.plans.joins import broadcast_if_small, join_totals
from starmatch.plans.staging import self_contained, stage

# Words are what lies between these ASCII white-space characters.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Signs that are rare in prose and common in markup and spam.
_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class LineRules:
    # A text fails by itself with fewer words than this, or with more than this percentage of them in repeated windows.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if more than ``max_documents`` of a host have it. On a small host it is enough that more
    # than ``always_allowed`` have it, if they are more than ``max_host_share`` of the host's documents.
    max_documents: int = 100
    always_allowed: int = 4
    max_host_share: float = 0.01
    # A document that lost lines is depleted if fewer words than this are left, or less than this share of its words.
    min_words_left: int = 25
    min_share_left: float = 0.25


def apply_line_rules(
    docs: DataFrame, host: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Add each text's :func:`text_statistics`, its text without the host's boilerplate, and the verdicts.

    ``removed_lines`` are the numbers, from 0, of the boilerplate lines, ``n_removed_words`` their words, and
    ``clean_text`` is the rest, unchanged. ``base_failed`` says that the text is too short or too repetitive as it came,
    ``depleted`` that too little is left of it, and ``kept`` that neither holds.

    Lines are compared without regard to case, spacing or the values of digits, and blank ones always stay. Documents
    with equal texts count as one, so copies and repeated rows do not wipe each other out; each keeps its row. A count
    exactly at a limit is allowed. Documents without a host share one, null and empty texts fail for want of words, and
    clashing columns are replaced. Texts of any length are read whole, and an empty table gives no rows.
    """
    removals = _find_boilerplate_lines(docs, host, rules)
    measured = attach(
        add_struct_fields(docs, text_statistics(text_or_empty())),
        row_key(host),
        removals,
        F.size("removed_lines"),
    )
    words = F.col("n_words")
    removed = F.zeroifnull("n_removed_words")
    too_few_left = (words - removed < rules.min_words_left) | (
        words - removed < rules.min_share_left * words
    )
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    return measured.withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": removed,
            "clean_text": F.when(
                removed > 0, _remove_lines(F.col("removed_lines"))
            ).otherwise(text_or_empty()),
            "base_failed": (words < rules.min_words) | repetitive,
            "depleted": (removed > 0) & too_few_left,
        }
    ).withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def text_statistics(text: Column) -> Column:
    """A struct of counts within one text.

    ``n_words``, their code points ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in any window of three that occurs more than once).
    """

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    filled_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        _split_words(text),
        lambda words: let(filled_lines, lambda lines: counts(words, lines)),
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash brings equal ones together, so a text of n words takes n log n steps."""

    def window(start: Column) -> Column:
        digest = F.xxhash64(
            *(F.get(words, start + step) for step in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(digest.alias("hash"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return (one.hash == F.get(windows, place - 1).hash) | (
                one.hash == F.get(windows, place + 1).hash
            )

        starts = F.filter(windows, has_twin).start
        places = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
            )
        )
        return F.size(F.array_distinct(places))

    return let(
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE), window
            )
        ),
        covered,
    )


@self_contained
def _find_boilerplate_lines(docs: DataFrame, host: str, rules: LineRules) -> DataFrame:
    """``key``, ``removed_lines`` and ``n_removed_words`` for the documents that have boilerplate."""
    lines = stage(_explode_hashed_lines(docs, host))
    texts = F.count_distinct("key.text_hash")
    shared = (
        lines.groupBy("host", "line")
        .agg(texts.alias("n"))
        .filter(F.col("n") > rules.always_allowed)
    )
    shared = join_totals(
        shared, lines.groupBy("host").agg(texts.alias("host_size")), "host"
    )
    limit = F.least(
        F.lit(rules.max_documents), rules.max_host_share * F.col("host_size")
    )
    boilerplate = stage(shared.filter(F.col("n") > limit).select("host", "line"))
    removed = lines.join(broadcast_if_small(boilerplate), ["host", "line"], "semi")
    return (
        removed.select("key", "number", "n_words")
        .distinct()
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _explode_hashed_lines(docs: DataFrame, host: str) -> DataFrame:
    def hashed(line: Column, number: Column) -> Column:
        def summary(words: Column) -> Column:
            return F.struct(
                number.alias("number"),
                F.xxhash64(words).alias("line"),
                F.size(words).alias("n_words"),
            )

        return let(
            _split_words(F.regexp_replace(F.lower(line), "[0-9]+", "0")), summary
        )

    keyed = docs.select(
        row_key(host).alias("key"),
        F.xxhash64(host).alias("host"),
        text_or_empty().alias("text"),
    )
    return keyed.select(
        "key", "host", F.inline(F.transform(F.split("text", "\n"), hashed))
    ).filter("n_words > 0")


def _remove_lines(numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(
            F.transform(staying, lambda number: F.get(lines, number)), "\n"
        )

    return let(F.split(text_or_empty(), "\n"), rest)
