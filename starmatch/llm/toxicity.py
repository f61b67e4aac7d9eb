"""Score texts for toxicity after deobfuscating them.

A character language model is trained on the whole corpus and used to restore each text (see ``deobfuscation``). The
score is a noisy-OR over the restored words and their stems: each term has an independent probability of making a text
toxic. An insult therefore counts as much in a long text as in a short one, and each score is attributable to its terms.

The term hazards are fitted in Spark, with no cap on the number of significant terms. They are shipped to the tasks if
they are within the broadcast threshold, and are otherwise joined with the terms of each distinct text. Both strategies
produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.llm.character_model import GramCounts, count_ngrams
from starmatch.llm.deobfuscation import undisguised_parts
from starmatch.llm.insertions import DecodedText
from starmatch.llm.labels import sample_labels
from starmatch.llm.restoration import add_restored_text_fields
from starmatch.llm.rows import attach, text_or_empty
from starmatch.llm.words import words_of
from starmatch.plans.joins import broadcast_if_small
from starmatch.plans.settings import BROADCAST_ROWS
from starmatch.plans.staging import scratch_scope, stage, stage_result

# Prefix lengths, in bytes, used as stems. Stems generalize to words that are missing from the labeled data.
_STEM_BYTES = (5, 7)
# Lower hazards are pruned, since they are residual weight on terms that only co-occur with real insults.
_MIN_HAZARD = 0.01
# Hazards are rounded so that scores do not depend on Spark's summation order.
_DECIMALS = 4

# Either an in-memory mapping from term to hazard, or a staged table of ``term`` and ``hazard``.
type Hazards = dict[bytes, float] | DataFrame


@dataclass(frozen=True)
class ToxicityParams:
    # Maximum number of labeled documents used to fit the scorer. The language model is trained on all documents.
    max_labeled: int = 30_000
    # Minimum log-likelihood ratio for a term to be considered more frequent in toxic texts.
    min_evidence: float = 3.5
    # Pseudo-count of clean texts that decays with a term's evidence, to penalize terms that look toxic by chance.
    doubt: float = 20.0
    # Constant pseudo-count of clean texts added to every term, so that no term has a toxicity probability of 1.
    smoothing: float = 0.2
    # Number of iterations that re-attribute the toxic texts to their terms.
    sweeps: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with P(toxic) = 1 - exp(-h), where h is ``base_hazard`` plus the ``hazards`` of a text's terms."""

    grams: GramCounts
    hazards: Hazards
    base_hazard: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
    ) -> ToxicityModel:
        """Fit the model on ``labels``, which has the columns ``doc_id`` and ``toxic``.

        Labels that are null, conflicting or have no matching document are ignored, and identical texts are
        deduplicated. Without toxic examples no terms are learned, and every text scores near 0.
        """
        ngrams = count_ngrams(docs, undisguised_parts)
        with scratch_scope(docs.sparkSession) as results:
            label_sample = F.broadcast(
                sample_labels(labels, "toxic", docs, params.max_labeled)
            )
            labeled = (
                docs.select("doc_id", text_or_empty().alias("text"))
                .join(label_sample, "doc_id")
                .drop("doc_id")
                .distinct()
            )
            examples = stage(
                _with_terms(labeled, ngrams).select(
                    F.xxhash64("text").alias("example"), "label", "terms"
                )
            )
            hazards, base_hazard = fit_hazards(examples, params)
            if hazards.count() <= BROADCAST_ROWS.of(hazards):
                return cls(
                    ngrams,
                    dict(zip(*hazards.toArrow().to_pydict().values())),
                    base_hazard,
                )
            results.append(hazards)
        return cls(ngrams, hazards, base_hazard)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and the contributing ``toxic_terms`` by descending hazard. Only ``text`` is read.

        Null and empty texts get the base score, and tied terms are sorted alphabetically. Duplicate rows are preserved,
        and existing columns with these names are replaced. Texts are never truncated, and empty input returns no rows.
        """
        if not isinstance(self.hazards, dict):
            scores_df = stage_result(
                docs.sparkSession, lambda: self._joined_scores(docs)
            )
            return attach(
                docs, F.sha2(text_or_empty(), 256), scores_df, 3 + F.size("toxic_terms")
            )
        score_batch = partial(_score_texts, self.hazards, self.base_hazard)
        return add_restored_text_fields(
            docs, self.grams, score_batch, "score DOUBLE, toxic_terms ARRAY<STRING>"
        )

    def restore(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add ``restored``, the lowercased and deobfuscated text. Null becomes an empty string."""
        return add_restored_text_fields(
            docs,
            self.grams,
            lambda texts: [(text,) for text, _ in texts],
            "restored STRING",
            column,
        )

    def _joined_scores(self, docs: DataFrame) -> DataFrame:
        texts = _with_terms(
            docs.select(text_or_empty().alias("text")).distinct(), self.grams
        )
        terms = texts.withColumn("key", F.sha2("text", 256)).select(
            "key", F.explode_outer("terms").alias("term")
        )
        by_text = terms.join(self.hazards, "term", "left").groupBy("key")
        ranked_terms = F.expr(
            "sort_array(collect_set(IF(hazard > 0, struct(-hazard, term), NULL))).term"
        )
        # A stem may end in the middle of a multi-byte character.
        decoded_terms = F.transform(
            ranked_terms,
            lambda term: F.translate(F.make_valid_utf8(term), "\ufffd", ""),
        )
        hazard = self.base_hazard + F.round(F.zeroifnull(F.sum("hazard")), _DECIMALS)
        return by_text.agg(
            F.round(-F.expm1(-hazard), 12).alias("score"),
            decoded_terms.alias("toxic_terms"),
        )


def _with_terms(docs: DataFrame, ngrams: GramCounts) -> DataFrame:
    return add_restored_text_fields(
        docs,
        ngrams,
        lambda texts: list(zip(extract_terms(texts))),
        "terms ARRAY<BINARY>",
    )


def _score_texts(
    hazards: dict[bytes, float], base_hazard: float, texts: Sequence[DecodedText]
) -> list[tuple[float, list[str]]]:
    def score_terms(terms: list[bytes]) -> tuple[float, list[str]]:
        toxic_terms = sorted(
            filter(hazards.__contains__, terms), key=lambda term: (-hazards[term], term)
        )
        hazard = base_hazard + round(
            sum(hazards[term] for term in toxic_terms), _DECIMALS
        )
        return round(-math.expm1(-hazard), 12), [
            term.decode(errors="ignore") for term in dict.fromkeys(toxic_terms)
        ]

    return [score_terms(terms) for terms in extract_terms(texts)]


def extract_terms(decoded_texts: Sequence[DecodedText]) -> list[list[bytes]]:
    """Return each text's distinct words, followed by their stems, which are marked with a trailing hyphen.

    A real word such as "butt" can look like a more common word with an insertion, so both variants are included.
    """
    texts = [" ".join(variants) for variants in decoded_texts]
    without_symbols = pc.replace_substring_regex(
        pa.array(texts, pa.string()), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return [
        [
            *words,
            *[
                word[:size] + b"-"
                for size in _STEM_BYTES
                for word in words
                if len(word) >= size
            ],
        ]
        for words in map(dict.fromkeys, map(words_of, without_symbols.to_pylist()))
    ]


def fit_hazards(examples: DataFrame, params: ToxicityParams) -> tuple[DataFrame, float]:
    """Return a staged table of ``hazard`` per ``term``, and the base hazard.

    ``examples`` is a staged table of ``example``, ``label`` and ``terms``. Each significant term is initialized to the
    maximum-likelihood hazard it would have in isolation. Each iteration attributes every toxic example to its terms in
    proportion to their hazards, then sets each term's hazard to its initial hazard times its mean attribution. Terms
    that always co-occur therefore add up to a single term, and those that merely accompany insults decay.
    """
    label_counts = F.expr("count_if(label = 1) AS toxic"), F.expr(
        "count_if(label = 0) AS clean"
    )
    n_toxic, n_clean = examples.agg(*label_counts).first()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    term_rate = toxic / (toxic + clean)
    evidence = toxic * F.log(term_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - term_rate) / (1 - base_rate))
    )
    occurrences = examples.select("example", "label", F.explode("terms").alias("term"))
    significant = (
        occurrences.groupBy("term")
        .agg(*label_counts)
        .filter((term_rate > base_rate) & (evidence >= params.min_evidence))
    )
    initial_hazard = F.log1p(
        toxic / (clean + params.smoothing + params.doubt * F.exp(-evidence / 2))
    )
    hazards = stage(
        significant.select(
            "term", initial_hazard.alias("alone"), initial_hazard.alias("hazard")
        )
    )

    toxic_matches = stage(
        occurrences.filter("label = 1").join(
            broadcast_if_small(hazards), "term", "semi"
        )
    )
    attribution = F.expr("hazard / sum(hazard) OVER (PARTITION BY example)")
    for _ in range(params.sweeps):
        attributed = toxic_matches.join(broadcast_if_small(hazards), "term").withColumn(
            "blame", attribution
        )
        hazards = stage(
            attributed.groupBy("term", "alone").agg(
                F.expr("alone * avg(blame) AS hazard")
            )
        )
    hazards = hazards.filter(F.col("hazard") >= _MIN_HAZARD)
    hazards = hazards.select("term", F.round("hazard", _DECIMALS).alias("hazard"))

    totals = (
        toxic_matches.join(broadcast_if_small(hazards), "term")
        .groupBy("example")
        .agg(F.sum("hazard").alias("total"))
    )
    n_unexplained = n_toxic + (totals.agg(F.expr("sum(expm1(-total))")).first()[0] or 0)
    return hazards, round((n_unexplained + 0.1) / (n_toxic + n_clean + 10), 6)
