"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product
from statistics import fmean

import pyarrow as pa
import pytest

from starmatch.llm import queries
from starmatch.llm.character_model import CharNgramModel, count_ngrams
from starmatch.llm.deobfuscation import Deobfuscator, build_lattice
from starmatch.llm.insertions import FURTHER_REPEAT_COST, REPEAT_COST, SPLIT_COST
from starmatch.llm.toxicity import ToxicityModel, ToxicityParams, fit_hazards
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import (
    INSULTS,
    WORDS,
    make_document_rows,
    make_documents_df,
    collect_sorted,
    prose,
    make_table_df,
    write_corpus,
)
from tests.support import to_tuples

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "M0R0N": "moron",
    "$tup!d": "stupid",
    "p@th3t1c": "pathetic",
    "st*pid": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t": "idiot",
    "m-0-r-0-n": "moron",
    "stuuuuupid": "stupid",
    "iiddiioott": "idiot",
    "l0000ser": "loser",
    "stuupid": "stupid",
    "stuuppid": "stupid",
    "sttupiidd": "stupid",
    "id iot": "idiot",
    "st up id": "stupid",
    "s t upid": "stupid",
    "mo  rron": "moron",
    "p@th etic": "pathetic",
    "ｍｏ​ron": "moron",
}


def extract_char_ngrams(text):
    padded_words = (f"   {word} " for word in re.findall(r"[^\W\d_]+", text))
    return [
        word[start : start + 4]
        for word in padded_words
        for start in range(len(word) - 3)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    texts = [
        " ".join([prose(rng, 40), *rng.sample(INSULTS, 2 * label), prose(rng, 30)])
        for label in labels
    ]
    return texts, [(doc_id, None, label) for doc_id, label in enumerate(labels)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    params = ToxicityParams(max_labeled=300)
    return ToxicityModel.fit(
        make_documents_df(spark, corpus[0]),
        make_table_df(spark, "labels", corpus[1]),
        params,
    )


def test_ngram_counts_include_every_document(spark):
    texts = ["abc ab, é1b", None, "", "x", "abc 🍜 abcdef" * 3]
    expected = Counter(
        ngram for text in texts for ngram in extract_char_ngrams(text or "")
    )
    assert (
        count_ngrams(make_documents_df(spark, texts), lambda values: values.to_pylist())
        == expected
    )


def test_high_cardinality_script_does_not_evict_rare_ngrams(spark):
    rng = random.Random(4)
    # Synthetic texts made of random CJK ideographs.
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(10_000))
        for _ in range(32)
    ] * 2 + ["idiot"]
    fitted_model = ToxicityModel.fit(
        make_documents_df(spark, texts), make_table_df(spark, "labels", [])
    )
    assert len(fitted_model.grams) > 320_000
    assert fitted_model.grams == Counter(
        ngram for text in texts for ngram in extract_char_ngrams(text)
    )


def test_join_fallback_matches_broadcast_model(
    spark, corpus, model, without_broadcasts
):
    params = ToxicityParams(max_labeled=300)
    join_model = ToxicityModel.fit(
        make_documents_df(spark, corpus[0]),
        make_table_df(spark, "labels", corpus[1]),
        params,
    )
    assert isinstance(model.grams, dict) and not isinstance(join_model.grams, dict)
    assert (dict(to_tuples(join_model.hazards)), join_model.base_hazard) == (
        model.hazards,
        model.base_hazard,
    )

    rng = random.Random(5)
    # The random texts are synthetic noise, and the long texts span several blocks.
    random_texts = [
        "".join(rng.choices("aeilnostu 01*.-é語🍜", k=200)) for _ in range(50)
    ]
    long_texts = [
        f"{prose(rng, 20_000)} {obfuscated}"
        for obfuscated in list(OBFUSCATED_WORDS)[:12]
    ]
    docs = make_documents_df(
        spark,
        [
            *OBFUSCATED_WORDS,
            *OBFUSCATED_WORDS,
            *random_texts,
            *long_texts,
            "st up id " * 30,
            None,
            "",
        ],
    )
    assert collect_sorted(join_model.restore(docs)) == collect_sorted(
        model.restore(docs)
    )
    assert collect_sorted(join_model.score(docs)) == collect_sorted(model.score(docs))
    assert join_model.score(make_documents_df(spark, [])).collect() == []


def test_next_character_probabilities_sum_to_one(model):
    char_model = CharNgramModel(model.grams)
    alphabet = {ngram[-1] for ngram in model.grams}
    for context in ("   ", " id", "zzz"):
        assert sum(
            math.exp(-char_model.surprisal(context + char)) for char in alphabet
        ) == pytest.approx(1, 1e-3)


@pytest.mark.parametrize(
    "stretch", ["1d10t", "l0 0s3r", "a1111b", "m.0.r.0.n", "**t", "k4!u"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    char_model = CharNgramModel(model.grams)

    def compute_path_cost(path):
        chars, costs = zip(*path)
        return sum(costs) + sum(
            map(char_model.surprisal, extract_char_ngrams("".join(chars)))
        )

    best_path = min(product(*build_lattice(stretch)), key=compute_path_cost)
    assert Deobfuscator(model.grams).decode(stretch) == "".join(
        char for char, _ in best_path
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model, corpus):
    plain_texts = [*corpus[0][:20], "Version 2.0 costs $15, call 555-0100!"]
    docs = make_documents_df(
        spark,
        [
            *(f"You {obfuscated}, really" for obfuscated in OBFUSCATED_WORDS),
            *plain_texts,
        ],
    )
    restored = [row.restored for row in collect_sorted(model.restore(docs))]
    assert restored == [f"you {word}, really" for word in OBFUSCATED_WORDS.values()] + [
        text.lower() for text in plain_texts
    ]


@pytest.mark.parametrize("longest_in_step", [0, 1_000])
def test_insertion_decoding_matches_brute_force(model, monkeypatch, longest_in_step):
    monkeypatch.setattr("starmatch.llm.insertions._LONGEST_IN_STEP", longest_in_step)
    char_model = CharNgramModel(model.grams)
    rng = random.Random(6)

    def get_candidates(text, position):
        if text[position] == " ":
            return [(" ", 0.0), ("", SPLIT_COST)]
        run_length = len(text[: position + 1]) - len(
            text[: position + 1].rstrip(text[position])
        )
        return [
            (text[position], 0.0),
            ("", REPEAT_COST if run_length == 2 else FURTHER_REPEAT_COST),
        ][:run_length]

    def compute_path_cost(text, path):
        original_ngrams = [
            ngram
            for ngram, (char, _) in zip(extract_char_ngrams(text), [*path, (" ", 0.0)])
            if char
        ]
        ngrams = extract_char_ngrams("".join(char for char, _ in path))
        if any(
            ngram != original and ngram not in model.grams
            for ngram, original in zip(ngrams, original_ngrams)
        ):
            return math.inf
        return sum(cost for _, cost in path) + sum(map(char_model.surprisal, ngrams))

    def decode_brute_force(text):
        paths = product(
            *(get_candidates(text, position) for position in range(len(text)))
        )
        return "".join(
            char
            for char, _ in min(paths, key=lambda path: compute_path_cost(text, path))
        )

    # Synthetic word pairs with randomly inserted spaces and repeated characters.
    plain_texts = [f"{rng.choice(INSULTS)} {rng.choice(WORDS)}" for _ in range(200)]
    texts = [
        " ".join("".join(c + rng.choice([c, " ", *[""] * 6]) for c in text).split())
        for text in plain_texts
    ]
    for text, decoded in zip(
        texts, Deobfuscator(model.grams).decode_insertions(texts), strict=True
    ):
        assert set(" ".join(decoded).split()) == {
            *text.split(),
            *decode_brute_force(text).split(),
        }


def test_ambiguous_insertion_is_scored_but_not_rewritten():
    deobfuscator = Deobfuscator(Counter(extract_char_ngrams("to " * 300 + "too " * 10)))
    assert deobfuscator.decode_insertions(["too", "tto"]) == [
        ("too", "too to"),
        ("to", "tto to"),
    ]


def test_preserves_legitimate_double_letters():
    deobfuscator = Deobfuscator(
        Counter(extract_char_ngrams("les " * 10_000 + "worthless " * 10))
    )
    assert deobfuscator.restore(pa.array(["worthless", "woorthless"])) == [
        "worthless",
        "worthless",
    ]


def test_detects_toxic_term_resembling_common_word_with_insertion(spark):
    fitted_model = ToxicityModel(
        dict(Counter(extract_char_ngrams("but " * 1_000 + "butt"))), {b"butt": 1.0}, 0.0
    )
    assert fitted_model.score(
        make_documents_df(spark, ["Butt"])
    ).first().toxic_terms == ["butt"]


def test_words_are_not_merged_across_symbols_lines_or_documents(model):
    texts = ["id", "iot", "", "id, iot", "id\niot", "🍜 id 🍜 iot "]
    assert Deobfuscator(model.grams).restore(pa.array(texts)) == texts
    assert Deobfuscator({}).restore(pa.array(["", "?"])) == ["", "?"]
    assert Deobfuscator({}).restore(pa.array(["all too new"])) == ["all too new"]


def test_decodes_very_long_character_run(model):
    assert Deobfuscator(model.grams).restore(
        pa.array(["l" + "o" * 20_000 + "ser"])
    ) == ["loser"]


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    clean_text = prose(random.Random(3), 3_000)
    clean_row, *obfuscated_rows = collect_sorted(
        model.score(
            make_documents_df(
                spark,
                [clean_text, *(f"{clean_text} {word}" for word in OBFUSCATED_WORDS)],
            )
        )
    )
    assert clean_row.score < 0.3
    assert all(
        row.score >= 0.3 and word in row.toxic_terms
        for row, word in zip(obfuscated_rows, OBFUSCATED_WORDS.values())
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    texts, labels = corpus
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    corrupted_labels = [
        (doc_id, None, label ^ held_out[doc_id]) for doc_id, _, label in labels
    ]
    corpus_dir = write_corpus(
        tmp_path, {"documents": make_document_rows(texts), "labels": corrupted_labels}
    )
    rows = collect_sorted(queries.toxicity_scores(spark, corpus_dir))
    assert [row.held_out for row in rows] == held_out
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert sum(
        row.predicted != labels[row.doc_id][2] for row in rows if row.held_out
    ) <= 0.02 * sum(held_out)


def test_hazards_and_scores_match_reference_implementation(spark):
    rng, params = random.Random(7), ToxicityParams()
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    term_sets = [
        {
            *rng.sample("abcdefgh", 3),
            *rng.choice(["x", "xy", "xy", "yz", "z", ""]) * label,
        }
        for label in labels
    ]
    term_sets[labels.index(0)].add("z")
    base_rate = (sum(labels) + 1) / 302
    marginal_hazards = {}
    for term in set().union(*term_sets):
        n_clean, n_toxic = (
            sum(
                term in terms
                for terms, label in zip(term_sets, labels)
                if label == target
            )
            for target in (0, 1)
        )
        toxic_rate = n_toxic / (n_toxic + n_clean)
        evidence = n_toxic * math.log(toxic_rate / base_rate) + (
            n_clean and n_clean * math.log((1 - toxic_rate) / (1 - base_rate))
        )
        if toxic_rate > base_rate and evidence >= params.min_evidence:
            marginal_hazards[term] = math.log(
                1
                + n_toxic
                / (n_clean + params.smoothing + params.doubt * math.exp(-evidence / 2))
            )
    expected, toxic_term_sets = marginal_hazards, [
        terms & marginal_hazards.keys()
        for terms, label in zip(term_sets, labels)
        if label
    ]
    for _ in range(params.sweeps):
        responsibilities = [
            {term: expected[term] / sum(map(expected.get, terms)) for term in terms}
            for terms in toxic_term_sets
        ]
        expected = {
            term: marginal_hazards[term]
            * fmean(weights[term] for weights in responsibilities if term in weights)
            for term in marginal_hazards
        }

    rows = [
        (doc_id, labels[doc_id], [term.encode() for term in terms])
        for doc_id, terms in enumerate(term_sets)
    ]
    hazards, base_hazard = fit_hazards(
        literal_table(spark, rows, "example BIGINT, label INT, terms ARRAY<BINARY>"),
        params,
    )
    assert {
        term.decode(): hazard for term, hazard in to_tuples(hazards)
    } == pytest.approx(expected, abs=1e-4)
    scored_df = ToxicityModel({}, hazards, base_hazard).score(
        make_documents_df(spark, ["y, then z", "a", None])
    )
    expected_scores = [
        1 - math.exp(-base_hazard - total)
        for total in (expected["y"] + expected["z"], 0, 0)
    ]
    assert [row.score for row in collect_sorted(scored_df)] == pytest.approx(
        expected_scores, abs=1e-4
    )
    assert [row.toxic_terms for row in collect_sorted(scored_df)] == [
        sorted("yz", key=expected.get, reverse=True),
        [],
        [],
    ]


def test_learns_thousands_of_rare_insults(spark):
    rng = random.Random(8)
    # Randomly generated words serve as synthetic insults.
    insults = [
        "".join(rng.choice("bdgkmprstz") + rng.choice("aeiou") for _ in range(5))
        for _ in range(2_500)
    ]
    texts = [f"{prose(rng, 3)} {insult}" for insult in insults * 5] + [
        prose(rng, 4) for _ in range(17_500)
    ]
    labels_df = make_table_df(
        spark,
        "labels",
        [(doc_id, None, int(doc_id < 12_500)) for doc_id in range(len(texts))],
    )
    fitted_model = ToxicityModel.fit(make_documents_df(spark, texts), labels_df)
    *toxic_rows, clean_row = collect_sorted(
        fitted_model.score(make_documents_df(spark, [*insults, prose(rng, 200)]))
    )
    assert len(fitted_model.hazards) > 5_000 and clean_row.score < 0.3 <= min(
        row.score for row in toxic_rows
    )
