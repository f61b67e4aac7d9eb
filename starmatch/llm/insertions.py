"""Detect and remove spaces and repeated letters that were inserted into words.

No surface pattern distinguishes "stuupid" or "id iot" from ordinary words, so every repeated letter and every gap
between two words gets a lattice in which it is either kept or dropped. These lattices cover nearly all of the text, so
the Viterbi algorithm is vectorized here and advances all lattices one step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmatch.llm.character_model import (
    WORD_BOUNDARY,
    NGRAM_ORDER,
    CharNgramModel,
    pack_ngrams,
    build_symbol_table,
    unpack_ngrams,
    extract_word_ngrams,
)
from starmatch.llm.words import GOLDEN_RATIO_64

# Costs of dropping a character in nats, the same unit as the language model's surprisal.
REPEAT_COST = 1.0
FURTHER_REPEAT_COST = 0.1
SPLIT_COST = 3.0
# Few ordinary words are obfuscated, so a word is rewritten only if the cost saving exceeds this threshold.
_MIN_CONFIDENT_COST_SAVING = 4.0

_SYMBOL_TABLE = build_symbol_table()
# A context is a packed n-gram whose last character is not yet set.
_WORD_START = pack_ngrams([WORD_BOUNDARY * NGRAM_ORDER])[0] << 16
# Longer lattices are too rare to benefit from batching and are decoded individually.
_LONGEST_IN_STEP = 48


class DecodedText(NamedTuple):
    """A text with confident insertions removed, plus both ``variants`` of every word with a possible insertion."""

    text: str
    variants: str


class NgramCosts:
    """Surprisal lookup for packed n-grams.

    A drop may only produce n-grams the model has seen. Otherwise every out-of-vocabulary word would be shortened.
    """

    def __init__(self, model: CharNgramModel):
        self.model, seen = model, model.seen_grams()
        ngrams = pack_ngrams(seen)
        surprisals = list(map(model.surprisal, seen))
        self._seen = dict(zip(ngrams.tolist(), surprisals))
        # Hashing with an odd multiplier spreads the keys evenly, so the high bits nearly always identify a key's row.
        order = np.argsort(ngrams * GOLDEN_RATIO_64)
        bits = len(seen).bit_length() + 3
        self._keys = np.append(ngrams[order] * GOLDEN_RATIO_64, ~np.uint64(0))
        self._surprisals = np.append(np.array(surprisals)[order], np.inf)
        self._shift = 64 - bits
        self._first_rows = np.searchsorted(
            self._keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )

    def of(self, ngram: int, is_observed: bool) -> float:
        if ngram in self._seen or not is_observed:
            return self._seen.get(ngram, np.inf)
        return self.model.surprisal(ngram.to_bytes(2 * NGRAM_ORDER).decode("utf-16-be"))

    def of_all(self, ngrams: np.ndarray, is_observed: np.ndarray | bool) -> np.ndarray:
        keys = ngrams * GOLDEN_RATIO_64
        rows = self._first_rows[(keys >> self._shift).view(np.int64)]
        collisions = np.flatnonzero(self._keys[rows] < keys)
        rows[collisions] = np.searchsorted(self._keys, keys[collisions])
        is_seen = self._keys[rows] == keys
        costs = np.where(is_seen, self._surprisals[rows], np.inf)
        unseen = np.flatnonzero(is_observed & ~is_seen)
        costs[unseen] = [self.of(ngram, True) for ngram in ngrams[unseen].tolist()]
        return costs


class _NgramRecorder(NgramCosts):
    """Records every requested n-gram and returns zero cost, so that no path is ruled out."""

    def __init__(self) -> None:
        super().__init__(CharNgramModel({}))
        self.grams: set[int] = set()

    def of(self, ngram: int, is_observed: bool) -> float:
        self.grams.add(ngram)
        return 0.0

    def of_all(self, ngrams: np.ndarray, is_observed: np.ndarray | bool) -> np.ndarray:
        self.grams.update(np.unique(ngrams).tolist())
        return np.zeros(len(ngrams))


def collect_insertion_ngrams(texts: Sequence[str]) -> set[str]:
    """Collect the n-grams in the texts and on all paths through the lattices of :func:`drop_insertions`."""
    recorder = _NgramRecorder()
    symbols = _SYMBOL_TABLE[
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-16-le"), np.uint16)
    ]
    recorder.of_all(extract_word_ngrams(symbols, symbols != ord(WORD_BOUNDARY)), True)
    drop_insertions(texts, recorder)
    return set(unpack_ngrams(np.fromiter(recorder.grams, np.uint64)))


def drop_insertions(texts: Sequence[str], costs: NgramCosts) -> list[DecodedText]:
    """Return the minimum-cost decoding of each text. Texts must not contain null characters, used as delimiters."""
    joined = "\x00".join(["", *texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = _SYMBOL_TABLE.take(code_points, mode="clip")
    is_letter = symbols != ord(WORD_BOUNDARY)
    # Each letter and each gap after a word occupies one lattice position.
    offsets = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    observed_ngrams, symbols = extract_word_ngrams(symbols, is_letter), symbols[offsets]

    is_gap = symbols == ord(WORD_BOUNDARY)
    repeats = np.flatnonzero(symbols == np.roll(symbols, 1))
    drop_costs = is_gap * SPLIT_COST
    delimiter_offsets = np.flatnonzero(~is_letter & (code_points != ord(" ")))
    delimited_gaps = np.searchsorted(offsets, delimiter_offsets, "right") - 1
    drop_costs[delimited_gaps[delimited_gaps >= 0]] = 0
    drop_costs[repeats] = np.where(
        symbols[repeats] == symbols[repeats - 2], FURTHER_REPEAT_COST, REPEAT_COST
    )
    is_dropped = _find_min_cost_drops(
        observed_ngrams, drop_costs, np.flatnonzero(is_gap & (drop_costs == 0)), costs
    )

    # Find the words that contain a drop, each spanning from its first letter to the following gap.
    gaps = np.append(-1, np.flatnonzero(is_gap & ~is_dropped))
    words = np.unique(np.searchsorted(gaps, np.flatnonzero(is_dropped)))
    starts, ends = gaps[words - 1] + 1, gaps[words]
    word_indices = np.repeat(np.arange(len(words)), ends - starts + 1)
    positions = (
        np.arange(len(word_indices))
        + (ends + 1 - np.cumsum(ends - starts + 1))[word_indices]
    )
    is_retained = ~is_dropped[positions]
    path_costs = drop_costs[positions]
    path_costs[is_retained] = costs.of_all(
        extract_word_ngrams(
            symbols[positions[is_retained]], ~is_gap[positions[is_retained]]
        ),
        True,
    )
    exceeds_threshold = (
        np.bincount(
            word_indices, costs.of_all(observed_ngrams[positions], True) - path_costs
        )
        > _MIN_CONFIDENT_COST_SAVING
    )

    keep_mask = np.ones(len(code_points), bool)
    variants = [[] for _ in texts]
    text_indices = (
        np.searchsorted(
            delimiter_offsets[code_points[delimiter_offsets] == 0], offsets[starts]
        )
        - 1
    )
    before, after = (
        code_units.tobytes().decode("utf-16-le")
        for code_units in (symbols, symbols * ~is_dropped)
    )
    for text_index, start, end, is_confident in zip(
        *(array.tolist() for array in (text_indices, starts, ends, exceeds_threshold))
    ):
        word = after[start:end].replace("\x00", "")
        variants[text_index] += before[start:end], word
        if is_confident:
            for pos in _find_confident_drops(
                word,
                observed_ngrams[start : end + 1],
                is_dropped[start:end],
                costs.model,
            ):
                keep_mask[offsets[start + pos] : offsets[start + pos + 1]] = False
    decoded_texts = (
        code_points[keep_mask].tobytes().decode("utf-32-le").split("\x00")[1:-1]
    )
    return list(map(DecodedText, decoded_texts, map(" ".join, variants)))


def _find_confident_drops(
    word: str,
    observed_ngrams: np.ndarray,
    is_dropped: np.ndarray,
    model: CharNgramModel,
) -> Iterator[int]:
    """Yield the positions that are safe to drop.

    The model's context is only a few letters, so a doubled letter is kept if it is about as frequent as all of ``word``.
    """
    padded = WORD_BOUNDARY * (NGRAM_ORDER - 1) + word + WORD_BOUNDARY
    ngrams = unpack_ngrams(observed_ngrams)
    frequency = model.lowest_count(
        padded[start : start + NGRAM_ORDER] for start in range(len(word) + 1)
    )
    for pos in np.flatnonzero(is_dropped).tolist():
        if (
            ngrams[pos][-1] == WORD_BOUNDARY
            or 2 * model.lowest_count(ngrams[pos : pos + NGRAM_ORDER]) <= frequency
        ):
            yield pos


def _find_min_cost_drops(
    observed_ngrams: np.ndarray,
    drop_costs: np.ndarray,
    fixed_gaps: np.ndarray,
    costs: NgramCosts,
) -> np.ndarray:
    """Return a mask of the positions dropped by the minimum-cost path. A zero drop cost means a position is never dropped.

    All paths converge once the last droppable position leaves the model's context, and at the ``fixed_gaps``, which
    cannot be dropped. A new lattice can therefore start at those points.
    """
    droppable = np.flatnonzero(drop_costs > 0)
    is_dropped = np.zeros(len(observed_ngrams), bool)
    window_ends = np.minimum(
        droppable + NGRAM_ORDER, fixed_gaps[np.searchsorted(fixed_gaps, droppable)] + 1
    )
    is_first = droppable >= np.append(0, window_ends)[:-1]
    starts = droppable[is_first]
    ends = window_ends[np.roll(is_first, -1)]
    is_long = ends - starts > _LONGEST_IN_STEP
    for positions in _decode_lattice_batch(
        starts[~is_long], ends[~is_long], observed_ngrams, drop_costs, costs
    ):
        is_dropped[positions] = True
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        is_dropped[start:end][
            _decode_single_lattice(
                observed_ngrams[start:end].tolist(),
                drop_costs[start:end].tolist(),
                costs,
            )
        ] = True
    return is_dropped


def _decode_single_lattice(
    observed_ngrams: list[int], drop_costs: list[float], costs: NgramCosts
) -> list[int]:
    """Return the dropped positions of one lattice. One path is kept per context, with its drops as a linked list."""
    paths, word_start, positions = (
        {observed_ngrams[0] >> 16 << 16: (0.0, None)},
        int(_WORD_START),
        [],
    )
    for pos, (observed, drop_cost) in enumerate(zip(observed_ngrams, drop_costs)):
        symbol, next_paths = observed & 0xFFFF, {}
        if drop_cost:
            next_paths = {
                context: (cost + drop_cost, (pos, backpointer))
                for context, (cost, backpointer) in paths.items()
            }
        for context, (cost, backpointer) in paths.items():
            ngram = context | symbol
            total = cost + costs.of(ngram, ngram == observed)
            state = (
                word_start if symbol == ord(WORD_BOUNDARY) else (ngram << 16) % 2**64
            )
            if total < (next_paths[state][0] if state in next_paths else np.inf):
                next_paths[state] = total, backpointer
        paths = next_paths
    ((_, backpointer),) = paths.values()
    while backpointer:
        pos, backpointer = backpointer
        positions.append(pos)
    return positions


def _decode_lattice_batch(
    starts: np.ndarray,
    ends: np.ndarray,
    observed_ngrams: np.ndarray,
    drop_costs: np.ndarray,
    costs: NgramCosts,
) -> Iterator[np.ndarray]:
    """Yield the dropped positions of many lattices, decoded together.

    A path's backpointer is the index of its latest drop, and ``prev_drop`` links each drop to the one before it.
    """
    is_droppable = drop_costs > 0
    is_end = np.zeros(len(observed_ngrams), bool)
    is_end[ends - 1] = True
    pos = starts
    context = observed_ngrams[starts] >> 16 << 16
    cost = np.zeros(len(starts))
    backpointer = np.full(len(starts), -1)
    drop_positions = starts[:0]
    prev_drop = starts[:0]
    steps = 0
    while len(pos):
        branches = np.flatnonzero(is_droppable[pos])
        observed = observed_ngrams[pos]
        steps = steps + 1
        symbol = observed & 0xFFFF
        new_drops = pos[branches]
        ngram = context | symbol
        cost = np.append(
            cost + costs.of_all(ngram, ngram == observed),
            cost[branches] + drop_costs[new_drops],
        )
        context = np.append(
            np.where(symbol == ord(WORD_BOUNDARY), _WORD_START, ngram << 16),
            context[branches],
        )
        pos = np.append(pos, new_drops)
        backpointer = np.append(
            backpointer, len(drop_positions) + np.arange(len(branches))
        )
        drop_positions = np.append(drop_positions, new_drops)
        prev_drop = np.append(prev_drop, backpointer[branches])

        is_feasible, is_done = cost < np.inf, is_end[pos]
        done = np.flatnonzero(is_feasible & is_done)
        active = np.flatnonzero(is_feasible & ~is_done)
        drop_indices = backpointer[
            done[_select_best_path_per_state(pos[done], cost[done])]
        ]
        while len(drop_indices := drop_indices[drop_indices >= 0]):
            yield drop_positions[drop_indices]
            drop_indices = prev_drop[drop_indices]
        # The first few steps have too few paths for merging to be worth the overhead.
        if steps > NGRAM_ORDER:
            states = _dictionary_encode(
                pos[active] * len(active)
                + _dictionary_encode(context[active] * GOLDEN_RATIO_64)
            )
            active = active[_select_best_path_per_state(states, cost[active])]
        pos = pos[active] + 1
        context = context[active]
        cost = cost[active]
        backpointer = backpointer[active]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _select_best_path_per_state(state: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the minimum-cost path for each ``state``, breaking ties by lowest index."""
    num_states = state.max(initial=-1) + 1
    min_cost = np.empty(num_states)
    first_index = np.empty(num_states, np.int64)
    min_cost[state] = np.inf
    np.minimum.at(min_cost, state, cost)
    best_paths = np.flatnonzero(cost == min_cost[state])
    state = state[best_paths]
    first_index[state] = len(cost)
    np.minimum.at(first_index, state, best_paths)
    return best_paths[first_index[state] == best_paths]
