"""Runtime Bloom filters that prune unneeded pairs as they are generated.

A single Bloom filter over all required pairs would have to be broadcast and would saturate as the data grows. Instead,
each *owner* has a small filter of its own partners, sized by their count and shuffled along with its rows. There are no
false negatives. The false positive rate is about 2%, and rises once an owner has more than 700 partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pair sets three bits in one 64-bit word. The word count is a power of two so the filter can be folded smaller.
_MAX_WORDS = 128
_SET_BITS_PER_WORD = 16


def build_bloom_filters(
    pairs: DataFrame, owner_col: str, partner_col: str
) -> DataFrame:
    """Build one Bloom filter per owner, in the ``partners`` column. ``pairs`` may contain duplicates."""
    word_index, bit_mask = _bloom_word_and_mask(owner_col, partner_col, str(_MAX_WORDS))
    words_df = pairs.groupBy(owner_col, F.expr(word_index).alias("word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    unfolded_df = words_df.groupBy(owner_col).agg(
        F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"),
        F.expr(
            f"shiftleft(1, int(ceil(log2(ceil(sum(bit_count(bits)) / {_SET_BITS_PER_WORD}))))) AS enough"
        ),
    )
    num_words = f"least(enough, {_MAX_WORDS})"
    folded_word = f"aggregate(sequence(word, {_MAX_WORDS - 1}, {num_words}), 0L, (bits, at) -> bits | zeroifnull(words[at]))"
    return unfolded_df.selectExpr(
        owner_col,
        f"transform(sequence(0, {num_words} - 1), word -> {folded_word}) AS partners",
    )


def might_contain(filter_col: str, owner_col: str, partner_col: str) -> Column:
    """Test whether the owner's Bloom filter in ``filter_col`` might contain the partner."""
    word_index, bit_mask = _bloom_word_and_mask(
        owner_col, partner_col, f"size({filter_col})"
    )
    return F.expr(f"(~{filter_col}[{word_index}] & ({bit_mask})) = 0")


def _bloom_word_and_mask(
    owner_col: str, partner_col: str, num_words: str
) -> tuple[str, str]:
    pair_hash = f"xxhash64({owner_col}, {partner_col})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({pair_hash}, {shift}) & 63))"
        for shift in (16, 32, 48)
    )
    return f"int({pair_hash} & ({num_words} - 1))", " | ".join(bit_exprs)
