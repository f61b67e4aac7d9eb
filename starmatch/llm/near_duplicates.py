"""Cluster exact and near-duplicate documents using ProbMinHash LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted shingles reaches the threshold, and a
duplicate class is a connected component of those links. Buckets are never capped or expanded into all their pairs:

1. Identical texts are deduplicated.
2. Each text is verified against the first text of each of its buckets, the *pivot*. This is linear in the bucket size
   and resolves any group of close duplicates, however large.
3. Two texts in a bucket may be linked to each other but not to the pivot. Both then belong to the *neighborhood* of
   the pivot's class: its members, plus the texts that failed verification against one of them. Texts with too little
   overlap with all other classes combined, such as those that only share boilerplate, are pruned. The rest are
   compared in tiles of bounded size, which return only new links.
4. Heavily overlapping neighborhoods, such as instances of one template, are merged so their pairs are compared once.
   Tiles skip the pairs within the largest exclusion group (the ``circle`` column), whose texts need no comparison:
   either they are in the same class, or each has so much unique content that no two can be linked.

The only possible false negatives are therefore pairs that share no band: by default 6 in 100,000 at a similarity of
0.8, and 3 in 100 billion at 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmatch.llm.probminhash import (
    WeightedShingles,
    compute_band_keys,
    probability_jaccard,
    extract_shingles,
)
from starmatch.llm.rows import (
    NULL_ID_SENTINEL,
    attach,
    make_elementwise,
    row_key,
    sliced_arrow_udf,
    elementwise_udf,
    text_or_empty,
)
from starmatch.plans.components import connected_components
from starmatch.plans.joins import broadcast_if_small, join_totals
from starmatch.plans.staging import self_contained, stage, stage_result

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-9
# Each text costs at least 1 / _TEXTS_PER_BLOCK of a block, which bounds the number of texts in a tile.
_TEXTS_PER_BLOCK = 400
_SHINGLES_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class NearDuplicateParams:
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    # Approximate block size in characters; a tile holds two blocks. Does not affect the results.
    block_chars: int = 2_000_000

    def shingles(self, text: str) -> WeightedShingles:
        return extract_shingles(text, self.shingle_words)

    @property
    def cutoff(self) -> float:
        return self.threshold - _TOLERANCE


def find_near_duplicates(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in the document's class, and ``is_duplicate``, false for that document.

    The threshold is inclusive. Texts without words, including null and empty ones, only match identical texts. Null
    ids sort last, so ``class_id`` is null only if every id in the class is null. Ties on id are broken by text hash,
    and duplicate rows get the same result. Existing columns with the same names are overwritten. Texts are never
    truncated, and empty input returns no rows.
    """
    duplicates = (
        _assign_duplicate_classes(docs, params)
        .filter("key != class")
        .select("key", F.col("class.id").alias("class_id"))
    )
    return attach(docs, row_key(), duplicates).withColumns(
        {
            "is_duplicate": F.col("class_id").isNotNull(),
            "class_id": F.coalesce(
                F.nullif("class_id", F.lit(NULL_ID_SENTINEL)), "doc_id"
            ),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Keep only the first row of each class found by :func:`find_near_duplicates`, preserving the input schema."""
    assignments = broadcast_if_small(_assign_duplicate_classes(docs, params))
    keyed_rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    repeated = keyed_rows.join(assignments.filter("key = class"), "key", "semi")
    deduplicated = repeated.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        keyed_rows.join(assignments, "key", "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


@self_contained
def _assign_duplicate_classes(
    docs: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Map each ``key`` to its ``class``, the lowest key connected to it.

    Only keys that occur more than once or differ from their class are returned.
    """
    band_keys_udf = elementwise_udf(
        lambda text: compute_band_keys(
            params.shingles(text), params.bands, params.band_rows
        ),
        "ARRAY<BIGINT>",
    )
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    sketches = stage(
        docs.select(
            row_key().alias("key"),
            digest.alias("digest"),
            band_keys_udf(text_or_empty()).alias("bands"),
        )
    )
    unique_sketches = stage(
        sketches.groupBy("digest").agg(
            F.min("key").alias("key"), F.first("bands").alias("bands")
        )
    )

    candidates = stage(_pivot_pairs(unique_sketches))
    texts = stage_result(
        docs.sparkSession, lambda: _get_candidate_texts(docs, candidates)
    )
    verified = stage(_verify_candidates(candidates, texts, params))
    classes = connected_components(verified.filter("linked"), "key", "pivot").toDF(
        "key", "class"
    )
    class_links = _find_neighborhood_links(
        verified.filter("NOT linked"), classes, texts, params
    )
    merged_classes = connected_components(class_links, "first", "second").toDF(
        "class", "merged"
    )

    class_by_digest = _join_classes(unique_sketches, classes).join(
        merged_classes, "class", "left"
    )
    class_by_digest = class_by_digest.select(
        "digest", F.coalesce("merged", "class").alias("class")
    )
    assignments = (
        sketches.groupBy("key", "digest").count().join(class_by_digest, "digest")
    )
    return assignments.filter("key != class OR count > 1").select("key", "class")


def _join_classes(
    df: DataFrame, classes: DataFrame, key: str = "key", name: str = "class"
) -> DataFrame:
    return df.join(classes.toDF(key, name), key, "left").withColumn(
        name, F.coalesce(name, key)
    )


def _pivot_pairs(unique_sketches: DataFrame) -> DataFrame:
    bucket_entries = unique_sketches.select("key", F.explode("bands").alias("bucket"))
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("key").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        join_totals(bucket_entries, pivots, "bucket")
        .filter("key != pivot")
        .select("key", "pivot")
        .distinct()
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_keys = stage(
        candidates.select(F.explode(F.array("key", "pivot")).alias("key")).distinct()
    )
    texts = docs.select(row_key().alias("key"), "text")
    return texts.join(broadcast_if_small(candidate_keys), "key", "semi").dropDuplicates(
        ["key"]
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    def make_verifier():
        # Pairs arrive grouped by pivot, so a small cache avoids recomputing the pivot's shingles.
        cached_shingles = lru_cache(4)(params.shingles)
        return make_elementwise(
            lambda pair: probability_jaccard(*map(cached_shingles, pair))
            >= params.cutoff
        )

    pairs = candidates.join(texts, "key").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return pairs.select(
        "key",
        "pivot",
        sliced_arrow_udf(make_verifier, "BOOLEAN")(F.array("text", "pivot_text")).alias(
            "linked"
        ),
    )


@self_contained
def _find_neighborhood_links(
    misses: DataFrame, classes: DataFrame, texts: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Return the class pairs (``first``, ``second``) connected by links that do not go through a pivot."""
    non_members = _join_classes(
        _join_classes(misses, classes), classes, "pivot", "center"
    ).filter("class != center")
    non_members = stage(non_members.select("center", "key", "class").distinct())
    centers = non_members.select("center").distinct()
    members = join_totals(
        classes.selectExpr("class AS center", "key", "class"), centers, "center"
    )
    neighbors = stage(
        non_members.union(members).union(centers.select("center", "center", "center"))
    )

    neighbor_texts = stage(
        neighbors.select("key", "class").distinct().join(texts, "key")
    )
    overlaps = _compute_cross_class_overlap(neighbor_texts, params).filter(
        F.col("share") >= params.cutoff
    )
    candidates = _merge_neighborhoods(
        stage(neighbors.join(overlaps, F.col("key.text_hash") == F.col("text_hash")))
    )
    candidates = candidates.select(
        "center", "key", "class", _neighborhood_memberships(params).alias("circles")
    )
    candidates = stage(candidates.join(neighbor_texts.drop("class"), "key"))
    key_type = classes.schema["class"].dataType.simpleString()

    def find_tile_links(tile: pa.Table) -> pa.Table:
        labels = [tuple(label.values()) for label in tile["class"].to_pylist()]
        pairs = np.array(
            list(_find_spanning_links(tile["text"].to_pylist(), labels, params)),
            np.int64,
        ).reshape(-1, 2)
        return pa.table(
            {
                "first": tile["class"].take(pairs[:, 0]),
                "second": tile["class"].take(pairs[:, 1]),
            }
        )

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Distribute a neighborhood's tiles round-robin. Hash partitioning would put several full tiles in one task.
    partition_id = F.pmod(
        F.hash("tile.center") + F.col("tile.number"), F.lit(num_partitions)
    ).cast("int")
    tiles = (
        _tiles(candidates, params.block_chars)
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return tiles.groupBy("task", "tile").applyInArrow(
        find_tile_links, f"first {key_type}, second {key_type}"
    )


def _compute_cross_class_overlap(
    texts: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Compute, per ``text_hash``, the ``share`` of shingle weight that also occurs in another class.

    This is an upper bound on the text's similarity to any text outside its class.
    """

    def shingle_arrays(text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes, weights = params.shingles(text)
        return hashes.view(np.int64), weights

    shingle_udf = elementwise_udf(
        shingle_arrays, "shingle ARRAY<BIGINT>, weight ARRAY<DOUBLE>"
    )
    shingles = texts.select(
        "key.text_hash",
        F.xxhash64("class").alias("owner"),
        shingle_udf("text").alias("all"),
    )
    shingles = shingles.select(
        "text_hash", "owner", F.inline(F.arrays_zip("all.shingle", "all.weight"))
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("owner") < F.max("owner")).alias("shared"))
        .filter("shared")
    )
    return (
        join_totals(shingles, shared, "shingle")
        .groupBy("text_hash")
        .agg(F.sum("weight").alias("share"))
    )


def _merge_neighborhoods(members: DataFrame) -> DataFrame:
    """Merge each neighborhood into the ``home`` of the majority of its texts, if that reduces the tile row count.

    A text's ``home`` is the largest neighborhood that contains it. Neighborhoods are merged whole, so texts that
    shared a neighborhood before the merge still do afterwards.
    """
    with_sizes = join_totals(
        members.select("center", "key"), members.groupBy("center").count(), "center"
    )
    largest_center = F.max(F.struct("count", "center")).over(Window.partitionBy("key"))[
        "center"
    ]
    votes = with_sizes.select(
        "center", F.col("count").alias("size"), largest_center.alias("home")
    ).groupBy("center", "size", "home")
    majority = F.max(F.when(2 * F.col("count") > F.col("size"), F.col("home")))
    merge_targets = stage(
        votes.count()
        .groupBy("center", "size")
        .agg(F.coalesce(majority, "center").alias("home"))
    )

    tile_rows = F.col("size") * (F.col("size") / _TEXTS_PER_BLOCK + 1)
    merged_sizes = (
        members.join(merge_targets, "center")
        .groupBy("home")
        .agg(F.count_distinct("key").alias("size"))
    )
    savings = merge_targets.select("home", tile_rows.alias("saved")).union(
        merged_sizes.select("home", -tile_rows)
    )
    positive_savings = (
        savings.groupBy("home").agg(F.sum("saved").alias("saved")).filter("saved > 0")
    )
    merge_targets = stage(
        join_totals(merge_targets, positive_savings, "home").select("center", "home")
    )
    reassigned = members.join(merge_targets, "center", "left").withColumn(
        "center", F.coalesce("home", "center")
    )
    return reassigned.drop("home").distinct()


def _neighborhood_memberships(params: NearDuplicateParams) -> Column:
    def exclusion_group(kind: str, name: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))

    # If two texts each share at most a fraction s of their weight, their similarity is at most s / (2 - s).
    has_low_overlap = F.col("share") < 2 * params.cutoff / (1 + params.cutoff)
    return F.array_compact(
        F.array(
            exclusion_group("class", "class"),
            F.when(has_low_overlap, exclusion_group("apart", "center")),
        )
    )


def _tiles(contenders: DataFrame, block_chars: int) -> DataFrame:
    """Split each neighborhood into blocks and replicate each text to one ``tile`` per block it must be compared with.

    The largest exclusion group (``core``) gets the last blocks to itself, and those are not paired with each other.
    """
    cost = F.greatest(F.length("text"), F.lit(block_chars // _TEXTS_PER_BLOCK))
    total_cost = F.sum(F.when(F.col("circle.kind") == "class", F.col("cost")))
    layouts = (
        contenders.select(
            "center", cost.alias("cost"), F.explode("circles").alias("circle")
        )
        .groupBy("center", "circle")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("center")
        .agg(
            F.max(F.struct("cost", "circle"))["circle"].alias("core"),
            F.ceil(F.max("cost") / block_chars).alias("core_blocks"),
            F.ceil((total_cost - F.max("cost")) / block_chars).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    in_core = F.array_contains("circles", F.col("core"))
    other_blocks = F.col("other_blocks")
    text_hash = F.col("key.text_hash")
    block = F.when(in_core, other_blocks + F.pmod(text_hash, "core_blocks")).otherwise(
        F.pmod(text_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, other_blocks).otherwise(other_blocks + F.col("core_blocks"))
        - 1,
    )

    def tile_key(paired_block: Column) -> Column:
        # Use a single struct key, since Spark treats rows partitioned by center as also clustered by (center, block).
        return F.struct(
            "center",
            (
                F.greatest(block, paired_block) * other_blocks
                + F.least(block, paired_block)
            ).alias("number"),
        )

    tiles = F.explode(
        F.transform(F.array_remove(paired_blocks, block), tile_key)
    ).alias("tile")
    return contenders.join(stage(layouts), "center").select(tiles, "class", "text")


def _find_spanning_links(
    texts: Sequence[str], labels: Sequence[tuple], params: NearDuplicateParams
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of linked texts that form a spanning forest over the classes in a tile."""
    shingles = [params.shingles(text) for text in texts]
    classes = np.unique(labels, axis=0, return_inverse=True)[1].ravel()
    # If two texts share fractions s and t of their weight, their similarity is at most 1 / (1/s + 1/t - 1).
    overlap = _compute_shared_weights(shingles)
    is_candidate = (overlap > 0) & (
        overlap * overlap.T * (1 + params.cutoff)
        >= params.cutoff * (overlap + overlap.T)
    )
    for a in np.flatnonzero(is_candidate.any(axis=1)):
        for b in np.flatnonzero(is_candidate[a, :a] & (classes[:a] != classes[a])):
            if (
                classes[b] != classes[a]
                and probability_jaccard(shingles[a], shingles[b]) >= params.cutoff
            ):
                classes[classes == classes[b]] = classes[a]
                yield a, b


def _compute_shared_weights(shingles: Sequence[WeightedShingles]) -> np.ndarray:
    """Return a matrix whose entry (a, b) is the total weight in text a of the shingles it shares with text b."""
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*shingles))
    rows = np.repeat(
        np.arange(len(shingles)),
        [len(text_shingles.hashes) for text_shingles in shingles],
    )
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(shingle_ids)
    order = order[counts[shingle_ids[order]] > 1]
    rows = rows[order]
    weights = weights[order]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[order]]
    overlap = np.zeros((len(shingles), len(shingles)))
    for chunk in np.split(
        np.arange(len(columns)),
        np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT)) + 1,
    ):
        matrix = np.zeros((len(shingles), _SHINGLES_PER_PRODUCT))
        matrix[rows[chunk], columns[chunk] % _SHINGLES_PER_PRODUCT] = weights[chunk]
        overlap += matrix @ (matrix > 0).T.astype(float)
    return overlap
