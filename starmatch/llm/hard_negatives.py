"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantized so that scores are exact integers and tie-breaking is deterministic across machines. Anchors are
clustered by direction, and two searches are run: one for positives among rows with the same label, then one for
negatives in a score band below each positive. Each search is partitioned into a grid of tiles, each with a bounded
block of candidates and a bounded number of anchors in whole clusters. Within a tile, each cluster scans one shared
candidate list; see ``shared_lists``.

Rows are hash-partitioned into blocks by id, so a label or vector shared by a third of them does not cause task skew.
Clustering and tiling never affect the result, which always equals a brute-force comparison of anchors with all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import bounded_sample, sliced_arrow_udf
from starmatch.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    ScoreBands,
    LabeledVectors,
    fit_centroids,
    search_top_k,
)
from starmatch.llm.vectors import vectors_to_matrix, is_finite_vector, quantize
from starmatch.plans.joins import Workload, broadcast_if_small
from starmatch.plans.ordering import top_k
from starmatch.plans.settings import task_count
from starmatch.plans.staging import self_contained, stage

_SEARCH_HITS_SCHEMA = "anchor_id BIGINT, band BIGINT, found_id BIGINT, score BIGINT"
# The number of inner products that cost about as much as one row of an ordinary join.
_PRODUCTS_PER_ROW = 20


@dataclass(frozen=True)
class MiningParams:
    positives: int = 5
    negatives: int = 3
    # Inclusive bounds on a negative's score, as percentages of its positive's score. Lower-scoring rows give no
    # training signal, and higher-scoring rows are likely to be mislabeled positives.
    band_percent: tuple[int, int] = (50, 95)
    # Each vector element x is quantized to the integer floor(scale * x).
    scale: float = 256
    # The rest only affect performance. Centroids are fitted on at most ``sample_anchors``, but all anchors are queried.
    cluster_anchors: int = 64
    max_centers: int = 512
    sample_anchors: int = 10_000
    tile_anchors: int = 4_096
    tile_candidates: int = 8_192


@self_contained
def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, params: MiningParams = MiningParams()
) -> DataFrame:
    """Mine triplets for ``rows`` matching ``is_anchor``. Rows need an integer ``vec_id``, ``embedding`` and ``label``.

    An anchor's positives are the top-scoring other rows with the same label. Each positive's negatives are the
    top-scoring rows with a different label within its score band. Rows are ranked by descending score, with ties broken
    by ascending id. The result has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows are skipped if their id, label or vector is null, or if any vector element is null or not finite. Rows are
    deduplicated by id, keeping the minimum by label and vector. Shorter vectors are zero-padded. Other columns are
    ignored. A positive with a score below zero has an empty band and yields no rows. Empty input gives an empty result.
    """
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_vector(F.col("embedding"))
    )
    point = F.struct(
        "label",
        quantize(F.col("embedding"), params.scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    points = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        F.min(point).alias("point")
    )
    points = stage(points.select("id", "point.*"))
    anchors = _cluster_anchors(points.filter("is_anchor").drop("is_anchor"), params)
    candidates = points.drop("is_anchor")

    unbounded_bands = F.array(_score_band(F.col("id"), F.lit(LOWEST), F.lit(HIGHEST)))
    positives = _search(
        anchors.withColumn("bands", unbounded_bands),
        candidates,
        params,
        same_label=True,
    )
    positives = stage(
        positives.selectExpr("anchor_id", "found_id AS band", "score AS positive_score")
    )

    low, high = (
        F.col("positive_score").cast("decimal(19)") * percent / 100
        for percent in params.band_percent
    )
    bands = F.collect_list(
        _score_band(F.col("band"), F.ceil(low), F.floor(high))
    ).alias("bands")
    anchors_with_bands = stage(
        anchors.join(positives.groupBy(F.col("anchor_id").alias("id")).agg(bands), "id")
    )
    negatives = _search(anchors_with_bands, candidates, params, same_label=False).join(
        positives, ["anchor_id", "band"]
    )
    column_renames = {
        "band": "positive_id",
        "place": "rank",
        "found_id": "negative_id",
        "score": "negative_score",
    }
    triplets = negatives.select(
        "anchor_id", "band", "place", "found_id", "positive_score", "score"
    )
    return triplets.withColumnsRenamed(column_renames)


def _score_band(name: Column, low: Column, high: Column) -> Column:
    return F.struct(
        name.alias("name"),
        low.cast("bigint").alias("low"),
        high.cast("bigint").alias("high"),
    )


def _cluster_anchors(anchors: DataFrame, params: MiningParams) -> DataFrame:
    """Assign each anchor a ``cluster`` by nearest centroid, salting oversized clusters, and stage the result."""
    sample = (
        bounded_sample(anchors, params.sample_anchors, F.col("id"))
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not (dim := _max_vector_length(sample)):
        return stage(anchors.withColumn("cluster", F.col("id")))
    num_centroids = min(
        params.max_centers, math.ceil(anchors.count() / params.cluster_anchors)
    )
    centroids = fit_centroids(vectors_to_matrix(sample, dim), num_centroids)

    def find_nearest_centroid(vectors: pa.ListArray) -> np.ndarray:
        return (vectors_to_matrix(vectors, dim) @ centroids.T).argmax(axis=1)

    assigned = stage(
        anchors.withColumn(
            "center",
            sliced_arrow_udf(lambda: find_nearest_centroid, "BIGINT")(
                F.slice("vector", 1, dim)
            ),
        )
    )
    salt_counts = assigned.groupBy("center").agg(
        F.ceil(F.count("*") / (4 * params.cluster_anchors)).alias("parts")
    )
    cluster = F.xxhash64("center", F.pmod(F.xxhash64("id"), "parts")).alias("cluster")
    return stage(
        assigned.join(F.broadcast(salt_counts), "center").select(
            *anchors.columns, cluster
        )
    )


def _search(
    anchors: DataFrame, candidates: DataFrame, params: MiningParams, same_label: bool
) -> DataFrame:
    """Return the top-k hits for each of the anchors' ``bands``, with their rank in ``place``."""
    k = params.positives if same_label else params.negatives
    group_keys = ["label"] if same_label else []
    tagged_rows = anchors.select(*group_keys, F.lit(True).alias("asks")).union(
        candidates.select(*group_keys, F.lit(False))
    )
    anchor_count = F.count_if("asks")
    candidate_count = F.count_if(~F.col("asks"))
    grid_sizes = tagged_rows.groupBy(*group_keys).agg(
        F.ceil(anchor_count / params.tile_anchors).alias("shelves"),
        F.ceil(candidate_count / params.tile_candidates).alias("blocks"),
        ((anchor_count / _PRODUCTS_PER_ROW + 1) * candidate_count).alias("work"),
    )
    if same_label:
        grid_sizes = stage(grid_sizes.filter("shelves > 0"))
        total_work, grid_by_label = Workload.of(
            grid_sizes, "work"
        ).total, broadcast_if_small(grid_sizes)
        anchors = anchors.join(grid_by_label, group_keys)
        candidates = candidates.join(grid_by_label, group_keys)
    else:
        num_anchor_blocks, num_candidate_blocks, total_work = grid_sizes.first()
        grid_columns = {
            "shelves": F.lit(max(num_anchor_blocks, 1)),
            "blocks": F.lit(max(num_candidate_blocks, 1)),
        }
        anchors = anchors.withColumns(grid_columns)
        candidates = candidates.withColumns(grid_columns)
    tile_keys = [*group_keys, "shelf", "block"]

    def partition_by_tile(
        df: DataFrame, anchor_block_id: Column, candidate_block_id: Column
    ) -> DataFrame:
        tiled = df.select(
            "*", anchor_block_id.alias("shelf"), candidate_block_id.alias("block")
        ).drop("shelves", "blocks", "work")
        return tiled.repartition(task_count(df, total_work), *tile_keys)

    def search_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(anchor_block, candidate_block, k, same_label)

    all_anchor_blocks, all_candidate_blocks = (
        F.expr(f"explode(sequence(0L, {name} - 1))") for name in ("shelves", "blocks")
    )
    left = partition_by_tile(
        anchors, F.pmod("cluster", "shelves"), all_candidate_blocks
    )
    right = partition_by_tile(
        candidates, all_anchor_blocks, F.pmod(F.xxhash64("id"), "blocks")
    )
    hits = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_tile, _SEARCH_HITS_SCHEMA)
    )
    return top_k(hits, ["anchor_id", "band"], [F.desc("score"), "found_id"], k)


def _search_tile(
    asking: pa.Table, offered: pa.Table, k: int, same_label: bool
) -> pa.Table:
    combined = pa.concat_tables(
        table.select(["id", "label", "vector"])
        for table in (asking, offered)
        if len(table)
    )
    ids, labels, vectors = (column.combine_chunks() for column in combined.columns)
    label_codes = labels.dictionary_encode().indices.to_numpy()
    points = LabeledVectors.of(
        ids.to_numpy(),
        label_codes,
        vectors_to_matrix(vectors, _max_vector_length(vectors)),
    )
    candidates = points.take(np.arange(len(asking), len(combined)))
    hit_batches = [np.zeros((4, 0), np.int64)]
    clusters = asking["cluster"].to_numpy()
    for cluster in np.unique(clusters):
        row_indices = np.flatnonzero(clusters == cluster)
        members, band_lists = (
            points.take(row_indices),
            asking["bands"].take(row_indices).combine_chunks(),
        )
        band_ids, low, high = (
            field.to_numpy() for field in band_lists.flatten().flatten()
        )
        bands = ScoreBands(band_lists.value_parent_indices().to_numpy(), low, high)
        hits = search_top_k(members, bands, candidates, k, same_label)
        hit_batches.append(
            [
                members.ids[bands.member[hits.band]],
                band_ids[hits.band],
                hits.id,
                hits.score,
            ]
        )
    return pa.table(
        list(np.hstack(hit_batches)), ["anchor_id", "band", "found_id", "score"]
    )


def _max_vector_length(vectors: pa.ListArray) -> int:
    return pc.max(vectors.value_lengths()).as_py() or 0
