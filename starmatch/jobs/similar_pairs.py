"""A stored table of similar businesses that is kept exact as ratings are added, at a cost that follows the change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.functions.similarity import jaccard_similarity
from starmatch.operators.jaccard import similar_owners, similar_owners_around
from starmatch.operators.sets import (
    MIN_SIMILARITY,
    SetFamily,
    memberships,
    rename_owner_columns,
)
from starmatch.plans.joins import (
    broadcast_if_small,
    filter_pairs_by_items,
    join_totals,
    find_shared_links,
    suffix_columns,
)
from starmatch.plans.staging import concurrently, stage
from starmatch.sources.store import StoredTable

_OWNER_PAIR_COLUMNS = ["owner_1", "owner_2"]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the store's memberships and pairs, unaffected by later updates."""

    members: DataFrame
    pairs: DataFrame

    def similarity_of(self, pairs: DataFrame) -> DataFrame:
        """Compute the Jaccard similarity of ``pairs`` with no threshold. Pairs without a common rater are omitted."""
        owners = stage(
            pairs.select(
                F.explode(F.array(*_OWNER_PAIR_COLUMNS)).alias("owner")
            ).distinct()
        )
        members = stage(
            self.members.join(broadcast_if_small(owners), "owner", "left_semi")
        )
        join_sides = (
            suffix_columns(members, suffix, ["member"]) for suffix in ("_1", "_2")
        )
        overlaps = (
            find_shared_links(pairs.select(*_OWNER_PAIR_COLUMNS), *join_sides, "member")
            .groupBy(*_OWNER_PAIR_COLUMNS)
            .count()
        )
        sizes = _sizes(members)
        for suffix in ("_1", "_2"):
            overlaps = join_totals(
                overlaps, suffix_columns(sizes, suffix), f"owner{suffix}"
            )
        return overlaps.select(
            *_OWNER_PAIR_COLUMNS,
            jaccard_similarity(F.col("count"), F.col("size_1"), F.col("size_2")).alias(
                "similarity"
            ),
        )


class SimilarPairStore:
    """Maintains three tables under ``path``: ``raters`` per business, rater set ``sizes``, and similar ``pairs``."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = MIN_SIMILARITY
    ):
        self.threshold = threshold
        self.raters = StoredTable(
            spark, f"{path}/raters", schema="owner STRING, member STRING"
        )
        self.sizes = StoredTable(
            spark, f"{path}/sizes", ["owner"], "owner STRING, size BIGINT"
        )
        self.pairs = StoredTable(
            spark,
            f"{path}/pairs",
            keys=["business_id_1", "business_id_2"],
            schema="business_id_1 STRING, business_id_2 STRING, similarity DOUBLE",
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(
            self.raters.read(),
            self.pairs.read().toDF(*_OWNER_PAIR_COLUMNS, "similarity"),
        )

    def add(self, ratings: DataFrame) -> None:
        """Insert, update and delete pairs to reflect the new raters in ``ratings``.

        A pair's similarity changes only if one of its businesses gains a rater, so only those businesses are
        recomputed. Raters are committed last and count as new until then, so retrying an interrupted call completes it.
        """
        if not self.raters.exists():
            members = stage(memberships(ratings))
            self.pairs.replace(
                rename_owner_columns(
                    similar_owners(SetFamily.build(members), self.threshold)
                ).drop("shared")
            )
            self.sizes.replace(_sizes(members))
            self.raters.append(members)
            return

        snapshot = self.snapshot()
        incoming_members = stage(memberships(ratings))
        # Filter the stored raters with a semi join first to avoid shuffling them when the update is small.
        existing_members = snapshot.members.join(
            incoming_members, incoming_members.columns, "left_semi"
        )
        new_members = stage(
            incoming_members.join(
                existing_members, incoming_members.columns, "left_anti"
            )
        )
        affected_owners = stage(new_members.select("owner").distinct())
        members = snapshot.members.union(new_members)
        self.sizes.read_or_create(lambda: _sizes(snapshot.members))
        self.sizes.merge(_sizes(members).join(affected_owners, "owner", "left_semi"))
        updated_pairs = stage(
            similar_owners_around(
                members, stage(self.sizes.read()), affected_owners, self.threshold
            )
        )
        stale_pairs = filter_pairs_by_items(snapshot.pairs, affected_owners).join(
            updated_pairs, _OWNER_PAIR_COLUMNS, "left_anti"
        )
        self.pairs.merge(
            rename_owner_columns(updated_pairs),
            deletes=rename_owner_columns(stale_pairs),
        )
        self.raters.append(new_members)


def diff_similar_pairs(old: Snapshot, new: Snapshot) -> DataFrame:
    """Return every pair in either snapshot with its old and new similarity and whether it was added, removed or kept."""
    change_kind = (
        F.when(F.isnull("old_similarity"), "added")
        .when(F.isnull("new_similarity"), "removed")
        .otherwise("kept")
    )
    pairs = stage(
        old.pairs.withColumnRenamed("similarity", "old_similarity")
        .join(
            new.pairs.withColumnRenamed("similarity", "new_similarity"),
            _OWNER_PAIR_COLUMNS,
            "full",
        )
        .withColumn("change_kind", change_kind)
    )
    added_old_scores, removed_new_scores = concurrently(
        pairs.sparkSession,
        lambda: old.similarity_of(pairs.filter("change_kind = 'added'")),
        lambda: new.similarity_of(pairs.filter("change_kind = 'removed'")),
    )
    filled_cols = {
        name: F.coalesce(name, "similarity", F.lit(0.0))
        for name in ("old_similarity", "new_similarity")
    }
    pairs = pairs.join(
        added_old_scores.union(removed_new_scores), _OWNER_PAIR_COLUMNS, "left"
    ).withColumns(filled_cols)
    return rename_owner_columns(pairs.drop("similarity"))


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("owner").agg(F.count("*").alias("size"))
