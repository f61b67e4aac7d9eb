"""Test that the plan helpers match their naive equivalents and distribute skewed keys across tasks."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmatch.plans import joins, ordering, staging
from starmatch.plans.components import connected_components
from starmatch.plans.staging import literal_table
from starmatch.plans.summaries import mark_best, build_summary_rows
from tests.support import (
    assert_rows_equal,
    configured,
    get_final_plan,
    get_physical_plan,
    count_staged_rows,
    to_tuples,
)


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, as_if_skewed):
    left = [("hot", i) for i in range(300)] + [
        ("cold", 1),
        ("cold", 1),
        ("left only", 2),
        (None, 3),
    ]
    right = [("hot", i) for i in range(200)] + [
        ("cold", 7),
        ("right only", 8),
        (None, 9),
    ]
    joined_df = joins.tiled_join(
        literal_table(spark, left, "key STRING, a INT"),
        literal_table(spark, right, "key STRING, b INT"),
        "key",
    )
    rows = to_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key is not None and key == right_key
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("reflexive", [False, True])
def test_pairs_within_groups_emits_each_pair_with_a_flagged_item_once(
    spark, as_if_skewed, reflexive
):
    df = literal_table(
        spark,
        [(1, item, item % 3 == 0) for item in range(20)],
        "g INT, item INT, leads BOOLEAN",
    )
    pairs_df = joins.generate_pairs_within_groups(df, "g", "item", "leads", reflexive)
    expected = [
        pair
        for pair in combinations(range(20), 2)
        if pair[0] % 3 == 0 or pair[1] % 3 == 0
    ]
    expected += [(item, item) for item in range(0, 20, 3)] if reflexive else []
    assert_rows_equal(
        pairs_df.select(F.least("item_1", "item_2"), F.greatest("item_1", "item_2")),
        expected,
    )


def test_find_shared_links_handles_either_side_being_smaller(spark):
    left = [("long", link) for link in range(30)] + [("short", 4)]
    right = [("long", link) for link in range(0, 60, 2)] + [("short", 4), ("short", 99)]
    pairs = [
        ("long", "short"),
        ("short", "long"),
        ("long", "long"),
        ("unknown", "long"),
    ]
    shared_links_df = joins.find_shared_links(
        literal_table(spark, pairs, "a STRING, b STRING"),
        literal_table(spark, left, "a STRING, link INT"),
        literal_table(spark, right, "b STRING, link INT"),
        "link",
    )
    expected = [
        (a, b, link)
        for a, b in pairs
        for left_key, link in left
        if left_key == a and (b, link) in right
    ]
    assert_rows_equal(shared_links_df.select("a", "b", "link"), expected)


def test_join_totals_enables_aqe_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    totals_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" not in get_final_plan(df.join(totals_df, "key"))
        assert "skew=true" in get_final_plan(joins.join_totals(df, totals_df, "key"))


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_for_small_and_large_k(spark, k):
    df = spark.range(0, 4_002, 1, 4).selectExpr("id < 4000 AS is_hot", "id")
    expected = [(True, 4_000 - rank, rank) for rank in range(1, k + 1)] + [
        (False, 4_001, 1),
        (False, 4_000, 2),
    ]
    assert_rows_equal(ordering.top_k(df, ["is_hot"], [F.desc("id")], k), expected)


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = ordering.top_k(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in get_final_plan(top_k_df)


def test_preceding_totals_accumulate_across_segments(spark):
    df = spark.range(50).selectExpr("id % 2 AS g", "id")
    totals_df = ordering.with_preceding_totals(
        df, "g", F.floor(F.col("id") / 7), ["id"], {"total": F.col("id")}
    )
    assert_rows_equal(
        totals_df, [(i % 2, i, sum(range(i % 2, i, 2))) for i in range(50)]
    )


def test_join_first_n_returns_requested_number_of_items_by_position(
    spark, as_if_skewed
):
    items_df = ordering.with_positions(
        spark.range(0, 300, 3).selectExpr("id % 2 AS g", "id"), ["g"], "id"
    )
    requests_df = literal_table(
        spark, [(1, n, n) for n in (1, 7, 8, 10**12)], "g LONG, who LONG, wanted LONG"
    )
    expected = [
        (1, n, item_id) for n in (1, 7, 8, 10**12) for item_id in range(3, 300, 6)[:n]
    ]
    assert_rows_equal(ordering.join_first_n(requests_df, items_df, ["g"]), expected)


def test_broadcast_if_small_respects_size_threshold(spark):
    def is_broadcast(row_cost):
        return "Broadcast" in get_physical_plan(
            spark.range(9).join(
                joins.broadcast_if_small(spark.range(5), row_cost), "id"
            )
        )

    with configured(
        spark,
        {
            "spark.starmatch.broadcastRows": 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert is_broadcast(None) and not is_broadcast(F.col("id"))


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_row_index_is_contiguous_across_partitions(spark, broadcast_rows):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.starmatch.broadcastRows": broadcast_rows,
    }
    with configured(spark, conf):
        indexed_df = ordering.with_row_index(
            spark.range(500).selectExpr("-3 * id AS value"), ["value"], "number"
        )
    assert_rows_equal(indexed_df, [(-3 * (499 - index), index) for index in range(500)])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "a INT, b INT"), "a", "b"
    )
    expected = [(node, 100) for node in range(101, 400)] + [
        (node, 10) for node in [*range(11, 40), 50]
    ]
    assert_rows_equal(components_df, expected + [(2, 1), (3, 1)])


def test_summaries_handle_empty_input_and_break_ties_by_lowest_parameter(spark):
    summary_df = build_summary_rows(
        spark.range(0), ({"depth": depth, "error": F.avg("id")} for depth in (4, 2))
    )
    assert_rows_equal(
        mark_best(summary_df, "error", "depth"), [(4, None, False), (2, None, True)]
    )


def test_staging_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").write_text("keep")
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            unscoped_df = staging.stage(spark.range(3))
            with staging.scratch_scope(spark):
                (scoped_df,) = staging.stage_all(spark.range(5))
                files = [
                    Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()
                ]
                assert all(
                    file.is_relative_to(tmp_path) and file.exists() for file in files
                )
    assert not any(file.exists() for file in files)
    assert (
        unscoped_df.count() == 3 and (tmp_path / "someone else's").read_text() == "keep"
    )


def test_jobs_and_loops_release_unreferenced_staged_data(spark):
    def loop(df):
        stager = staging.IterationStager()
        for _ in range(3):
            df = stager.stage(df.selectExpr("id + 1 AS id"))
        return df

    def job(session):
        staging.stage(session.range(100))
        return staging.stage(session.range(2)).union(
            staging.self_contained(loop)(staging.stage(session.range(1)))
        )

    assert count_staged_rows(spark, lambda: loop(spark.range(5))) == 5
    assert (
        count_staged_rows(
            spark,
            lambda: assert_rows_equal(
                staging.releasing(job)(spark), [(0,), (1,), (3,)]
            ),
        )
        == 3
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_folder(cluster_session)


def test_concurrent_steps_inherit_job_group_and_propagate_exceptions(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = staging.concurrently(
            spark,
            lambda: spark.sparkContext.getLocalProperty("spark.jobGroup.id"),
            lambda: 2,
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert results == ["nightly", 2]
    with pytest.raises(ZeroDivisionError):
        staging.concurrently(spark, lambda: 1, lambda: 1 / 0)
