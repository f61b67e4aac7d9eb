"""Ranks, row numbers and running totals that avoid sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmatch.plans.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from starmatch.plans.staging import literal_table, stage

_TOP_K_SALTS = 64
# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_SERIAL_ROW_BITS = 33
# Size of a run's row relative to a narrow row, since a run may be identified by a file path.
_RUN_COST = 10


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``place``. ``order`` must not produce ties.

    Each task limits its part of a group to ``k`` rows before the shuffle. Spark does this automatically for small
    ``k``; for large ``k``, an extra pass over salted groups is used.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SALTS))
        )
    return limit_per_group(df, *group_cols)


def with_preceding_totals(
    df: DataFrame,
    group_col: str,
    segment: Column,
    order: Sequence[str],
    running_totals: Mapping[str, Column],
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums of ``running_totals`` over the group's preceding rows, and of ``group_totals`` over all its rows.

    ``segment`` splits each group into segments and must be non-decreasing along ``order``. Each segment is summed
    independently, then offset by the totals of the preceding segments, so only those totals end up in a single task.
    """
    df = df.withColumn("_segment", segment)
    preceding_rows = (
        Window.partitionBy(group_col, "_segment")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_segments = (
        Window.partitionBy(group_col)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_totals = group_totals or {}
    segment_sums = df.groupBy(group_col, "_segment").agg(
        *(
            F.sum(value).alias(name)
            for name, value in (running_totals | group_totals).items()
        )
    )
    offsets = segment_sums.select(
        group_col,
        "_segment",
        *(
            F.sum(name).over(preceding_segments).alias(f"_before_{name}")
            for name in running_totals
        ),
        *(
            F.sum(name).over(Window.partitionBy(group_col)).alias(name)
            for name in group_totals
        ),
    )
    return (
        df.withColumns(
            {
                name: F.sum(value).over(preceding_rows)
                for name, value in running_totals.items()
            }
        )
        .join(offsets, [group_col, "_segment"])
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_before_{name}")
                for name in running_totals
            }
        )
        .drop("_segment", *(f"_before_{name}" for name in running_totals))
    )


def with_ordered_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    running_totals: Mapping[str, Column],
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply :func:`with_preceding_totals` for any ``order``, using the partitions of a distributed sort as segments."""
    sorted_df = stage(
        with_monotonic_id(df, [*group_cols, *order], "_serial")
    ).withColumn("_group", F.struct(*group_cols))
    segment = F.shiftright("_serial", _SERIAL_ROW_BITS)
    return with_preceding_totals(
        sorted_df, "_group", segment, ["_serial"], running_totals, group_totals
    ).drop("_group", "_serial")


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, ordered by the distinct integers in ``order_col``."""
    segment = F.floor(F.col(order_col) / HOT_KEY_ROWS.of(df))
    grouped_df = df.withColumn("_group", F.struct(*group_cols))
    return with_preceding_totals(
        grouped_df, "_group", segment, [order_col], {"position": F.lit(1)}
    ).drop("_group")


def join_first_n(
    requests: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``wanted`` rows of ``items`` with matching ``keys``, ordered by ``position``.

    Positions are bucketed into tiers that double in size, so a request joins at most twice as many items as it needs.
    """
    tiered_requests = requests.withColumn(
        "_tier", F.explode(F.sequence(F.lit(0), F.floor(F.log2("wanted"))))
    )
    joined_df = tiered_requests.join(
        items.withColumn("_tier", F.floor(F.log2(F.col("position") + 1))),
        [*keys, "_tier"],
    )
    return joined_df.filter("position < wanted").drop("_tier", "position", "wanted")


def with_monotonic_id(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add IDs that increase along ``order`` but are not consecutive. Stage the result before reusing it."""
    return df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())


def densify_ids(staged_df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add a consecutive 0-based index ordered by ``id_col``, which must come from :func:`with_monotonic_id`."""
    runs_df = staged_df.withColumn("_run", F.shiftright(id_col, _SERIAL_ROW_BITS))
    return index_rows_by_run(runs_df, ["_run"], id_col, output_col).drop("_run")


def with_row_index(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive 0-based row index along ``order``, using a distributed sort."""
    return densify_ids(
        stage(with_monotonic_id(df, order, "_serial")), "_serial", output_col
    ).drop("_serial")


def index_rows_by_run(
    staged_df: DataFrame,
    run_cols: list[str],
    id_col: str,
    output_col: str,
    *ranks: Column,
) -> DataFrame:
    """Add a consecutive 0-based row index, given runs of rows within which ``id_col`` is consecutive.

    A run is a contiguous set of rows read or written by one task. Runs are ordered by ``ranks``, then ``run_cols``.
    If there are few runs, their offsets are computed on the driver and broadcast.
    """
    run_stats = staged_df.groupBy(*run_cols).agg(
        F.min(id_col).alias("_first"), F.count("*").alias("_length")
    )
    run_stats = run_stats.select(F.struct(*ranks, *run_cols).alias("_order"), "*")
    max_broadcast_runs = BROADCAST_ROWS.of(staged_df) // _RUN_COST
    if (
        len(collected_runs := run_stats.take(max_broadcast_runs + 1))
        <= max_broadcast_runs
    ):
        offset_rows, position = [], 0
        for _, *run_key, first_id, length in sorted(collected_runs):
            offset_rows.append((*run_key, position - first_id))
            position += length
        schema = f"{staged_df.select(*run_cols).schema.toDDL()}, _shift BIGINT"
        offsets = F.broadcast(
            literal_table(staged_df.sparkSession, offset_rows, schema)
        )
    else:
        ranked_runs = stage(
            with_monotonic_id(run_stats, ["_order"], "_rank").withColumn(
                "_all", F.lit(0)
            )
        )
        segment = F.shiftright("_rank", _SERIAL_ROW_BITS)
        prefix_sums = with_preceding_totals(
            ranked_runs, "_all", segment, ["_rank"], {"_before": F.col("_length")}
        )
        offsets = stage(prefix_sums.selectExpr(*run_cols, "_before - _first AS _shift"))
    return (
        staged_df.join(offsets, run_cols)
        .withColumn(output_col, F.col(id_col) + F.col("_shift"))
        .drop("_shift")
    )
