"""Test that stored table writes are atomic, idempotent per batch, and never delete existing files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmatch.plans.staging import literal_table
from starmatch.sources import store
from starmatch.sources.store import StoredTable
from tests.support import assert_rows_equal

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", ["key"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda **values: literal_table(spark, list(values.items()), SCHEMA)


def test_missing_table_reads_as_empty_only_if_schema_is_known(spark, table, tmp_path):
    assert not table.exists() and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "unknown").read()


def test_merge_inserts_updates_deletes_and_reinserts(spark, table, rows, tmp_path):
    table.replace(rows(a=1, b=2, c=3, d=4))
    table.merge(rows(a=10, e=5), deletes=rows(b=0, c=0))
    table.merge(rows(a=None, b=20))
    expected = [("a", None), ("b", 20), ("d", 4), ("e", 5)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(StoredTable(spark, tmp_path / "table", ["key"]).read(), expected)


def test_replayed_batch_is_ignored_and_reads_pre_batch_snapshot(
    spark, table, rows, tmp_path
):
    log_table = StoredTable(spark, tmp_path / "log", schema=SCHEMA)
    for batch_id, value in ((0, 1), (1, 2), (1, 99)):
        table.merge(rows(a=value), batch=batch_id)
        log_table.append(rows(a=value), batch_id)
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(table.read(before_batch=1), [("a", 1)])
    assert_rows_equal(log_table.read(), [("a", 1), ("a", 2)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(a=1, b=2))
    failing_df = table.read().withColumn(
        "value", F.when(F.col("key") == "b", F.raise_error("stopped")).otherwise(7)
    )
    for write in (table.replace, table.merge):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_uncommitted_files_are_ignored(table, rows):
    table.replace(rows(a=1))

    def write_and_fail(path, _):
        rows(a=2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.folder.commit(write_and_fail)
    assert_rows_equal(table.read(), [("a", 1)])


def test_replace_preserves_existing_files_and_snapshots(table, rows, tmp_path):
    old_df = table.replace(rows(a=1))
    (tmp_path / "table" / "notes.txt").write_text("keep")
    old_version_path = table.folder.current()
    assert_rows_equal(table.replace(rows(b=2)), [("b", 2)])
    assert_rows_equal(old_df, [("a", 1)])
    assert (
        table.folder.superseded() == [old_version_path]
        and (tmp_path / "table" / "notes.txt").exists()
    )


def test_compaction_preserves_rows_and_pre_batch_snapshot(table, rows, monkeypatch):
    monkeypatch.setitem(store.COMPACT_AFTER, store.MERGE, 2)
    for batch_id in range(3):
        table.merge(
            rows(**{"total": batch_id, f"key{batch_id}": batch_id}), batch=batch_id
        )
    assert [version.kind for version in table.folder.live_versions()] == [store.FULL]
    assert_rows_equal(
        table.read(), [("total", 2), ("key0", 0), ("key1", 1), ("key2", 2)]
    )
    assert_rows_equal(
        table.read(before_batch=2), [("total", 1), ("key0", 0), ("key1", 1)]
    )


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", {store.MERGE: 2, store.APPEND: 2})
    log_table = StoredTable(spark, tmp_path / "log", schema=SCHEMA)
    large_df = (
        spark.range(2_000)
        .selectExpr("md5(string(id)) AS key", "0 AS value")
        .union(rows(a=1, b=2))
    )
    table.replace(large_df)
    log_table.replace(large_df)
    for batch_id in range(3):
        table.merge(
            rows(a=10 + batch_id),
            deletes=None if batch_id else rows(b=0),
            batch=batch_id,
        )
        log_table.append(rows(c=10 + batch_id), batch_id)
    for stored_table in (table, log_table):
        assert [version.kind for version in stored_table.folder.live_versions()] == [
            store.FULL,
            store.FOLDED,
        ]
    assert_rows_equal(table.read().filter("value > 0"), [("a", 12)])
    assert_rows_equal(table.read(before_batch=2).filter("value > 0"), [("a", 11)])
    assert_rows_equal(
        log_table.read().filter("value >= 10"), [("c", 10), ("c", 11), ("c", 12)]
    )


def test_external_reader_finds_latest_version_by_max_commit_marker(
    spark, table, rows, tmp_path
):
    for value in range(11):
        table.replace(rows(a=value))
    latest_version = max(
        marker.name for marker in (tmp_path / "table" / "_commits").iterdir()
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table" / latest_version)), [("a", 10)]
    )


def test_append_rejects_keyed_table_and_merge_requires_keys(
    spark, table, rows, tmp_path
):
    with pytest.raises(ValueError, match="merge"):
        table.append(rows(a=1))
    with pytest.raises(ValueError, match="keys"):
        StoredTable(spark, tmp_path / "log").merge(rows(a=1))
