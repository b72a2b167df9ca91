"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.bounded import collect_bounded
from moodmarket.sources.location import (
    Location,
    JsonStateLog,
    cut_lineage,
    remove_if_scratch,
    create_scratch_folder,
)
from moodmarket.sources.tables import overwrite_partitions
from tests.compare import rows_of
from tests.helpers import day, files_by_folder

SCHEMA = "day date, name string, value int"
FIRST, SECOND = day("06-01"), day("06-02")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.dated_table("values", rows().schema, F.col("day"))
    table.append(rows((FIRST, "a", 1), (SECOND, "a", 2), (SECOND, "b", 3)))
    return table


def test_upsert_rewrites_only_affected_partitions(table, rows):
    files_before = files_by_folder(table.location)
    table.upsert(rows((SECOND, "a", None), (SECOND, "c", 5)), ["day", "name"])
    assert rows_of(table.read()) == [
        (FIRST, "a", 1),
        (SECOND, "a", None),
        (SECOND, "b", 3),
        (SECOND, "c", 5),
    ]
    assert (
        files_by_folder(table.location)[f"partition_date={FIRST}"]
        == files_before[f"partition_date={FIRST}"]
    )


def test_upsert_keeps_highest_version_across_existing_and_incoming_rows(table, rows):
    table.upsert(
        rows((SECOND, "a", 1), (SECOND, "b", 9), (SECOND, "b", 4)),
        ["day", "name"],
        version="value",
    )
    assert rows_of(table.read([SECOND])) == [(SECOND, "a", 2), (SECOND, "b", 9)]


@pytest.mark.parametrize("kept", ["day > '2025-06-01'", "value > 99", "false"])
def test_replace_clears_listed_partitions_without_incoming_rows(table, kept):
    expected = rows_of(table.read().filter(kept))
    table.replace(table.read().filter(kept), [FIRST, SECOND])
    assert rows_of(table.read()) == expected


def test_task_failure_leaves_table_unchanged(table):
    files_before = files_by_folder(table.location)
    with pytest.raises(PySparkException, match="stopped by the test"):
        table.replace(
            table.read().filter(
                F.assert_true(F.col("value") < 3, "stopped by the test").isNull()
            )
        )
    assert files_by_folder(table.location) == files_before


def test_upsert_recovers_from_interrupted_partition_overwrite(table, rows, monkeypatch):
    def clear_partitions_and_fail(changed_df, folder, column, partitions):
        overwrite_partitions(changed_df.limit(0), folder, column, partitions)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(
            "moodmarket.sources.tables.overwrite_partitions", clear_partitions_and_fail
        )
        table.upsert(rows((SECOND, "a", 7)), ["day", "name"])
    assert table.read([SECOND]).isEmpty()
    table.upsert(rows((SECOND, "a", 7)), ["day", "name"])
    assert rows_of(table.read()) == [
        (FIRST, "a", 1),
        (SECOND, "a", 7),
        (SECOND, "b", 3),
    ]


def test_upsert_handles_extreme_and_null_dates(table, rows):
    edge_cases = rows(
        (FIRST, "far", 5_000_000), (FIRST, "far", -900_000), (None, "far", 0)
    )
    for _ in range(2):
        table.upsert(
            edge_cases.withColumn("day", F.date_add("day", "value")), ["day", "name"]
        )
    offsets = (
        table.read().filter("name = 'far'").select(F.datediff("day", F.lit(FIRST)))
    )
    assert rows_of(offsets) == [(-900_000,), (5_000_000,), (None,)]


def test_append_ignores_uncommitted_files_from_killed_write(table, rows):
    stale_task_dir = (
        table.location
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / f"partition_date={FIRST}"
    )
    rows((FIRST, "c", 4)).write.parquet(stale_task_dir.path)
    table.append(rows((FIRST, "c", 4)))
    assert rows_of(table.read([FIRST])) == [(FIRST, "a", 1), (FIRST, "c", 4)]


def test_state_log_returns_latest_entry(spark, tmp_path):
    state_log = JsonStateLog(Location(spark, str(tmp_path / "notes")))
    assert state_log.latest() == {}
    for number in range(10):
        state_log.add({"number": number})
        assert state_log.latest() == {"number": number}


def test_read_by_date_prunes_other_partitions(table):
    assert all(
        f"={SECOND}/" in file
        for file in table.read([SECOND, day("12-31")]).inputFiles()
    )


def test_append_batch_is_idempotent_per_batch_id(warehouse, rows):
    table = warehouse.append_table("log", rows().schema)
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.append_batch(rows((FIRST, "a", value)), batch_id)
    assert rows_of(table.read().select("value")) == [(1,), (3,)]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    for name, text in (("a", "première"), ("a", "second"), ("b", "other")):
        folder.add_file(name, text)
    with pytest.raises(FileExistsError):
        (folder / "b").move_to(folder / "a")
    assert folder.children() == ["a", "b"]
    assert (folder / "a").read_text() == "première"


def test_scratch_files_and_checkpoints_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_folder(spark).path).parent == checkpoint_dir
    assert cut_lineage(spark.range(3)).count() == 3
    assert list(checkpoint_dir.glob("*/rdd-*"))


def test_cleanup_removes_only_scratch_folders_from_current_run(spark, tmp_path):
    scratch_dir = create_scratch_folder(spark)
    other_dirs = [
        Location(spark, str(tmp_path)),
        scratch_dir / "..",
        scratch_dir / ".." / f"job-{'0' * 32}",
    ]
    for folder in (scratch_dir, *other_dirs):
        folder.make_folder()
    assert [remove_if_scratch(folder) for folder in (*other_dirs, scratch_dir)] == [
        False,
        False,
        False,
        True,
    ]
    assert [folder.exists() for folder in (*other_dirs, scratch_dir)] == [
        True,
        True,
        True,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")
