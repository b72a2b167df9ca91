"""Check that rewriting a table's files avoids unnecessary work, both per task and overall."""

import pytest
from pyspark.sql import functions as F

from moodmarket.plans.compaction import compact_tables
from moodmarket.sources import exchange, tables, updates
from moodmarket.sources.location import Location
from tests.compare import rows_of


@pytest.fixture
def table(spark, warehouse):
    """Create a table with IDs 0 to 1,199 spread across twelve files."""
    id_table = warehouse.append_table("raw_posts", spark.range(0).schema)
    id_table.append(spark.range(0, 1200, 1, 12))
    return id_table


@pytest.fixture
def decoded(spark, monkeypatch):
    """Return an accumulator that counts URLs decoded to file names while reading and rewriting a table."""
    decode_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda url: decode_count.add(1) or url)
    monkeypatch.setattr(
        updates,
        "name_within",
        lambda table, url: exchange.name_within(table, counting_udf(url)),
    )
    return decode_count


def delete_where(table, condition):
    updates.remove_rows(
        table, updates.with_source_file(table.read()).filter(condition), ["id"]
    )


def test_no_task_rewrites_more_than_one_file(table, monkeypatch):
    moved_paths = []
    original_move_to = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: moved_paths.append(source.path)
        or original_move_to(source, target),
    )
    delete_where(table, "id % 2 = 1 OR id < 100")
    task_ids = [
        path.rsplit("/part-")[-1][:5]
        for path in moved_paths
        if "/_rewritten/" in path and "/part-" in path
    ]
    assert len(set(task_ids)) == len(task_ids) == len(table.read().inputFiles()) == 11
    assert rows_of(table.read()) == list(zip(range(100, 1200, 2)))


def test_append_limits_rows_per_file(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 40, raising=False)
    table = warehouse.append_table("numbers", spark.range(0).schema)
    table.append(spark.range(0, 100, 1, 1))
    assert rows_of(
        table.read().groupBy("_metadata.file_name").count().select("count")
    ) == [(20,), (40,), (40,)]


def test_remove_rows_decodes_file_names_per_file_not_per_row(table, decoded):
    delete_where(table, "id % 2 = 1")
    assert rows_of(table.read()) == list(zip(range(0, 1200, 2)))
    assert 12 <= decoded.value < 100


def test_replace_files_rejects_rows_from_unlisted_files_without_modifying_table(table):
    df = updates.with_source_file(table.read())
    url, file_name = df.select(
        exchange.FILE_COLUMN,
        exchange.name_within(table.location, F.col(exchange.FILE_COLUMN)),
    ).first()
    with pytest.raises(Exception, match="none of the files to exchange"):
        exchange.replace_files(table.location, {url: file_name}, df, [])
    assert rows_of(table.read()) == list(zip(range(1200)))


def test_rewrite_preserves_columns_with_special_names(spark, warehouse):
    df = spark.range(0, 4, 1, 2).selectExpr(
        "id", "7 AS _task", "'x' AS _digest", "id AS `a.b`"
    )
    table = warehouse.append_table("numbers", df.schema)
    table.append(df)
    delete_where(table, "id % 2 = 1")
    assert sorted(map(tuple, table.read().collect())) == [
        (0, 7, "x", 0),
        (2, 7, "x", 2),
    ]


def test_compaction_does_not_decode_file_names_per_row(warehouse, table, decoded):
    warehouse.register("raw_posts", table)
    compact_tables(warehouse, names=["raw_posts"])
    assert (
        rows_of(table.read()) == list(zip(range(1200)))
        and len(table.read().inputFiles()) == 1
    )
    assert decoded.value < 100
