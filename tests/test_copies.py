"""Tests that jobs avoid storing or shuffling redundant copies of data.

The posts and prices are synthetic.
"""

import pyarrow.parquet as pq
import pytest

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS
from moodmarket.plans.corrections import corrected_prices, merge_corrections
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.tables import DatedTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import append_job
from tests.compare import rows_of
from tests.helpers import make_candle, make_input_table, post, stopped_after


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_record_stream_reads_source_files_in_place(spark, warehouse, tmp_path, layout):
    posts = make_input_table(
        spark,
        "posts",
        [post(1, "a", "rally", "06-02"), post(2, None, None, None, "eth")],
    )
    staging_dir = tmp_path / "written"
    posts.coalesce(1).write.parquet(
        str(staging_dir), partitionBy="keyword" if layout == "partitioned" else None
    )
    (next(staging_dir.glob("part-*")) if layout == "file" else staging_dir).rename(
        tmp_path / "posts.parquet"
    )
    job = append_job(
        warehouse, "streamed", Inputs(spark, tmp_path).record_stream(POSTS)
    )
    job.catch_up()
    job.catch_up()
    assert rows_of(job.table.read().select(posts.columns)) == rows_of(posts)


def test_upsert_of_new_dates_skips_staging_and_is_idempotent(spark, warehouse):
    updates = make_input_table(
        spark,
        "candles",
        [
            make_candle(1, "06-02", 1, 2),
            make_candle(2, "06-02", 1, 3),
            make_candle(3, "06-03", 3, 4),
        ],
    )
    table = corrected_prices(warehouse)
    with stopped_after(DatedTable, "replace"):
        merge_corrections(warehouse, updates)
    assert not table.location.matching("_revision/rows/part-*")
    merge_corrections(warehouse, updates)
    assert rows_of(table.read().select(ARRIVAL_ID_COLUMN, "close")) == [(2, 3), (3, 4)]


def test_streams_write_int64_timestamps_when_output_type_is_unset(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    warehouse = Warehouse.scratch(session)
    times = session.range(0, 3, 1, 1).selectExpr("timestamp_seconds(id) AS time")
    source = warehouse.append_table("source", times.schema)
    source.append(times)
    job = append_job(warehouse, "streamed", source.read_stream())
    job.catch_up()
    assert rows_of(job.table.read()) == rows_of(times)
    (file,) = job.table.read().inputFiles()
    assert pq.read_metadata(file).schema.column(0).physical_type == "INT64"
