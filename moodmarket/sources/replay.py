"""Backfill the streaming jobs from archived tables.

An archive is staged once, split into parts. Each part is then moved into the streams' input folder, so they
process history in chronological order, and in batches small enough for their state to handle.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN
from moodmarket.sources.landing import RUN_COLUMN, format_run_name
from moodmarket.sources.location import create_scratch_folder
from moodmarket.sources.tables import read_file_stream


def bucket_number(column: str, splits: Sequence) -> Column:
    """Bucket a column by ascending `splits`: 1 for values below the first, 2 for those below the second, and so on."""
    return sum(
        ((F.col(column) >= F.lit(split)).cast("int") for split in splits), F.lit(1)
    )


class RecordReplay:
    """Replays archived records through `stream` in parts, bucketed by the ascending `splits` of a column."""

    def __init__(self, records: DataFrame, column: str, splits: Sequence) -> None:
        folder = create_scratch_folder(records.sparkSession)
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        self._parts = len(splits) + 1
        records.withColumn("part", bucket_number(column, splits)).write.parquet(
            self._waiting.path, partitionBy="part"
        )
        self._inbox.make_folder()
        self.stream = read_file_stream(self._inbox, "parquet", records.schema)

    @classmethod
    def in_arrival_order(cls, records: DataFrame, num_parts: int = 3) -> "RecordReplay":
        """Create a replay with roughly equal parts, range-partitioned by arrival id."""
        fractions = [part / num_parts for part in range(1, num_parts)]
        splits = (
            records.agg(
                F.percentile_approx(ARRIVAL_ID_COLUMN, fractions, 100 * num_parts)
            ).first()[0]
            if fractions
            else None
        )
        return cls(records, ARRIVAL_ID_COLUMN, splits or [])

    def deliveries(self) -> Iterator[int]:
        """Move one part into the stream's input folder per iteration, and yield its number. A part may be empty."""
        for part in range(1, self._parts + 1):
            if (self._waiting / f"part={part}").exists():
                (self._waiting / f"part={part}").move_to(self._inbox / f"part-{part}")
            yield part


class LandingReplay:
    """Restores a landing area at `root`, run by run, from the archived `line` and `landed_at` columns."""

    def __init__(self, lines: DataFrame) -> None:
        folder = create_scratch_folder(lines.sparkSession)
        self._waiting = folder / "waiting"
        self._landing = folder / "landing"
        by_run = lines.select(
            "line", format_run_name("landed_at").alias(RUN_COLUMN)
        ).hint("rebalance", RUN_COLUMN)
        by_run.write.partitionBy(RUN_COLUMN).text(self._waiting.path)
        self._landing.make_folder()
        self.root = self._landing.path

    def restore(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> str:
        """Move the runs in the UTC range [`since`, `before`) into the landing area, and return its root."""
        start, end = (
            bound and f"{RUN_COLUMN}={bound:%Y%m%d_%H%M%S}" for bound in (since, before)
        )
        for run in self._waiting.children():
            if (start is None or run >= start) and (end is None or run < end):
                (self._waiting / run).move_to(self._landing / run)
        return self.root
