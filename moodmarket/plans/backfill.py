"""Backfill a streaming table by replaying archived records through streaming deduplication, one batch at a time."""

from itertools import zip_longest

from pyspark.sql import DataFrame

from moodmarket.feeds import Feed
from moodmarket.operators.refine import to_raw
from moodmarket.parallel import run_in_parallel
from moodmarket.sources.replay import RecordReplay
from moodmarket.sources.tables import AppendTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import Transform
from moodmarket.streaming.dedup import dedup_job
from moodmarket.streaming.job import StreamJob


class Backfill:
    """Replays feeds into deduplicated tables while running their downstream streaming jobs."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._replays: list[RecordReplay] = []
        self._jobs: list[StreamJob] = []

    def add(
        self,
        feed: Feed,
        replay: RecordReplay,
        transform: Transform,
        layer: str = "silver",
    ) -> AppendTable:
        """Register a feed and return its output table: the first arrival per key, with `transform` applied."""
        job = dedup_job(
            self.warehouse,
            f"{layer}_{feed.name}",
            to_raw(replay.stream, feed),
            feed.key,
            shape=transform,
        )
        self._replays.append(replay)
        self._jobs.append(job)
        return job.table

    def run(self, *downstream_jobs: StreamJob) -> None:
        """Replay all batches. While one batch is deduplicated, the downstream jobs process the previous one."""
        active_jobs = self._jobs
        for _ in zip_longest(*[replay.deliveries() for replay in self._replays]):
            run_in_parallel(
                self.warehouse.spark, *[job.catch_up for job in active_jobs]
            )
            active_jobs = [*self._jobs, *downstream_jobs]
        run_in_parallel(
            self.warehouse.spark, *[job.catch_up for job in downstream_jobs]
        )

    def fill(self, downstream_job: StreamJob) -> DataFrame:
        """Run the backfill with one downstream job and return that job's output table."""
        self.run(downstream_job)
        return downstream_job.table.read()
