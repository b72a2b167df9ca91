"""Append batches with data quality validation, and record pass/fail metrics for each rule."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.feeds import FEEDS
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.quality import Rule, enforce_rules, rule_count_aggregates
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, foreach_batch_job

Transform = Callable[[DataFrame], DataFrame]

_METRIC_TYPES = {
    "table_name": "string",
    "rule_name": "string",
    "action": "string",
    "passed": "long",
    "failed": "long",
}
_METRICS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
)


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (the identity `Transform`)."""
    return rows


class ValidatedTable:
    """An append-only table that enforces quality rules on every batch and collects their metrics during the write."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, rules: Sequence[Rule]
    ) -> None:
        self.name = name
        self.rules = rules
        self.table = warehouse.append_table(name, schema)
        self._metrics = warehouse.folder("metrics", "rules")

    def append(
        self, rows: DataFrame, batch_id: int, held_as: Column | str | None = None
    ) -> None:
        """Idempotently write a batch and its rule metrics. Nothing is committed if a critical rule fails."""
        if not self.rules:
            self.table.append_batch(rows, batch_id, held_as)
            return
        observation = Observation()
        observed_df = rows.observe(observation, *rule_count_aggregates(self.rules))
        self.table.append_batch(
            enforce_rules(observed_df, self.rules), batch_id, held_as
        )
        counts = observation.get
        metrics = [
            (self.name, rule.name, rule.action, passed, counts["checked"] - passed)
            for rule, passed in zip(self.rules, counts["passed"], strict=True)
        ]
        lines = [
            json.dumps(dict(zip(_METRIC_TYPES, row, strict=True))) for row in metrics
        ]
        self._metrics.add_file(f"{self.name}-{batch_id:09d}.json", "\n".join(lines))


@contextmanager
def counting_input(
    warehouse: Warehouse,
    name: str,
    batch: DataFrame,
    batch_id: int,
    is_row: str = "true",
) -> Iterator[DataFrame]:
    """Record a batch's input row count for a table. Rows are counted while the `with` block writes the batch."""
    observation = Observation()
    yield batch.observe(observation, F.expr(f"count_if({is_row}) AS rows_read"))
    metrics_json = json.dumps({"table_name": name, **observation.get})
    warehouse.folder("metrics", "input").add_file(
        f"{name}-{batch_id:09d}.json", metrics_json
    )


def input_totals(warehouse: Warehouse) -> DataFrame:
    """Return the total `rows_read` for each layer's stream (`table_name`) across all batches."""
    folder = warehouse.folder("metrics", "input")
    folder.make_folder()
    metrics_df = warehouse.spark.read.json(
        folder.path, "table_name string, rows_read bigint"
    )
    return metrics_df.groupBy("table_name").agg(F.sum("rows_read").alias("rows_read"))


def validated_append_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    rules: Sequence[Rule],
    sort_by: Sequence[str] = (),
) -> StreamJob:
    """Append a stream to a `ValidatedTable`. Sorting by `sort_by` enables data skipping on those columns."""
    target = ValidatedTable(warehouse, name, stream.schema, rules)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with counting_input(warehouse, name, batch, batch_id) as rows:
            target.append(
                rows.sortWithinPartitions(*sort_by) if sort_by else rows, batch_id
            )

    return foreach_batch_job(warehouse, name, stream, write_batch, target.table)


def rule_totals(warehouse: Warehouse) -> DataFrame:
    """Return pass/fail counts per table and rule across all batches. Feed rules with no metrics yet report zero."""
    spark = warehouse.spark
    folder = warehouse.folder("metrics", "rules")
    rules_by_table = {
        name: rules for feed in FEEDS for name, rules in feed.rules_by_table().items()
    }
    zero_counts = [
        (name, rule.name, rule.action, 0, 0)
        for name, rules in rules_by_table.items()
        for rule in rules
    ]
    metrics_df = create_literal_df(spark, zero_counts, _METRICS_SCHEMA)
    if folder.exists():
        metrics_df = metrics_df.union(spark.read.json(folder.path, _METRICS_SCHEMA))
    return metrics_df.groupBy("table_name", "rule_name", "action").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )
