"""Exact streaming deduplication with deterministic tie-breaking.

`dropDuplicates` keeps whichever duplicate in a batch a task sees first, and shuffles all rows of a key to one task.
Here the state is just a count per key, which Spark partially aggregates before the shuffle. Each micro-batch contains
its input rows plus the updated counts of their keys. A key is new if and only if its row count in the batch equals
its running count.

There is no watermark, since a duplicate may arrive at any time and late records with new keys must still be accepted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN
from moodmarket.operators.dedup import ascending_nulls_last
from moodmarket.operators.quality import Rule
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import (
    ValidatedTable,
    Transform,
    counting_input,
    unchanged,
)
from moodmarket.streaming.job import StreamJob, foreach_batch_job


def dedup_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (ARRIVAL_ID_COLUMN,),
    shape: Transform = unchanged,
    rules: Sequence[Rule] = (),
) -> StreamJob:
    """Build a job that appends one row per key: the first by `order_by` (nulls last) in the key's earliest batch.

    The `shape` transform and `rules` run after deduplication to avoid expensive work on duplicates.
    """
    columns = stream.columns
    payload = F.struct(*[column for column in columns if column not in key_cols])
    counts = stream.groupBy(*key_cols).agg(F.count("*").alias("copies_so_far"))
    is_record = F.isnull("copies_so_far")
    first_record = F.min_by(payload, F.when(is_record, ascending_nulls_last(order_by)))
    is_new = F.count_if(is_record) == F.max("copies_so_far")
    target = ValidatedTable(warehouse, name, shape(stream).schema, rules)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with counting_input(
            warehouse, name, batch_df, batch_id, "copies_so_far IS NULL"
        ) as input_df:
            deduped = input_df.groupBy(*key_cols).agg(
                first_record.alias("winner"), is_new.alias("is_new")
            )
            target.append(
                shape(
                    deduped.filter("is_new")
                    .select(*key_cols, "winner.*")
                    .select(*columns)
                ),
                batch_id,
            )

    return foreach_batch_job(
        warehouse,
        name,
        stream.unionByName(counts, allowMissingColumns=True),
        write_batch,
        target.table,
    )
