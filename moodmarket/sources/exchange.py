"""Replace selected files of a Parquet table with rewritten versions, preserving their file names.

Streams track files by name, so a stream that has read the old file skips the new one, and any other reads it once.
All new files are staged before the first is swapped in, and the next writer completes an interrupted exchange.
"""

import hashlib
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.sources.location import Location, JsonStateLog, remove_if_scratch

log = logging.getLogger(__name__)

FILE_COLUMN = "stored_in"
MAX_FILES = 1_000_000


def name_within(table: Location, url: Column) -> Column:
    """Convert a file URL to a path relative to the table directory, or null if the file is outside it.

    This costs more than reading and writing a row, so apply it to file listings rather than to data rows.
    """

    def normalize_slashes(path: Column) -> Column:
        return F.regexp_replace(path, "/+", "/")

    root = normalize_slashes(F.lit(f"{table.absolute().path}/"))
    path = normalize_slashes(F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B"))))
    return F.when(path.startswith(root), F.substr(path, F.length(root) + 1))


def replace_files(
    table: Location,
    files: Mapping[str, str],
    df: DataFrame,
    sort_by: Sequence[str],
    merge_targets: Mapping[str, str] | None = None,
) -> None:
    """Replace `files` (URL to name), writing each row of `df` under the name of its source file in `FILE_COLUMN`.

    Rows from a file name in `merge_targets` are written under the mapped name instead.

    Each new file is written by its own task, so task size does not grow with the table. The old files move to
    `_replaced` in the table directory, which readers ignore.
    """
    exchange_id = uuid.uuid4().hex
    targets = {
        url: (merge_targets or {}).get(name, name) for url, name in files.items()
    }
    partitioned_df = _repartition_by_target(df, targets).sortWithinPartitions(
        FILE_COLUMN, *sort_by
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        (table / "_rewritten" / exchange_id).path, partitionBy=FILE_COLUMN
    )
    _marks(table).add({"exchange": exchange_id, "files": sorted(files.values())})
    finish_exchange(table)


def finish_exchange(table: Location) -> None:
    """Complete any pending or interrupted file exchange. Writers call this before reading the table."""
    if not (manifest := _marks(table).latest()):
        return
    staging_dir, replaced_dir = (
        table / folder / manifest["exchange"] for folder in ("_rewritten", "_replaced")
    )
    replaced_dir.make_folder()
    moved_digests = set(replaced_dir.children())
    for file in manifest["files"]:
        digest = _digest(file)
        if digest not in moved_digests:
            (table / file).move_to(replaced_dir / digest)
        for new_file in staging_dir.matching(f"{FILE_COLUMN}={digest}/part-*"):
            new_file.move_to(table / file)
    _marks(table).add({})
    if not remove_if_scratch(replaced_dir):
        log.info(
            "no reader needs the files in %s any more; remove them to free their space",
            replaced_dir.path,
        )


def _repartition_by_target(df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Repartition to one partition per target file, replacing the URL in `FILE_COLUMN` with the target's digest."""
    partition_ids = {
        target: index for index, target in enumerate(sorted(set(targets.values())))
    }
    lookup_rows = [
        (url, partition_ids[target], _digest(target)) for url, target in targets.items()
    ]
    lookup_df = create_literal_df(
        df.sparkSession, lookup_rows, f"{FILE_COLUMN} string, _task int, _digest string"
    )
    unmatched_error = F.raise_error(
        F.concat(
            F.lit("a row is in none of the files to exchange, but in "), FILE_COLUMN
        )
    )
    joined_df = df.join(lookup_df, FILE_COLUMN, "left").withColumn(
        FILE_COLUMN, F.coalesce(lookup_df["_digest"], unmatched_error)
    )
    return (
        joined_df.drop(lookup_df["_digest"])
        .repartitionById(len(partition_ids), lookup_df["_task"])
        .drop(lookup_df["_task"])
    )


def _digest(name: str) -> str:
    return hashlib.md5(name.encode()).hexdigest()


def _marks(table: Location) -> JsonStateLog:
    return JsonStateLog(table / "_rewritten" / "marks")
