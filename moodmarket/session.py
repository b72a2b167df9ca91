"""Spark session setup for running the jobs standalone. The library also works with any other session."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

STREAM_OPTIONS = {
    # State keys never expire, so keep state on disk rather than on the heap, and upload only changes on commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A run terminates before the background maintenance task can snapshot and unload its state.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Also commits by rename. The default manager spawns processes per rename without Hadoop's native library.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # This encoding is smaller than the legacy default and has statistics, so time filters skip whole row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by the launcher, such as `spark-submit`."""
    builder = SparkSession.builder.appName("moodmarket").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Each streaming run gets its own session. Share classes between them to avoid recompiling generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Capturing call sites costs several extra JVM calls per column expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **STREAM_OPTIONS,
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def stream_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if configured for streaming, else a copy with missing defaults set. Never modifies `spark`.

    Shuffle partitions default to the core count, since streams cannot coalesce small partitions as batch queries do.
    """
    defaults = STREAM_OPTIONS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if all(spark.conf.get(key, None) is not None for key in defaults):
        return spark
    new_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - new_session.conf.getAll.items():
        # Static configs cannot be set at runtime, but the new session already shares them.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
