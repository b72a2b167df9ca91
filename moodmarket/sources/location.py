"""Path utilities for any file system that Spark supports, and shared scratch storage."""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_scratch_folders: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A file or folder on a local disk, HDFS or an object store. No method deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> "Location":
        """Return the fully qualified location, including the file system scheme."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """List the names in this folder in sorted order, excluding those that Spark treats as hidden."""
        file_system, path = self._resolve()
        names = (
            [status.getPath().getName() for status in file_system.listStatus(path)]
            if self.exists()
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list["Location"]:
        """Return the locations under this folder that match a glob pattern such as 'batch-*/part-*'."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        file_system, path = (Location(self.spark, escaped_path) / pattern)._resolve()
        return [
            Location(self.spark, status.getPath().toString())
            for status in file_system.globStatus(path) or []
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically write a small file to this folder, unless the file already exists."""
        if (self / name).exists():
            return
        temp_file = self / f".{uuid.uuid4().hex}"
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class JsonStateLog:
    """An append-only log of small, sequentially numbered JSON files. The latest entry is the current state."""

    folder: Location

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        count = self._count()
        return (
            json.loads((self.folder / f"{count - 1:09d}.json").read_text())
            if count
            else {}
        )

    def add(self, entry: dict) -> None:
        """Append an entry to the log."""
        self.folder.add_file(f"{self._count():09d}.json", json.dumps(entry))

    def _count(self) -> int:
        """Count entries by binary search, since a long-running stream writes too many to list on every call."""

        def is_unused(index: int) -> bool:
            return not (self.folder / f"{index:09d}.json").exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )


def create_scratch_folder(spark: SparkSession) -> Location:
    """Allocate a unique scratch location for one job, under the checkpoint folder shared by all executors."""
    name = f"job-{uuid.uuid4().hex}"
    _scratch_folders.add(name)
    return Location(spark, _checkpoint_folder(spark)) / name


def remove_if_scratch(location: Location) -> bool:
    """Delete a folder only if it is at or under a scratch folder created by this process. Return True if deleted."""
    if _scratch_folders.isdisjoint(location.absolute().path.split("/")):
        return False
    file_system, path = location._resolve()
    return file_system.delete(path, True)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like `cut_lineage`, but for large DataFrames: Parquet is more compact and supports column pruning."""
    path = create_scratch_folder(rows.sparkSession).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may do without the setting."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="moodmarket-")
        )
    return configured_dir or context.getCheckpointDir()
