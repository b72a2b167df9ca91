"""Warehouse storage layout for tables and stream checkpoints, and table registration in the Spark catalog."""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmarket.catalog import TABLE_DESCRIPTIONS
from moodmarket.functions.literals import sql_name, sql_text
from moodmarket.sources.exchange import finish_exchange
from moodmarket.sources.location import Location, JsonStateLog, create_scratch_folder
from moodmarket.sources.tables import AppendTable, DatedTable


class Warehouse:
    """Tables stored under `root`. A table called `name` here is `<namespace>.<prefix><name>` in SQL.

    Catalog entries are also persisted under `root`, so later sessions can find the tables without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "default",
        prefix: str = "",
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its own folder.
        self.root = Location(spark, root).absolute()
        self.namespace = namespace
        self.prefix = prefix
        self._entered: dict[str, dict] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with a unique namespace in the cluster's shared scratch storage."""
        return cls(
            spark, create_scratch_folder(spark).path, f"moodmarket_{uuid.uuid4().hex}"
        )

    def folder(self, category: str, name: str) -> Location:
        """Return a table's folder for a category such as 'tables', 'checkpoints', 'schemas' or 'metrics'."""
        return self.root / category / f"{self.prefix}{name}"

    def qualified(self, name: str) -> str:
        """Return a table's fully qualified catalog name."""
        return f"{self._namespace_sql()}.{sql_name(self.prefix + name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table published or registered by this or an earlier session."""
        if name not in self._entered and (
            entry := JsonStateLog(self.folder("catalog", name)).latest()
        ):
            self._enter(name, entry)
        return self.spark.table(self.qualified(name))

    def descriptions(self) -> dict[str, str]:
        """Register all stored tables in the catalog, and return their catalog descriptions by name."""
        table_names = [
            name
            for name in (self.root / "catalog").children()
            if name.startswith(self.prefix)
        ]
        for name in table_names:
            self.table(name.removeprefix(self.prefix))
        tables = (
            self.spark.catalog.listTables(self._namespace_sql(), "|".join(table_names))
            if table_names
            else []
        )
        return {table.name[len(self.prefix) :]: table.description for table in tables}

    def publish(
        self, name: str, df: DataFrame, description: str | None = None
    ) -> DataFrame:
        """Create or replace a table with its description, and return the stored rows.

        Rows are written to a new version folder, and the catalog points to it only once the write completes. A failed
        refresh therefore leaves the previous version readable, and in-flight reads of older versions can finish.
        """
        if self.folder("checkpoints", name).exists():
            raise ValueError(
                f"{name} is maintained by a stream, which would not restore the rows that this replaces"
            )
        version_folder = self.folder("tables", name) / f"version-{uuid.uuid4().hex}"
        df.write.parquet(version_folder.path)
        self.register(name, AppendTable(version_folder, df.schema), description)
        return self.table(name)

    def register(
        self, name: str, table: AppendTable | DatedTable, description: str | None = None
    ) -> None:
        """Register a stored table in the catalog, or sync its existing entry with the current files and schema."""
        entry = {
            "folder": table.location.path.removeprefix(f"{self.root.path}/"),
            "columns": table.schema.toNullable().jsonValue(),
            "description": description or TABLE_DESCRIPTIONS[name],
        }
        if self._entered.get(name) == entry and self.spark.catalog.tableExists(
            self.qualified(name)
        ):
            self.spark.catalog.refreshTable(self.qualified(name))
            return
        table.location.make_folder()
        self._enter(name, entry)
        if (
            catalog_log := JsonStateLog(self.folder("catalog", name))
        ).latest() != entry:
            catalog_log.add(entry)

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Return a handle to the named append-only table."""
        return AppendTable(self.folder("tables", name), schema)

    def stored_table(self, name: str) -> AppendTable:
        """Open a registered append-only table for its single writer, completing any interrupted file replacement."""
        finish_exchange(self.folder("tables", name))
        return self.append_table(name, self.table(name).schema)

    def dated_table(
        self, name: str, schema: StructType, partition_expr: Column
    ) -> DatedTable:
        """Return a handle to the named date-partitioned table."""
        return DatedTable(self.folder("tables", name), schema, partition_expr)

    def _namespace_sql(self) -> str:
        return ".".join(map(sql_name, self.namespace.split(".")))

    def _enter(self, name: str, entry: dict) -> None:
        """Sync the catalog with `entry` without modifying files. Fail if an unrelated table has the same name."""
        spark, table = self.spark, self.qualified(name)
        path = (self.root / entry["folder"]).path
        schema = StructType.fromJson(entry["columns"])
        if not (
            spark.catalog.tableExists(table)
            and self._alter(name, path, schema, entry["description"])
        ):
            namespace_location = sql_text((self.root / "tables").path)
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._namespace_sql()} LOCATION {namespace_location}"
            )
            spark.catalog.createTable(
                table,
                path,
                "parquet",
                schema,
                entry["description"],
                recursiveFileLookup="true",
            )
        self._entered[name] = entry

    def _alter(
        self, name: str, path: str, schema: StructType, description: str
    ) -> bool:
        """Update a catalog entry in place. If the schema change is not additive, drop the entry and return False."""
        spark, table = self.spark, self.qualified(name)
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
        )
        location = (
            Location(spark, metadata["location"]).absolute().path
            if metadata.get("type") == "EXTERNAL"
            else ""
        )
        if not f"{location}/".startswith(f"{self.folder('tables', name).path}/"):
            raise ValueError(
                f"{table} exists outside this warehouse; choose another namespace or prefix"
            )
        fields = spark.table(table).schema.fields
        if schema.fields[: len(fields)] != fields:
            spark.sql(f"DROP TABLE {table}")
            return False
        if new_fields := schema.fields[len(fields) :]:
            spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        if location != path:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_text(path)}")
        if metadata.get("comment") != description:
            spark.sql(f"COMMENT ON TABLE {table} IS {sql_text(description)}")
        spark.catalog.refreshTable(table)
        return True
