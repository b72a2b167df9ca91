"""Additive schema evolution for a landing area. Each schema version is persisted in its own file."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from moodmarket.operators.lines import (
    KINDS_SCHEMA,
    filter_lines_with_unknown_fields,
    infer_types_from_kinds,
    count_value_kinds,
)
from moodmarket.sources.location import Location, JsonStateLog
from moodmarket.sources.tables import AppendTable

log = logging.getLogger(__name__)

MAX_COLUMNS = 1000
MAX_LINE_FIELDS = 500

_RESERVED_NAMES = ("", "landed_at", "record_source")


class SchemaHistory:
    """Profiles lines over any number of batches, then infers the types of all new fields at once.

    Inferred types therefore never depend on how a backlog was batched. A field is skipped if its name is taken, the
    schema is full, or it occurs only in lines with more than `MAX_LINE_FIELDS` fields; `overflowing` finds such lines.
    """

    def __init__(
        self, folder: Location, declared: StructType, whole_number_type: str = "bigint"
    ) -> None:
        self.versions = JsonStateLog(folder)
        self.declared = declared
        self.whole_number_type = whole_number_type

    def current(self) -> StructType:
        """Return the latest schema merged with the declared fields. A declaration cannot change a stored type."""
        stored = StructType.fromJson(
            {"fields": self.versions.latest().get("fields", [])}
        )
        types = {field.name.lower(): field.dataType for field in stored}
        for field in self.declared:
            if (
                stored_type := types.get(field.name.lower(), field.dataType)
            ) != field.dataType:
                raise ValueError(
                    f"{field.name} is stored as {stored_type.simpleString()}, and stored types never change"
                )
        return StructType(
            [
                *stored,
                *(field for field in self.declared if field.name.lower() not in types),
            ]
        )

    def findings(self) -> AppendTable:
        """Return the table of unknown-field statistics collected since the last schema version was committed."""
        version = self.versions.latest().get("settled", 0)
        return AppendTable(
            self.versions.folder / f"findings-{version:09d}", KINDS_SCHEMA
        )

    def inspect(self, lines: DataFrame, batch_id: int) -> None:
        """Record the counts of each value kind for the unknown fields in a batch of lines."""
        drifted_lines = filter_lines_with_unknown_fields(lines, self.current().names)
        # Replace lines that have too many fields with a placeholder whose only field has a reserved name.
        capped_lines = drifted_lines.select(
            F.when(_is_too_wide(), '{"": null}').otherwise(F.col("line")).alias("line")
        )
        self.findings().append_batch(
            count_value_kinds(capped_lines, self.current().names), batch_id
        )

    def settle(self) -> StructType:
        """Commit and return a schema with the new fields, prioritized by frequency. Existing types are unchanged."""
        current_schema = self.current()
        state = self.versions.latest()
        inferred_types = infer_types_from_kinds(
            self.findings().read(), self.whole_number_type
        )
        added = {}
        used_names = {
            name.lower() for name in (*current_schema.names, *_RESERVED_NAMES)
        }
        skipped = []
        for field in inferred_types.orderBy(F.desc("uses"), "column_name").take(
            MAX_COLUMNS + 1
        ):
            if (
                field.column_name.lower() in used_names
                or len(current_schema) + len(added) >= MAX_COLUMNS
            ):
                skipped.append(field.column_name)
            else:
                added[field.column_name] = DataType.fromDDL(field.data_type)
                used_names.add(field.column_name.lower())
        if skipped:
            log.warning(
                "some fields get no column, among them %r; their lines are set aside",
                skipped[:10],
            )
        evolved_schema = StructType(
            [
                *current_schema,
                *(StructField(name, added[name]) for name in sorted(added)),
            ]
        )
        progress = {
            "settled": state.get("settled", 0) + 1,
            "overflowed": bool(skipped) or self.has_overflowed(),
        }
        self.versions.add(evolved_schema.jsonValue() | progress)
        return evolved_schema

    def evolve(self, lines: DataFrame) -> StructType:
        """Profile the lines as a single batch, then commit and return the evolved schema."""
        self.inspect(lines, len(self.findings().location.children()))
        return self.settle()

    def has_overflowed(self) -> bool:
        """Return whether schema evolution has ever skipped a field."""
        return self.versions.latest().get("overflowed", False)

    def overflowing(self, lines: DataFrame) -> DataFrame:
        """Return the lines that contain a field missing from the schema, with a `reason` column."""
        reason = F.when(_is_too_wide(), "too_many_fields").otherwise("no_free_column")
        return filter_lines_with_unknown_fields(lines, self.current().names).withColumn(
            "reason", reason
        )


def _is_too_wide() -> Column:
    # No field is shorter than `"":0,`, so the length check avoids parsing most lines.
    return (F.octet_length("line") > 5 * MAX_LINE_FIELDS) & (
        F.size(F.json_object_keys("line")) > MAX_LINE_FIELDS
    )
