"""Schemas, keys and data quality rules for the posts and prices feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodmarket.operators.quality import Action, Rule

ARRIVAL_ID_COLUMN = "arrival_id"
"""Sequence column that records the arrival order of a stored feed's rows. It is unique and never null."""

LAYERS = ("raw", "bronze", "quarantine", "silver")


@dataclass(frozen=True)
class Feed:
    """Configuration for processing one record type through the warehouse layers.

    Attributes:
        name: the suffix of the feed's tables, as in `raw_posts`.
        source: the value of `record_source`.
        record: the schema of a landed record.
        id_field: the entity identifier field.
        time_field: the event time field.
        key: the deduplication key.
        tie_break: the fields that break ties between duplicates that landed together; the smallest is kept.
        whole_number_type: the type inferred for a new field that has only contained integers so far.
        raw_rules, bronze_rules, silver_rules: each layer's rules. Rows that fail a bronze rule are also quarantined.
        hinted: extra raw table fields from schema hints, included even if absent from the landing files.
    """

    name: str
    source: str
    record: StructType
    id_field: str
    time_field: str
    key: tuple[str, ...]
    tie_break: tuple[str, ...]
    whole_number_type: str
    raw_rules: tuple[Rule, ...]
    bronze_rules: tuple[Rule, ...]
    silver_rules: tuple[Rule, ...]
    hinted: tuple[StructField, ...] = ()

    def extended(
        self, rules: Mapping[str, Sequence[Rule]], hints: Mapping[str, str]
    ) -> "Feed":
        """Return a copy with extra `rules` (keyed by table, e.g. 'raw_posts') and schema `hints` (field to SQL type)."""
        hint_types = {
            name: DataType.fromDDL(data_type) for name, data_type in hints.items()
        }
        schema = StructType(
            [
                StructField(field.name, hint_types.pop(field.name, field.dataType))
                for field in self.record
            ]
        )
        raw, bronze, silver = (
            (*base_rules, *rules.get(table, ()))
            for table, base_rules in self.rules_by_table().items()
        )
        extra_fields = tuple(StructField(*hint) for hint in hint_types.items())
        return replace(
            self,
            record=schema,
            raw_rules=raw,
            bronze_rules=bronze,
            silver_rules=silver,
            hinted=extra_fields,
        )

    def rules_by_table(self, *layers: str) -> dict[str, tuple[Rule, ...]]:
        """Return the rules for the given layers (default: raw, bronze and silver), keyed by table name."""
        rules = {
            "raw": self.raw_rules,
            "bronze": self.bronze_rules,
            "silver": self.silver_rules,
        }
        return {f"{layer}_{self.name}": rules[layer] for layer in layers or rules}


def _not_null_rule(column: str, action: Action, prefix: str = "non_null") -> Rule:
    return Rule(f"{prefix}_{column}", f"`{column}` IS NOT NULL", action)


POSTS = Feed(
    name="posts",
    source="reddit",
    record=StructType(
        [
            StructField(
                name, TimestampType() if name == "created_utc" else StringType()
            )
            for name in ("post_id", "text", "created_utc", "subreddit", "keyword")
        ]
    ),
    id_field="post_id",
    time_field="created_utc",
    key=("post_id",),
    tie_break=("created_utc", "text", "keyword", "subreddit"),
    whole_number_type="bigint",
    raw_rules=(
        _not_null_rule("post_id", Action.DROP),
        _not_null_rule("created_utc", Action.DROP, "valid"),
    ),
    bronze_rules=(
        _not_null_rule("text", Action.KEEP),
        Rule("non_empty_text", "trim(text) != ''", Action.KEEP),
        _not_null_rule("subreddit", Action.KEEP),
        _not_null_rule("keyword", Action.KEEP),
    ),
    silver_rules=(
        _not_null_rule("post_id", Action.FAIL),
        _not_null_rule("created_ts", Action.FAIL, "valid"),
    ),
)

PRICES = Feed(
    name="prices",
    source="CoinGecko",
    record=StructType(
        [
            StructField("symbol", StringType()),
            StructField("timestamp", TimestampType()),
            *[
                StructField(price, DoubleType())
                for price in ("open", "high", "low", "close")
            ],
        ]
    ),
    id_field="symbol",
    time_field="timestamp",
    key=("symbol", "timestamp"),
    tie_break=("open", "close", "high", "low"),
    # Market data is continuous: a field such as volume may be an integer in one load and fractional in the next.
    whole_number_type="double",
    raw_rules=(
        _not_null_rule("symbol", Action.DROP),
        _not_null_rule("timestamp", Action.DROP, "valid"),
    ),
    bronze_rules=tuple(
        _not_null_rule(column, Action.KEEP)
        for column in ("symbol", "timestamp", "open", "high", "low", "close")
    ),
    silver_rules=(
        _not_null_rule("symbol", Action.FAIL),
        _not_null_rule("timestamp", Action.FAIL, "valid"),
    ),
)

FEEDS = (POSTS, PRICES)
