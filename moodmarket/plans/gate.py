"""Atomic batch loads with data quality validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodmarket.operators.quality import Rule, enforce_rules, naming_broken_rule
from moodmarket.sources.tables import AppendTable


def validate_and_append(
    table: AppendTable, df: DataFrame, rules: Sequence[Rule]
) -> None:
    """Validate and append `df`. If any row violates a critical rule, raise `RuleViolation` and commit nothing.

    Rules are checked in the write tasks, so a valid batch is read only once and an invalid one fails fast.
    """
    with naming_broken_rule():
        table.append(enforce_rules(df, rules))
