"""Data quality rules: named conditions whose violations drop the row, are only counted, or fail the job."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.literals import string_array_literal

_VIOLATION_MESSAGE = "a row breaks the critical rule <{}>"
_VIOLATION_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION] " + _VIOLATION_MESSAGE.format("(.+?)")
)


class Action(StrEnum):
    """The action to take when a row violates a rule."""

    DROP = "drop"
    KEEP = "keep"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: Action = Action.KEEP

    def __post_init__(self) -> None:
        if self.action not in list(Action):
            raise ValueError(
                f"the action of rule {self.name} must be one of {', '.join(Action)}"
            )


class RuleViolation(Exception):
    """Raised when a job fails because a row violates the critical rule `rule_name`."""

    def __init__(self, rule_name: str) -> None:
        super().__init__(_VIOLATION_MESSAGE.format(rule_name))
        self.rule_name = rule_name


def passes_rules(*rules: Rule) -> Column:
    """Return a non-null boolean column that is true if the row passes all rules."""
    return F.expr(
        " AND ".join(f"coalesce(({rule.condition}), false)" for rule in rules) or "true"
    )


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that pass every rule. Conditions are not wrapped in `coalesce`, to allow predicate pushdown."""
    return df.filter(" AND ".join(f"({rule.condition})" for rule in rules) or "true")


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate at least one rule. Each row appears once."""
    return df.filter(~passes_rules(*rules))


def require_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add assertions that fail at execution time on the first row that violates a rule.

    The check is a filter because the optimizer would prune an unused column.
    """
    for rule in rules:
        df = df.filter(
            F.assert_true(
                passes_rules(rule), _VIOLATION_MESSAGE.format(rule.name)
            ).isNull()
        )
    return df


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each rule's action. Dropped rows cannot fail the job."""
    valid_df = drop_invalid(df, [rule for rule in rules if rule.action == Action.DROP])
    return require_valid(
        valid_df, [rule for rule in rules if rule.action == Action.FAIL]
    )


@contextmanager
def naming_broken_rule() -> Iterator[None]:
    """Re-raise Spark errors from `require_valid` as `RuleViolation`. Other errors propagate unchanged."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _VIOLATION_PATTERN.search(str(error)):
            raise RuleViolation(match[1]) from error
        raise


def rule_count_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates for `checked` (the row count) and `passed` (an array of pass counts, one per rule)."""
    pass_counts = F.array(*[F.count_if(passes_rules(rule)) for rule in rules]).cast(
        "array<bigint>"
    )
    return [F.count("*").alias("checked"), pass_counts.alias("passed")]


def audit_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passes and failures per rule and `by` group in a single scan of a batch or streaming DataFrame."""
    counts = df.groupBy(*by).agg(*rule_count_aggregates(rules))
    return counts.select(
        *by, "checked", F.posexplode("passed").alias("place", "passed")
    ).select(
        *by,
        F.get(string_array_literal(rule.name for rule in rules), "place").alias(
            "rule_name"
        ),
        F.get(string_array_literal(rule.action for rule in rules), "place").alias(
            "action"
        ),
        "passed",
        (F.col("checked") - F.col("passed")).alias("failed"),
    )


def violation_bitmask(rules: Sequence[Rule]) -> Column:
    """Return a bitmask with bit i set if the row violates rule i. Supports up to 63 rules."""
    bits = (f"if({rule.condition}, 0L, {1 << i}L)" for i, rule in enumerate(rules))
    return F.expr(" | ".join(bits) or "0L")
