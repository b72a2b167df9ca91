"""Test data quality rules and their drop, keep and fail actions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmarket.feeds import POSTS
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.quality import (
    Action,
    Rule,
    RuleViolation,
    audit_rules,
    enforce_rules,
    naming_broken_rule,
    require_valid,
    find_violations,
)
from moodmarket.operators.refine import project_posts, tag_source, to_quarantine, to_raw
from moodmarket.plans.gate import validate_and_append
from moodmarket.queries import equivalent_sql
from moodmarket.queries.quality import quality_gate
from moodmarket.streaming.checked import unchanged
from moodmarket.streaming.layers import silver_job
from tests.compare import connect_duckdb, rows_of
from tests.helpers import make_input_table, post

POSITIVE = Rule("positive", "n > 0", Action.DROP)
EVEN_RULE = Rule("even", "n % 2 = 0", Action.KEEP)
SMALL_RULE = Rule("small", "abs(n) < 10", Action.FAIL)


def numbers(spark, *values):
    return create_literal_df(spark, zip(values), "n bigint")


def test_each_rule_applies_its_action_and_dropped_rows_skip_fail_rules(spark):
    assert rows_of(
        enforce_rules(
            numbers(spark, 1, 2, -50, None), [SMALL_RULE, POSITIVE, EVEN_RULE]
        )
    ) == [(1,), (2,)]


def test_null_condition_is_a_violation_and_rules_are_audited_independently(spark):
    df = numbers(spark, 1, 2, -1, None)
    assert rows_of(find_violations(df, [POSITIVE, EVEN_RULE])) == [(-1,), (1,), (None,)]
    assert rows_of(audit_rules(df, [POSITIVE, EVEN_RULE])) == [
        ("even", "keep", 1, 3),
        ("positive", "drop", 2, 2),
    ]
    assert audit_rules(df, []).isEmpty()


def test_fail_rule_raises_even_if_its_column_is_unused(spark):
    with pytest.raises(RuleViolation, match="small"), naming_broken_rule():
        require_valid(spark.range(20).toDF("n"), [SMALL_RULE]).count()


def test_unknown_action_is_rejected():
    with pytest.raises(ValueError, match="drop, keep, fail"):
        Rule("positive", "n > 0", "warn")


def test_quarantines_null_empty_and_space_only_titles(spark):
    titles = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}", " a "]
    posts = make_input_table(
        spark, "posts", [post(i, "a", title, "06-02") for i, title in enumerate(titles)]
    )
    assert rows_of(to_quarantine(to_raw(posts, POSTS), POSTS).select("arrival_id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_load_commits_no_rows_even_if_some_tasks_succeed(spark, warehouse):
    table = warehouse.append_table("numbers", numbers(spark).schema)
    validate_and_append(table, numbers(spark, 2), [SMALL_RULE])
    with pytest.raises(RuleViolation) as exc_info:
        validate_and_append(
            table,
            spark.range(-9, 11, numPartitions=20).toDF("n"),
            [Rule("any", "true", Action.FAIL), SMALL_RULE],
        )
    assert exc_info.value.rule_name == "small"
    validate_and_append(table, numbers(spark, 4), [SMALL_RULE])
    assert rows_of(table.read()) == [(2,), (4,)]


def test_unrelated_error_is_not_reported_as_rule_violation(spark, warehouse):
    df = spark.range(3).select(
        F.col("id").alias("n"), F.raise_error("disk on fire").cast("int").alias("other")
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        validate_and_append(
            warehouse.append_table("numbers", df.schema), df, [SMALL_RULE]
        )


def test_null_timestamp_fails_silver_stream(spark, warehouse):
    landing_df = make_input_table(
        spark, "posts", [post(1, "a", "fine", "06-02"), post(2, "b", "timeless", None)]
    )
    bronze_df = project_posts(tag_source(landing_df, POSTS.source))
    bronze = warehouse.append_table("bronze_posts", bronze_df.schema)
    bronze.append(bronze_df)
    silver = silver_job(warehouse, POSTS, bronze, unchanged)
    with pytest.raises(RuleViolation, match="valid_created_ts"):
        silver.catch_up()
    assert silver.table.read().isEmpty()


def test_quality_gate_rejects_landing_data_and_commits_raw_data(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        [(post_count, candle_count)] = conn.sql(
            equivalent_sql("sound_record_counts")
        ).fetchall()
    report = rows_of(quality_gate(spark, awkward_dir))
    assert [row[:4] for row in report] == [
        ("posts", "landed", "failed", 0),
        ("posts", "raw", "committed", post_count),
        ("prices", "landed", "failed", 0),
        ("prices", "raw", "committed", candle_count),
    ]
    assert report[0][4] in ("non_null_post_id", "valid_created_ts")
    assert report[2][4] in ("non_null_symbol", "valid_timestamp")
    assert report[1][4] is report[3][4] is None
