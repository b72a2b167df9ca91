"""Test the predefined queries against reference SQL and human labels, and on an empty corpus."""

from pathlib import Path

import duckdb
import pytest

from moodmarket.llm import queries
from moodmarket.llm.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, rows_of

RESULT_SCHEMAS = {
    queries.quality_rules: "doc_id bigint, n_words bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.perplexity_filter: "doc_id bigint, perplexity double, kept boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.best_fit_packing: "doc_id bigint, n_tokens int, bin_id bigint, offset int",
    queries.suffix_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.balanced_shards: "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean, item_ids array<bigint>",
    queries.license_scan: "doc_id bigint, license string, dice double, licenses array<string>",
}


def run_reference_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        result = connection.sql(queries.read_equivalent_sql(query_name))
        return result.columns, result.fetchall()


def retention_rate_by_quality(spark, data_dir, evaluated_df):
    labeled_df = evaluated_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    return dict(labeled_df.groupBy("quality").avg("kept").collect())


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert result_df.collect() == []
    assert {" ".join(column) for column in result_df.dtypes} >= set(
        RESULT_SCHEMAS[query].split(", ")
    )


def test_quality_rules_match_reference_sql_and_labels(spark, sample_dir):
    evaluated_df, (columns, expected) = queries.quality_rules(
        spark, sample_dir
    ), run_reference_sql(sample_dir, "text_statistics")
    assert_same_rows(rows_of(evaluated_df.select(columns)), expected)
    retention_rates = retention_rate_by_quality(
        spark, sample_dir, evaluated_df.where("NOT base_failed")
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_perplexity_filter_agrees_with_labels(spark, sample_dir):
    retention_rates = retention_rate_by_quality(
        spark, sample_dir, queries.perplexity_filter(spark, sample_dir)
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.4


def test_suffix_dedup_matches_reference_sql(spark, sample_dir):
    small_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert_same_rows(
        rows_of(queries.suffix_dedup(spark, small_dir)),
        run_reference_sql(small_dir, "repeated_bytes")[1],
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.language_id(spark, sample_dir).where("held_out").join(docs_df, "doc_id")
    )
    n_held_out, n_correct = predictions_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert 150 < n_held_out < 250 and n_correct > 0.97 * n_held_out


def test_detects_all_quoted_benchmark_items(spark, sample_dir):
    detected = set(
        rows_of(
            queries.benchmark_contamination(spark, sample_dir).selectExpr(
                "doc_id", "explode(item_ids)"
            )
        )
    )
    quoted = set(run_reference_sql(sample_dir, "quoted_items")[1])
    assert quoted and quoted <= detected and len(detected) < 1.2 * len(quoted)


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.license_scan])
def test_native_query_plans_avoid_python_udfs_and_cross_joins(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.benchmark_contamination, queries.license_scan],
)
def test_scans_avoid_shuffles_and_prune_columns(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "struct<doc_id:bigint,text:string>" in plan
        and plan.count("EvalPython") <= 1
    )
