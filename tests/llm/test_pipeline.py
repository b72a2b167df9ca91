"""Test the corpus pipeline stages individually and end to end."""

import pytest

import corpus_pipeline
from tests.compare import rows_of
from tests.llm.corpus import (
    COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
# Synthetic test data: a benchmark item and a passage duplicated across documents.
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    injected_rows = [
        (100, generate_text(100, 100).replace(" ", "$$$ ")),
        (101, "too short"),
        (102, generate_text(0, 150)),
        (103, generate_text(1, 150).replace(" ", "  ")),
        (104, f"{generate_text(104, 100)}\n{PASSAGE}"),
        (105, f"{PASSAGE} {generate_text(105, 100)}"),
        (106, f"{generate_text(106, 100)} {ITEM}"),
    ]
    documents(
        spark, [*((n, generate_text(n, 150)) for n in range(40)), *injected_rows]
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    original_materialize = corpus_pipeline.materialize
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(original_materialize(df)) or stage_outputs[-1],
    )
    assert corpus_pipeline.run(spark, corpus_dir) is stage_outputs[-1]
    retained_ids_by_stage = [
        [102, 103, 104, 105, 106],
        [104, 105, 106],
        [104, 105, 106],
        [104, 105],
        [104, 105],
    ]
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_outputs] == [
        [*range(40), *ids] for ids in retained_ids_by_stage
    ]
    assert all(df.columns == COLUMNS for df in stage_outputs[:-1])
    expected_texts = {
        39: generate_text(39, 150),
        104: f"{generate_text(104, 100)}\n",
        105: f" {generate_text(105, 100)}",
    }
    deduped_df = (
        stage_outputs[3].filter("doc_id >= 39").select("doc_id", "text", "n_chars")
    )
    assert rows_of(deduped_df) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_rules", [9004, 9005, 9005, 9005, 9006, None]),
        (
            "simhash_near_dedup",
            [-7, 9000, 9003, 9004, 9005, 9005, 9006, 9007, 9008, None],
        ),
        ("suffix_array_dedup", [*range(9000, 9007), 9008, None, None]),
        (
            "benchmark_decontamination",
            [-7, *range(9000, 9006), 9005, *range(9005, 9009), None, None],
        ),
        (
            "best_fit_packing",
            [-7, *range(9000, 9006), 9005, *range(9005, 9009), None, None],
        ),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, stage, ids):
    result_df = STAGES[stage](
        spark, with_clashing_columns(documents(spark, edge_case_rows())), corpus_dir
    )
    is_last_stage = stage == "best_fit_packing"
    assert is_last_stage or result_df.columns == COLUMNS
    assert rows_of(
        (result_df.filter("piece = 0") if is_last_stage else result_df).select("doc_id")
    ) == list(zip(ids))
    empty_df = STAGES[stage](spark, documents(spark, []), corpus_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
