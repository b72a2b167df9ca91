"""Tests for the CLI, run against the shared test SparkSession."""

from contextlib import nullcontext

import pytest

from moodmarket import cli
from moodmarket.queries import equivalent_sql
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: nullcontext(spark))
    return lambda command, *args, **options: cli.main(
        [
            command,
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_list_prints_query_descriptions(run, capsys):
    run("list")
    assert "alignment_by_symbol: The share of" in capsys.readouterr().out


def test_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    run("query", "price_day_gaps", data=awkward_dir, output=tmp_path / "gaps")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")),
        awkward_dir,
        equivalent_sql("price_day_gaps"),
    )


def test_invalid_arguments_exit_with_error_message(run, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query", "nothing", data=awkward_dir)
    assert "no query 'nothing'" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("collect-prices", data=awkward_dir, price_landing=tmp_path, days=2)
    assert "invalid choice: '2'" in capsys.readouterr().err


def test_collect_train_and_update(spark, run, awkward_dir, tmp_path, capsys):
    posts_dir = tmp_path / "posts"
    prices_dir = tmp_path / "prices"
    model_dir = tmp_path / "model"
    run("collect-posts", data=awkward_dir, post_landing=posts_dir, match="word")
    run(
        "collect-prices",
        data=awkward_dir,
        price_landing=prices_dir,
        days="MAX",
        settings=awkward_dir,
    )
    run("train", data=awkward_dir, save_to=model_dir)
    landing_dirs = {"post_landing": posts_dir, "price_landing": prices_dir}
    custom_args = [
        "--rule",
        "raw_posts",
        "drop",
        "short",
        "length(text) <= 40",
        "--hint",
        "posts",
        "score",
        "int",
    ]
    options = {
        "warehouse": tmp_path / "warehouse",
        "namespace": "by_hand",
        "cutoff": "2025-07-20",
        "model": model_dir,
    }
    run("update", *custom_args, **landing_dirs, **options)
    assert "alignment_pct" in capsys.readouterr().out
    assert (
        str(
            spark.sql(
                "SELECT min(event_date) FROM by_hand.sentiment_price_fact"
            ).first()[0]
        )
        == "2025-07-21"
    )
    warehouse_options = {
        "warehouse": tmp_path / "warehouse",
        "namespace": "a_later_session",
    }
    run("report", "alignment_streaks", **warehouse_options)
    run("repair-candles", **warehouse_options)
    run(
        "relabel",
        "--dates",
        "2025-07-01",
        "2025-07-31",
        **warehouse_options,
        match="word",
    )
    run("tables", **warehouse_options)
    assert "report_alignment_streaks" in capsys.readouterr().out
    assert (
        spark.table("a_later_session.raw_posts")
        .filter("score IS NOT NULL OR length(text) > 40")
        .isEmpty()
    )
