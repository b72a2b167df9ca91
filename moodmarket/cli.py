"""Collect forum posts and prices, keep their warehouse up to date, and run reports."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics.alignment import alignment_rate
from moodmarket.analytics.lexicon import filter_valid_ratings
from moodmarket.functions.text import MatchMode
from moodmarket.models.sentiment import SentimentModel
from moodmarket.operators.listings import POSTS_PER_CHANNEL
from moodmarket.operators.quality import Action, Rule
from moodmarket.operators.refine import Labeler, score_posts
from moodmarket.operators.responses import DEFAULT_LOOKBACK, LOOKBACKS
from moodmarket.plans import collect, compaction, end_to_end, repair, reports
from moodmarket.plans.publish import publish_fact
from moodmarket.queries import Query, all_queries
from moodmarket.session import build_session
from moodmarket.settings import CALENDAR, FACT_CUTOFF, Settings
from moodmarket.sources.inputs import Inputs, assets_table
from moodmarket.sources.warehouse import Warehouse


def _get_query(name: str) -> Query:
    if name not in all_queries():
        raise argparse.ArgumentTypeError(f"there is no query {name!r}")
    return all_queries()[name]


_OPTIONS = {
    "query": {"type": _get_query, "help": "a name that the list command shows"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--settings": {
        "help": "folder of the assets, asset_keywords, channels and lexicon tables (default: built in)"
    },
    "--post-landing": {"required": True, "help": "root of the posts' landing area"},
    "--price-landing": {"required": True, "help": "root of the prices' landing area"},
    "--limit": {
        "type": int,
        "default": POSTS_PER_CHANNEL,
        "help": "newest posts to examine per run and channel",
    },
    "--match": {
        "type": MatchMode,
        "choices": list(MatchMode),
        "default": MatchMode.SUBSTRING,
        "help": "how terms must occur",
    },
    "--days": {
        "type": str.lower,
        "choices": LOOKBACKS,
        "default": DEFAULT_LOOKBACK,
        "help": "price history per run",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--namespace": {"default": "default", "help": "catalog namespace of the tables"},
    "--prefix": {"default": "", "help": "prefix of the table names"},
    "--cutoff": {
        "type": date.fromisoformat,
        "default": FACT_CUTOFF,
        "help": "the fact holds the days after this one",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "default": CALENDAR,
        "help": "its first and last day",
    },
    "--model": {"help": "label posts with this saved model instead of the lexicon"},
    "--rule": {
        "nargs": 4,
        "action": "append",
        "metavar": ("TABLE", "ACTION", "NAME", "SQL"),
        "help": "a further rule",
    },
    "--hint": {
        "nargs": 3,
        "action": "append",
        "metavar": ("FEED", "FIELD", "TYPE"),
        "help": "the type of a field",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "help": "first and last day to relabel",
    },
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "the size of file to aim for",
    },
    "report": {
        "choices": list(reports.REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "--save-to": {"required": True, "help": "new folder for the model"},
    "--output": {
        "help": "new folder for the whole result, as Parquet (default: print the first rows)"
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--namespace", "--prefix")
_UPDATE_OPTIONS = (
    *_WAREHOUSE_OPTIONS,
    "--settings",
    "--cutoff",
    "--calendar",
    "--model",
    "--rule",
    "--hint",
)


def collect_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the keyword-tagged posts of the stored listings as JSON."""
    settings = _load_settings(spark, args)
    listings = Inputs(spark, args.data).table("listings")
    collect.collect_posts(
        listings,
        args.post_landing,
        settings.channels,
        settings.keywords,
        args.limit,
        args.match,
    )


def collect_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the candles of the stored price responses as JSON."""
    assets = assets_table(spark, _load_settings(spark, args).assets)
    collect.collect_prices(
        Inputs(spark, args.data).table("payloads"),
        args.price_landing,
        assets,
        args.days,
    )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update all warehouse tables from the landing areas, and print the most discussed symbols."""
    landing_paths = (args.post_landing, args.price_landing)
    settings = _load_settings_with_dates(spark, args)
    _show_alignment(
        end_to_end.update_warehouse(
            _warehouse(spark, args),
            *landing_paths,
            settings,
            **_build_update_options(args),
        )
    )


def run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect both feeds, update the warehouse, and print the most discussed symbols."""
    inputs = Inputs(spark, args.data)
    fact = end_to_end.collect_and_update(
        _warehouse(spark, args),
        inputs.table("listings"),
        inputs.table("payloads"),
        _load_settings_with_dates(spark, args),
        args.limit,
        args.days,
        **_build_update_options(args),
    )
    _show_alignment(fact)


def repair_candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill stored candles with missing prices from later complete duplicates, and refresh the fact table."""
    _show_alignment(repair.repair_candles(_warehouse(spark, args), args.cutoff))


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relabel stored posts in a date range using a model or the lexicon, and refresh the fact table."""
    labeler = _load_labeler(args) or partial(
        score_posts, lexicon=_load_settings(spark, args).lexicon, match=args.match
    )
    _show_alignment(
        repair.relabel_posts(_warehouse(spark, args), *args.dates, labeler, args.cutoff)
    )


def erase_removed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete posts removed by the forum from all layers, and refresh the fact table."""
    warehouse = _warehouse(spark, args)
    repair.erase_removed_posts(warehouse)
    _show_alignment(publish_fact(warehouse, args.cutoff))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the raw, quarantine, bronze and silver tables."""
    compaction.compact_tables(_warehouse(spark, args), args.file_bytes)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a report from the warehouse's gold tables, save it as report_<name>, and print the first rows."""
    reports.write_report(_warehouse(spark, args), args.report).show()


def tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the warehouse tables with their descriptions and sizes."""
    table_info = reports.list_tables(_warehouse(spark, args))
    table_info.show(table_info.count(), truncate=False)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a sentiment model on all rated posts and save it."""
    ratings = filter_valid_ratings(Inputs(spark, args.data).table("rated_posts"))
    SentimentModel.train(ratings).save(args.save_to)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def list_queries() -> None:
    """List the predefined queries with their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    commands = {
        "collect-posts": (
            collect_posts,
            ["--data", "--post-landing", "--settings", "--limit", "--match"],
        ),
        "collect-prices": (
            collect_prices,
            ["--data", "--price-landing", "--settings", "--days"],
        ),
        "update": (update, ["--post-landing", "--price-landing", *_UPDATE_OPTIONS]),
        "run-all": (run_all, ["--data", "--limit", "--days", *_UPDATE_OPTIONS]),
        "repair-candles": (repair_candles, [*_WAREHOUSE_OPTIONS, "--cutoff"]),
        "relabel": (
            relabel,
            [
                *_WAREHOUSE_OPTIONS,
                "--dates",
                "--settings",
                "--match",
                "--model",
                "--cutoff",
            ],
        ),
        "erase-removed": (erase_removed, [*_WAREHOUSE_OPTIONS, "--cutoff"]),
        "compact": (compact, [*_WAREHOUSE_OPTIONS, "--file-bytes"]),
        "report": (report, ["report", *_WAREHOUSE_OPTIONS]),
        "tables": (tables, _WAREHOUSE_OPTIONS),
        "train": (train, ["--data", "--save-to"]),
        "query": (query, ["query", "--data", "--output"]),
        "list": (list_queries, []),
    }
    parser = argparse.ArgumentParser(prog="moodmarket", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodmarket").setLevel(logging.INFO)
    if args.command is list_queries:
        list_queries()
    else:
        with build_session() as spark:
            args.command(spark, args)


def _show_alignment(fact: DataFrame) -> None:
    alignment_rate(fact, sums=["total_mentions"]).orderBy(
        "total_mentions", "symbol", ascending=[False, True]
    ).show()


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return Inputs(spark, args.settings).settings if args.settings else Settings()


def _load_settings_with_dates(
    spark: SparkSession, args: argparse.Namespace
) -> Settings:
    return replace(
        _load_settings(spark, args), cutoff=args.cutoff, calendar=tuple(args.calendar)
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.prefix)


def _build_update_options(args: argparse.Namespace) -> dict:
    rules, hints = {}, {}
    for table, action, name, condition in args.rule or ():
        rules.setdefault(table, []).append(Rule(name, condition, Action(action)))
    for feed, field, data_type in args.hint or ():
        hints.setdefault(feed, {})[field] = data_type
    return {"labeler": _load_labeler(args), "rules": rules, "hints": hints}


def _load_labeler(args: argparse.Namespace) -> Labeler | None:
    return SentimentModel.load(args.model).label if args.model else None
