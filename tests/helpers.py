"""Test data builders and fault injection helpers."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from moodmarket.functions.literals import create_literal_df
from moodmarket.sources.inputs import SCHEMAS
from moodmarket.sources.location import Location


def at(text: str) -> datetime:
    """Parse 'MM-DD' or 'MM-DD hh:mm[:ss]' as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def naive_timestamp(text: str) -> datetime:
    """Parse a timestamp like `at`, but drop the time zone to match the output of `rows_of`."""
    return at(text).replace(tzinfo=None)


def day(text: str) -> date:
    """Parse 'MM-DD' as a date in 2025."""
    return at(text).date()


def post(
    arrival_id: int,
    post_id: str | None,
    text: str | None,
    created_ts: str | None,
    keyword: str = "btc",
) -> tuple:
    """Build a row of the `posts` input table."""
    return (
        arrival_id,
        at("09-01"),
        post_id,
        text,
        created_ts and at(created_ts),
        "Bitcoin",
        keyword,
    )


def make_candle(
    arrival_id: int,
    ts: str | None,
    open_: float | None,
    close: float | None,
    symbol: str = "BTC",
) -> tuple:
    """Build a row of the `candles` input table, with a high of 200 and a low of 0."""
    return arrival_id, at("09-01"), symbol, ts and at(ts), open_, 200, 0, close


def make_input_table(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def write_landing_file(root: Path, run_ts: str, records: Iterable[dict | str]) -> Path:
    """Write a run's JSON Lines file to a landing directory. String records are written verbatim."""
    file = root / f"feed_{at(run_ts):%Y%m%d_%H%M%S}.json" / "part-0.json"
    file.parent.mkdir(parents=True)
    lines = [
        line if isinstance(line, str) else json.dumps(line, default=datetime.isoformat)
        for line in records
    ]
    file.write_text("\n".join(lines), encoding="utf-8")
    return file


def files_by_folder(root: Location | Path) -> dict[str, set[str]]:
    """List the data files in each subdirectory. Spark never reuses file names, so equal names mean unchanged files."""
    path = Path(root.path.removeprefix("file:")) if isinstance(root, Location) else root
    assert path.is_dir()
    return {
        folder.name: {file.name for file in folder.glob("part-*")}
        for folder in path.glob("[!._]*")
    }


@contextmanager
def stopped_after(owner: object, function_name: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after the given number of calls to a function complete, and assert that the block raises it."""
    original = getattr(owner, function_name)
    results = []

    def inject_failure(*args: object, **kwargs: object) -> object:
        results.append(result := original(*args, **kwargs))
        if len(results) >= calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, function_name, inject_failure)
        yield
