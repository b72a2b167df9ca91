"""Small input tables covering the edge cases that their schemas allow.

All titles, IDs and prices are synthetic, and the malformed lines and response bodies are intentional.
"""

import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodmarket.settings import ASSETS, CHANNELS, KEYWORDS, LEXICON
from moodmarket.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_BUSY_PERIOD_START = datetime(2025, 7, 12, tzinfo=UTC)
_BOUNDARY_TIMES = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2025, 3, 9, 7),
        (2025, 6, 1, 23, 59, 59),
        (2025, 6, 2),
        (2025, 6, 30, 23, 59, 59),
        (2025, 7, 1),
        (2025, 8, 14),
        (2025, 8, 15),
        (2025, 11, 2, 5, 30),
        (2026, 1, 3),
    ]
]
_RUN_TIMES = [
    datetime(2025, *parts, tzinfo=UTC)
    for parts in [
        (5, 31, 23, 59, 59),
        (6, 1),
        (7, 1),
        (7, 20, 6),
        (8, 1),
        (8, 9, 12),
        (11, 2, 6, 30),
    ]
]
_TITLE_FRAGMENTS = [
    "Bitcoin",
    "$BTC",
    "eth/usd",
    "SOL",
    "doge",
    "sold",
    "method",
    "ada2",
    "solé",
    "𝐀sol",
    "dot_com",
    "Cardano's",
    "rally",
    "moon",
    "to the MOON",
    "HODL",
    "crash",
    "fake pump",
    "rug  pull",
    "rug pull",
    "prediction",
    "FUD",
    "c++",
    "won't ${rise}",
    "a.b",
    "back\\slash",
    "wallet",
    "seed",
    "tax",
    "café",
    "CAFÉ",
    "今日の話題",
    "🚀🚀🚀",
    '"quoted"',
    "line\nbreak",
    "100x",
]
_LEXICON = LEXICON | {
    "c++": "bullish",
    "won't ${rise}": "bearish",
    "a.b": "bearish",
    "back\\slash": "bullish",
}
_MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "42",
    "null",
    '"a"',
    "{",
    "{}",
    "[{}]",
    '{"a": 1} tail',
    "{'a': 1}",
    '{"b":1}{"c":2}',
]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "[[1,2",
    "[1,2,3]",
    '[["a"]]',
    '{"error": "none"}',
    "[[]]",
    "[[1,2]] tail",
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet. Omitted settings tables use their defaults; other omitted tables are empty."""
    defaults = {
        "assets": ASSETS,
        "asset_keywords": [
            (keyword, symbol, index)
            for index, (keyword, symbol) in enumerate(KEYWORDS.items())
        ][::-1],
        "channels": [(channel,) for channel in CHANNELS],
        "lexicon": list(LEXICON.items()),
    }
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in {**defaults, **tables}.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, conflicting duplicates, a hot key, boundary times and out-of-order arrivals."""
    rng = random.Random(seed)
    labels = [
        "positive",
        "Positive",
        "negative",
        "NEGATIVE",
        "neutral",
        "mixed",
        "positive ",
        "great",
        None,
    ]
    listings = [
        (*_random_post(rng)[:4], rng.choice(_RUN_TIMES[1:])) for _ in range(300)
    ]
    listings += [(*_random_post(rng)[:3], "Bitcoin", _RUN_TIMES[3]) for _ in range(520)]
    listings += [
        *listings[:40],
        ("lonely", "no asset here", _BOUNDARY_TIMES[0], "Bitcoin", _RUN_TIMES[0]),
    ]
    return {
        "posts": _add_arrival_metadata(rng, [_random_post(rng) for _ in range(2400)]),
        "candles": _add_arrival_metadata(
            rng, [_random_candle(rng) for _ in range(2000)]
        ),
        "listings": [
            (id_, title, ts and ts.timestamp(), channel, "", run_ts)
            for id_, title, ts, channel, run_ts in listings
        ],
        "payloads": _add_arrival_metadata(
            rng, [_random_response(rng) for _ in range(80)]
        ),
        "post_lines": _random_lines(
            rng,
            ("post_id", "text", "created_utc", "subreddit", "keyword"),
            _random_post,
        ),
        "candle_lines": _random_lines(
            rng, ("symbol", "timestamp", "open", "high", "low", "close"), _random_candle
        ),
        "rated_posts": [
            (
                f"r{index}",
                _random_title(rng),
                _random_time(rng),
                "Bitcoin",
                _random_post(rng)[4],
                rng.choice(labels),
            )
            for index in range(300)
        ],
        "lexicon": list(_LEXICON.items()),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, chance: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_time(rng: random.Random) -> datetime:
    day = _maybe_edge_case(rng, rng.randrange(26), 17, chance=0.2)
    return _maybe_edge_case(
        rng,
        _BUSY_PERIOD_START + timedelta(days=day, minutes=30 * rng.randrange(48)),
        *_BOUNDARY_TIMES,
    )


def _random_title(rng: random.Random) -> str | None:
    title = " ".join(rng.choices(_TITLE_FRAGMENTS, k=rng.randint(1, 5)))
    return _maybe_edge_case(
        rng, title, None, "", "  ", "\t", "\N{NO-BREAK SPACE}", "x " * 3000 + title
    )


def _random_post(rng: random.Random) -> tuple:
    return (
        _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, f"p{rng.randrange(3000)}", "hot", chance=1 / 3),
            None,
            "",
            "P1",
            "p1 ",
        ),
        _random_title(rng),
        _maybe_edge_case(rng, _random_time(rng), None),
        _maybe_edge_case(
            rng, rng.choice(CHANNELS[:3]), None, "", "bitcoin", "Elsewhere"
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["bitcoin", "BTC", "eth", "sol", "doge", "ada"]),
            None,
            "",
            " btc",
            "gold",
        ),
    )


def _random_candle(rng: random.Random) -> tuple:
    symbol = _maybe_edge_case(
        rng,
        rng.choice(["BTC", "BTC", "ETH", "SOL", "DOGE", "DOT"]),
        None,
        "btc",
        "",
        "UNKNOWN",
    )
    base_prices = (
        [1.0] * 4
        if symbol == "DOGE"
        else [round(rng.uniform(95, 105), 3) for _ in range(4)]
    )
    prices = (
        base_prices
        if symbol == "DOGE"
        else [
            _maybe_edge_case(rng, price, None, None, 0.0, -1.0, 5000.0)
            for price in base_prices
        ]
    )
    key = _maybe_edge_case(
        rng,
        (symbol, _maybe_edge_case(rng, _random_time(rng), None)),
        ("BTC", _BUSY_PERIOD_START),
        chance=1 / 3,
    )
    return (*key, *prices)


def _random_response(rng: random.Random) -> tuple:
    padded_entries = [
        [ts and int(ts.timestamp() * 1000), *prices, 7]
        for _, ts, *prices in (_random_candle(rng) for _ in range(25))
    ]
    entries = [entry[: _maybe_edge_case(rng, 5, 2, 6)] for entry in padded_entries]
    return (
        _maybe_edge_case(
            rng, rng.choice(ASSETS[:4]).coin_id, None, "Bitcoin", "unlisted"
        ),
        _maybe_edge_case(rng, 200, None, 429, 500, chance=0.2),
        _maybe_edge_case(rng, json.dumps(entries), *_MALFORMED_BODIES, chance=0.3),
    )


def _add_arrival_metadata(rng: random.Random, records: list[tuple]) -> list[tuple]:
    arrival_ids = rng.sample(range(-(10**7), 10**8), len(records))
    return [
        (id_, rng.choice(_RUN_TIMES), *record)
        for id_, record in zip(arrival_ids, records, strict=True)
    ]


def _random_lines(
    rng: random.Random,
    names: Sequence[str],
    make_record: Callable[[random.Random], tuple],
) -> list[tuple]:
    lines = _add_arrival_metadata(rng, [(line,) for line in _MALFORMED_LINES * 2])
    for arrival_id in range(10**9, 10**9 + 500):
        run_ts, record = rng.choice(_RUN_TIMES), dict(
            zip(names, make_record(rng), strict=True)
        )
        if run_ts >= _RUN_TIMES[2]:
            record |= (
                {"upvotes": rng.randrange(99)}
                if "text" in record
                else {"volume": rng.randrange(99)}
            )
        if run_ts >= _RUN_TIMES[4] and "text" in record:
            record |= {
                "upvotes": _maybe_edge_case(rng, 3, "hidden", 1.5, chance=0.3),
                "flair": "News",
                "pinned": True,
            }
        elif run_ts >= _RUN_TIMES[4]:
            record |= {"volume": 1e-7 * arrival_id, "venue": "desk", "odd name.1": None}
        fields = [
            (name, value)
            for name, value in record.items()
            if value is not None or rng.random() < 0.5
        ]
        tz = timezone(timedelta(minutes=rng.choice([0, 120, -330])))
        line = json.dumps(
            dict(rng.sample(fields, len(fields))),
            ensure_ascii=rng.random() < 0.5,
            default=lambda ts, tz=tz: _maybe_edge_case(
                rng, ts.astimezone(tz).isoformat(), "soon", "2025", "now"
            ),
        )
        lines.append(
            (
                arrival_id,
                run_ts,
                _maybe_edge_case(
                    rng, line, line[:-1], line[: len(line) // 2], f" {line} "
                ),
            )
        )
    return lines
