"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row identity fingerprint component_id kept n_words n_tokens size key shard slot group own language count copy cut "
    "start end bytes windows matches cluster piece serial found score id_key text_key distance bin_id license"
).split()

_SYLLABLES = "ba de ki lo mu na re si to vu al en ir os ut".split()


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, special characters, and duplicates.

    The duplicates include both identical rows and different rows that share an ID.
    """
    duplicate_row = (9005, generate_text("twice", 60), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", "en", "web"),
        (9002, " \t\n\v\f\r ", "en", None),
        (9003, "one", None, "web"),
        (9004, generate_text("nameless language", 50), None, None),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 60), "en", "web"),
        (None, generate_text("no id", 70), "en", "web"),
        (None, None, None, None),
        (
            -7,
            "Ünï ÇÖDÉ İ 漢字 😀 no break\x00 \x1c a\r\nb\r\nb\n\n<|endoftext|> $5 & #1 "
            * 4,
            "de",
            "web",
        ),
        (9006, generate_text("very long", 30_000), "en", "web"),
        (9007, "a" * 3000, "en", "web"),
        (9008, "123 456 ... !!!", "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a `documents` DataFrame from `(doc_id, text)` tuples, optionally followed by `lang` and `source`."""
    records = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    schema = pa.schema(
        zip(
            COLUMNS,
            [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
            strict=True,
        )
    )
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row, strict=True)) for row in records], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in `CLASHING_COLUMNS`."""
    return docs.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
