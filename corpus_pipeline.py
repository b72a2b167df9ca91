"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`: `docs` is the previous stage's output and `sf_dir` is the corpus table
directory. All stages but the last return the `documents` schema and drop any extra columns. Every stage accepts nulls
in any column, duplicate rows and texts of any length, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.llm.decontamination import drop_contaminated
from moodmarket.llm.frames import materialize
from moodmarket.llm.packing import pack_documents
from moodmarket.llm.quality_rules import keep_inliers
from moodmarket.llm.simhash_dedup import drop_near_duplicates
from moodmarket.llm.suffix_dedup import strip_repeats
from moodmarket.llm.tables import SCHEMAS, conform_to_schema, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or an outlier for its language and source."""
    return keep_inliers(_conform_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(_conform_documents(docs), shingle_words=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte passages that occur more than once, and recompute `n_chars`.

    Documents that become empty are dropped. Texts that were already null or empty pass through unchanged.
    """
    return _conform_documents(
        strip_repeats(_conform_documents(docs), length=200).withColumn(
            "n_chars", F.length("text")
        )
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(
        _conform_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, one row per document chunk. A null or empty text yields only its EOS token."""
    return pack_documents(_conform_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    return conform_to_schema(docs, SCHEMAS["documents"])
