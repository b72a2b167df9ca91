"""Predefined queries that run the corpus operators on a directory of the tables defined in `moodmarket.llm.tables`.

Queries that can be expressed in SQL have an independent DuckDB implementation in a `.sql` file next to this module.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.llm.decontamination import find_contamination
from moodmarket.llm.kneser_ney import train_kneser_ney
from moodmarket.llm.language_id import identify_languages, train_language_models
from moodmarket.llm.licenses import scan_licenses
from moodmarket.llm.packing import pack_documents
from moodmarket.llm.perplexity import classify_by_perplexity, select_training_texts
from moodmarket.llm.quality_rules import evaluate_quality
from moodmarket.llm.sharding import assign_shards
from moodmarket.llm.simhash_dedup import find_near_duplicate_groups
from moodmarket.llm.suffix_dedup import remove_repeats
from moodmarket.llm.tables import read_table
from moodmarket.llm.token_counts import count_tokens


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find its longest prefix that fits in 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), limit=512).drop(
        "fit_text", "prefix_tokens"
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a trigram model trained on all high-quality text, and flag the worst 10% per language."""
    docs = read_table(spark, data_dir, "documents")
    return classify_by_perplexity(
        docs,
        train_kneser_ney(
            select_training_texts(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 200 bytes or more and return per-document counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size and return each one's position and text checksum.

    `law` is the balancing metric. `grown_shard` is null because adding a shard moves every boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), 16, ["doc_id", checksum]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the `held_out` 20% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def read_equivalent_sql(name: str) -> str:
    """Read the named SQL file from this package."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
