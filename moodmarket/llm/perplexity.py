"""Classify document quality by perplexity under a per-language n-gram model trained on trusted text.

Document n-grams are joined to the model's counts by shard, and their log-probabilities are summed per document.
Each task keeps one shard's counts in memory and streams the n-grams. Hot shards, such as one for a passage that
appears in a third of all documents, are replicated, and the documents are distributed across the replicas.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.llm.arrays import run_offsets, sums
from moodmarket.llm.batches import make_text_udf
from moodmarket.llm.frames import skew_join_groups, materialize, uniform
from moodmarket.llm.kneser_ney import (
    SHARED_COUNTS_SCHEMA,
    NgramModel,
    ShardModel,
    SmoothingParams,
    language_seed,
    prepare_model_input,
    merge_ngram_counts,
)
from moodmarket.llm.ngram_shards import ShardPlan, ShardPass, iter_sorted_groups
from moodmarket.llm.words import hash_words

# Join texts to their labels in this many passes, so each pass frees its shuffle space for the next.
_LABEL_JOINS = 4
# Maximum number of n-grams scored by one shard replica, as a multiple of the shard size.
_LOAD_PER_COPY = 8
# Shard loads do not affect the results, so they are estimated from a 1-in-N sample of the texts.
_LOAD_SAMPLE = 16
_SCORING_BATCH_SIZE = 1 << 16
# Row types in the join, in the order a task must process them.
_SHARED, _COUNTS, _OCCURRENCES = range(3)
# Quantiles are computed from a histogram of all documents with this many bins per unit of log-perplexity.
_BINS_PER_NAT = 10_000


def select_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Materialize the distinct `lang` and `text` pairs that `labels` marks as good `quality` and not `toxic`.

    Set `max_documents` to train a smaller model on a hash-based sample, split evenly across languages as far as their
    sizes allow. Null texts, empty texts and rows with a null ID are excluded.
    """
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    texts = docs.select(
        "doc_id",
        "lang",
        "text",
        language_seed().alias("language"),
        uniform("text").alias("draw"),
    )
    trusted = texts.filter("text != ''").join(
        trusted_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    if max_documents is not None:
        deduped = materialize(
            trusted.groupBy("language", "draw").agg(F.min("doc_id").alias("doc_id"))
        )
        with_counts = skew_join_groups(
            deduped,
            materialize(deduped.groupBy("language").count()),
            "language",
            "count",
        )
        sampled = with_counts.orderBy(F.col("draw") * F.col("count"), "doc_id").limit(
            max_documents
        )
        trusted = texts.join(
            F.broadcast(materialize(sampled)),
            ["doc_id", "language", "draw"],
            "left_semi",
        )
    splits = (
        trusted.filter(F.floor(F.col("draw") * _LABEL_JOINS) == index)
        for index in range(_LABEL_JOINS)
    )
    return reduce(
        DataFrame.union,
        (
            materialize(split.select("lang", "text").distinct(), "zstd")
            for split in splits
        ),
    )


def classify_by_perplexity(
    docs: DataFrame, model: NgramModel, keep_fraction: float = 0.9
) -> DataFrame:
    """Return the `score_perplexity` columns plus the per-language `percentile` and `threshold` and a `kept` flag.

    The threshold is the `keep_fraction` quantile of the language's scored documents, rounded up to a multiple of
    0.0001 in log-perplexity. Documents at or below it are kept, so ties get the same result. Texts without words are
    rejected. Texts in a language missing from the model cannot be scored and are kept. Both have a null percentile.
    """
    scored = score_perplexity(docs, model).withColumn(
        "bin", F.ceil(F.log("perplexity") * _BINS_PER_NAT)
    )
    scored = materialize(scored.withColumn("cell", F.xxhash64(language_seed(), "bin")))
    lang_window = Window.partitionBy("lang")
    cumulative_window = Window.partitionBy("lang").orderBy("bin")
    percentile = F.when(
        F.isnotnull("bin"),
        F.sum("n_scored").over(cumulative_window) / F.sum("n_scored").over(lang_window),
    )
    histogram = (
        scored.groupBy("cell", "lang", "bin")
        .agg(F.count("*").alias("n_rows"), F.count("bin").alias("n_scored"))
        .withColumn("percentile", percentile)
        .withColumn(
            "last_bin",
            F.min(F.when(F.col("percentile") >= keep_fraction, F.col("bin"))).over(
                lang_window
            ),
        )
    )
    is_kept = F.coalesce(F.col("bin") <= F.col("last_bin"), F.col("n_words") > 0).alias(
        "kept"
    )
    threshold = F.exp(F.col("last_bin") / _BINS_PER_NAT).alias("threshold")
    joined = skew_join_groups(
        scored, materialize(histogram.drop("lang", "bin")), "cell", "n_rows"
    )
    return joined.select(
        "doc_id", "lang", "n_words", "perplexity", "percentile", threshold, is_kept
    )


def score_perplexity(docs: DataFrame, model: NgramModel, waves: int = 4) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_words` and `perplexity` over its words and the end-of-text token.

    Perplexity is null if the text is null or has no words, or if its language is missing from the model. A null
    language is treated as its own language. Each row is scored independently of its ID and without truncation. Empty
    input returns an empty result. Shards are joined in `waves` passes: more passes use less shuffle space, but each
    one rescans the texts.
    """
    text_key = F.xxhash64("doc_id", language_seed(), "text")
    sharding = model.sharding
    texts = prepare_model_input(docs, text_key)
    replicas, replicas_by_shard = _plan_shard_replicas(texts, sharding)
    agg_exprs = F.sum("log_probability").alias("log_probability"), F.sum(
        "n_scored"
    ).alias("n_scored")

    def score_pass(shard_pass: ShardPass) -> DataFrame:
        shared = model.shared.filter(
            F.col("shard") % shard_pass.of == shard_pass.number
        ).withColumn("role", F.lit(_SHARED))
        counts = sharding.counts(model.texts, shard_pass).withColumn(
            "role", F.lit(_COUNTS)
        )
        model_rows = counts.unionByName(shared, allowMissingColumns=True).join(
            F.broadcast(replicas), "shard", "left"
        )
        model_rows = model_rows.withColumn(
            "copy", F.expr("explode(sequence(0, nvl(copies, 1) - 1))")
        ).drop("copies")
        occurrences = sharding.occurrences(
            texts, shard_pass, replicas_by_shard
        ).withColumn("role", F.lit(_OCCURRENCES))
        joined = model_rows.unionByName(
            occurrences, allowMissingColumns=True
        ).repartition("shard", "copy")
        scored = joined.sortWithinPartitions("shard", "copy", "role").mapInArrow(
            partial(_score_shards, sharding=sharding, smoothing=model.smoothing),
            "text_key bigint, log_probability double, n_scored bigint",
        )
        return materialize(scored.groupBy("text_key").agg(*agg_exprs))

    grouped = reduce(
        DataFrame.union, (score_pass(ShardPass(i, waves)) for i in range(waves))
    ).groupBy("text_key")
    n_words = make_text_udf(
        lambda batch: pa.array(np.diff(hash_words(batch)[1])), "bigint"
    )("text")
    doc_stats = docs.select(
        "doc_id", "lang", n_words.alias("n_words"), text_key.alias("text_key")
    )
    # Duplicate rows share a key and scale both sums equally, so the ratio is unchanged.
    perplexity = F.when(
        F.col("n_words") > 0, F.exp(-F.col("log_probability") / F.col("n_scored"))
    ).alias("perplexity")
    return doc_stats.join(grouped.agg(*agg_exprs), "text_key", "left").select(
        "doc_id", "lang", "n_words", perplexity
    )


def _plan_shard_replicas(
    texts: DataFrame, sharding: ShardPlan
) -> tuple[DataFrame, Broadcast]:
    """Return the replica count per shard as a DataFrame and a broadcast array, each with at most `n_shards` entries."""
    n_replicas = F.ceil(
        F.col("load") * _LOAD_SAMPLE / (_LOAD_PER_COPY * sharding.size)
    ).alias("copies")
    replicas = materialize(
        sharding.loads(texts.filter(F.col("text_key") % _LOAD_SAMPLE == 0)).select(
            "shard", n_replicas
        )
    )
    replicas_by_shard, (shard_ids, replica_counts) = (
        np.ones(sharding.n_shards, np.int64),
        replicas.toArrow().columns,
    )
    replicas_by_shard[shard_ids.to_numpy()] = replica_counts.to_numpy()
    return replicas, texts.sparkSession.sparkContext.broadcast(replicas_by_shard)


def _score_shards(
    batches: Iterator[pa.RecordBatch],
    sharding: ShardPlan,
    smoothing: dict[int, SmoothingParams],
) -> Iterator[pa.RecordBatch]:
    for (language, _, _), shard_batches in iter_sorted_groups(
        batches, "language", "shard", "copy"
    ):
        shared = SHARED_COUNTS_SCHEMA.empty_table()
        counts = merge_ngram_counts(sharding, [])
        for (role,), role_batches in iter_sorted_groups(shard_batches, "role"):
            if role == _SHARED:
                shared = pa.Table.from_batches(role_batches).select(
                    SHARED_COUNTS_SCHEMA.names
                )
            elif role == _COUNTS:
                counts = merge_ngram_counts(sharding, role_batches)
            else:
                model = ShardModel(counts, shared, smoothing[language])
                yield from (
                    _sum_by_text(records, model)
                    for records in sharding.records(role_batches, _SCORING_BATCH_SIZE)
                )


def _sum_by_text(records: np.ndarray, model: ShardModel) -> pa.RecordBatch:
    text_keys = records[:, -1]
    offsets = run_offsets(records[:, -1])
    log_probs = sums(model.log_shares(records[:, :-1]), offsets, np.float64)
    return pa.record_batch(
        dict(
            text_key=text_keys[offsets[:-1]],
            log_probability=log_probs,
            n_scored=np.diff(offsets),
        )
    )
