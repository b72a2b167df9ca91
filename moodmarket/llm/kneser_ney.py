"""A sharded, per-language n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Most n-grams occur only once, so the text is much smaller than its counts. The model therefore stores the text, and each
shard computes its counts on demand. Training computes the global statistics that no shard can derive locally: the
discounts, the unigram counts, and the counts of bigrams and contexts that span multiple tiles.

Words are split on ASCII whitespace, without normalization, and identified by a 64-bit hash.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.frames import delete_materialized, materialize
from moodmarket.llm.ngram_shards import (
    MAX_LANGUAGES,
    SHARD_NGRAMS,
    ShardPlan,
    ShardPass,
    sum_by_ngram,
    hash_ngrams,
    plan_shards,
    iter_sorted_groups,
)
from moodmarket.operators.bounded import collect_bounded

# Discounts for n-grams with counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each row holds an n-gram's `count`, or a context's `total` and the number of words that follow it 1, 2 and 3+ times.
SHARED_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["key", "count", "total", "once", "twice", "more"], pa.int64())
)

_NUM_PASSES = 2
# A histogram row records `n` n-grams with frequency `times`, totaling `count`. The `times` bin is capped at this value.
_COUNT_CAP = 5
_HISTOGRAM_COLUMNS = ["language", "key", "times", "n", "count"]
# The range of shards that need a given count.
_TARGET_SHARD_COLUMNS = ["first", "last", "step"]
# Kinds of statistics. A shard emits a count histogram per order and partial unigram counts. A tile emits its pivot,
# partial bigram counts and partial context histograms.
_ORDER, _WORD, _PIVOT, _PAIR, _CONTEXT = range(5)
_SHARD_STATS_COLUMNS = [
    "kind",
    *_HISTOGRAM_COLUMNS,
    *_TARGET_SHARD_COLUMNS,
    "pivot",
    "word",
]


@dataclass(frozen=True)
class SmoothingParams:
    """Per-language parameters: `discounts` by order and count, `total` unigram count and `unknown` word probability."""

    discounts: np.ndarray
    total: int
    unknown: float


@dataclass(frozen=True)
class NgramModel:
    """A trained model: training `texts`, `shared` counts per shard (`SHARED_COUNTS_SCHEMA`), `smoothing` per language."""

    texts: DataFrame
    sharding: ShardPlan
    shared: DataFrame
    smoothing: dict[int, SmoothingParams]


def train_kneser_ney(
    training_docs: DataFrame, order: int = 3, shard_ngrams: int = SHARD_NGRAMS
) -> NgramModel:
    """Train a model per `lang` on all n-grams in `text`, without pruning. The input is reread, so materialize it first.

    Each document is one sequence, padded with `order - 1` start tokens and one end token. All out-of-vocabulary words
    map to a single unknown word. A null language is treated as its own language, null text is treated as empty, and
    duplicate rows are counted each time. Empty input gives a model with no languages. `shard_ngrams` limits memory per
    task and does not affect the result.
    """
    if order < 2:
        raise ValueError(f"the order must be at least 2, not {order}")
    texts = prepare_model_input(training_docs)
    sharding = plan_shards(texts, order, shard_ngrams)

    def compute_pass_stats(pass_idx: int) -> DataFrame:
        by_shard = (
            sharding.counts(texts, ShardPass(pass_idx, _NUM_PASSES))
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        schema = ", ".join(f"{name} bigint" for name in _SHARD_STATS_COLUMNS)
        return materialize(
            by_shard.mapInArrow(
                partial(_compute_shard_stats, sharding=sharding), schema
            )
        )

    stats_by_pass = [compute_pass_stats(pass_idx) for pass_idx in range(_NUM_PASSES)]
    model = NgramModel(
        texts,
        sharding,
        *_merge_shard_stats(reduce(DataFrame.union, stats_by_pass), order),
    )
    for pass_stats in stats_by_pass:
        delete_materialized(pass_stats)
    return model


def language_seed() -> Column:
    """Hash `lang` to the key that identifies the language in the model."""
    return F.xxhash64(F.isnull("lang"), "lang")


def prepare_model_input(docs: DataFrame, text_key: Column | int = 0) -> DataFrame:
    """Convert documents to the input schema expected by `ShardPlan`."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(language_seed(), F.lit(text_key).cast("bigint"), text).toDF(
        "language", "text_key", "text"
    )


class ShardModel:
    """Scores one shard's n-grams using its local records and its shared counts (`SHARED_COUNTS_SCHEMA`)."""

    def __init__(
        self, records: np.ndarray, shared: pa.Table, smoothing: SmoothingParams
    ) -> None:
        shared_counts = np.column_stack(
            shared.select(["key", "count"]).drop_null().columns
        )
        shared_contexts = np.column_stack(
            shared.drop_columns("count").drop_null().columns
        )
        self.smoothing = smoothing
        self.discounted = {}
        self.contexts = {}
        for length, (ngrams, counts) in _count_by_order(records).items():
            discounts = smoothing.discounts[length]
            keys, raw_counts = np.vstack(
                [shared_counts, np.column_stack([hash_ngrams(ngrams), counts])]
            ).T
            self.discounted[length] = _NgramLookup(
                keys, raw_counts - discounts[np.minimum(raw_counts, 3)], 0
            )
            if length > 1:
                context_ids, keys = pd.factorize(hash_ngrams(ngrams[:, :-1]))
                local_stats = [
                    np.bincount(context_ids, counts),
                    np.bincount(context_ids, discounts[np.minimum(counts, 3)]),
                ]
                shared_stats = [
                    shared_contexts[:, 1],
                    shared_contexts[:, 2:] @ discounts[1:],
                ]
                values = np.vstack(
                    [np.column_stack(shared_stats), np.column_stack(local_stats)]
                )
                self.contexts[length] = _NgramLookup(
                    np.append(shared_contexts[:, 0], keys), values, (1, 1)
                )

    def log_shares(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's additive contribution to the log-probability of its text.

        A shard only has the last word's unigram probability if one of its own n-grams ends in that word. Otherwise that
        probability is just a multiplicative factor, so it is divided out here and multiplied back in by the next
        n-gram, which has the word as its pivot.
        """
        probability = unigram_prob = self._alone(ngrams[:, -1:])
        for length in sorted(self.contexts):
            total, discount_mass = self.contexts[length][ngrams[:, -length:-1]].T
            probability = (
                self.discounted[length][ngrams[:, -length:]]
                + discount_mass * probability
            ) / total
        return np.log(probability / unigram_prob * self._alone(ngrams[:, -2:-1]))

    def _alone(self, words: np.ndarray) -> np.ndarray:
        return self.discounted[1][words] / self.smoothing.total + self.smoothing.unknown


class _NgramLookup:
    """Lookup table keyed by n-gram hash. Duplicate keys keep their first value."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: float | tuple
    ) -> None:
        is_first = ~pd.Index(keys).duplicated()
        self.keys = pd.Index(keys[is_first])
        self.values = np.concatenate([values[is_first], [default]])

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(hash_ngrams(ngrams)), axis=0)


def merge_ngram_counts(
    sharding: ShardPlan, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Aggregate batches from `ShardPlan.counts` into one record per n-gram."""
    empty = np.empty((0, sharding.order + 1), np.int64)
    return reduce(
        lambda acc, chunk: sum_by_ngram(np.vstack([acc, chunk])),
        sharding.records(batches, 2 * SHARD_NGRAMS),
        empty,
    )


def _count_by_order(records: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the n-grams and counts for each order. Lower orders use continuation counts (distinct preceding words)."""
    by_order = {records.shape[1] - 1: (records[:, :-1], records[:, -1])}
    for length in reversed(range(1, records.shape[1] - 1)):
        records = sum_by_ngram(
            np.column_stack([records[:, 1:-1], np.ones(len(records), np.int64)])
        )
        by_order[length] = records[:, :-1], records[:, -1]
    return by_order


def _compute_shard_stats(
    batches: Iterator[pa.RecordBatch], sharding: ShardPlan
) -> Iterator[pa.RecordBatch]:
    for (language, shard), shard_batches in iter_sorted_groups(
        batches, "language", "shard"
    ):
        by_order = _count_by_order(merge_ngram_counts(sharding, shard_batches))
        tile = sharding.layouts.value[language].tile(shard)
        (bigrams, bigram_counts), build_batch, current_shard = (
            by_order[2],
            partial(_build_stats_batch, language),
            range(shard, shard + 1),
        )
        for length in range(3, sharding.order + 1):
            ngrams, counts = by_order[length]
            yield build_batch(
                _ORDER, current_shard, **_build_count_histogram(length, counts)
            )
            if tile:
                yield build_batch(
                    _CONTEXT,
                    tile.row,
                    **_build_count_histogram(hash_ngrams(ngrams[:, :-1]), counts),
                )
        if tile:
            yield build_batch(_PIVOT, tile.grid, key=bigrams[:1, 0])
            yield build_batch(
                _PAIR,
                tile.column,
                key=hash_ngrams(bigrams),
                count=bigram_counts,
                pivot=bigrams[:, 0],
                word=bigrams[:, 1],
            )
        else:
            words, counts = sum_by_ngram(
                np.column_stack([bigrams.ravel(), np.tile([0, 1], len(bigrams))])
            ).T
            yield build_batch(_WORD, current_shard, key=words, count=counts)
            yield build_batch(
                _ORDER, current_shard, **_build_count_histogram(2, bigram_counts)
            )


def _build_stats_batch(
    language: int, kind: int, readers: range, **columns: np.ndarray
) -> pa.RecordBatch:
    values = dict(
        columns,
        language=language,
        kind=kind,
        first=readers[0],
        last=readers[-1],
        step=readers.step,
    )
    return pa.record_batch(
        {
            name: np.full(len(columns["key"]), values.get(name, 0), np.int64)
            for name in _SHARD_STATS_COLUMNS
        }
    )


def _build_count_histogram(
    keys: np.ndarray | int, counts: np.ndarray
) -> dict[str, np.ndarray]:
    bins = [np.broadcast_to(keys, len(counts)), np.minimum(counts, _COUNT_CAP)]
    key, times, count = sum_by_ngram(np.column_stack([*bins, counts])).T
    return dict(
        key=key,
        times=times,
        count=count,
        n=sum_by_ngram(np.column_stack([*bins, np.ones_like(counts)]))[:, -1],
    )


def _merge_shard_stats(
    shard_stats: DataFrame, order: int
) -> tuple[DataFrame, dict[int, SmoothingParams]]:
    """Sum shard statistics and route each total to the shards that need it. A key has at most one row per shard."""

    def filter_stats(*kinds: int) -> DataFrame:
        return shard_stats.where(F.col("kind").isin(*kinds))

    def to_histogram(ngrams: DataFrame, key: Column) -> DataFrame:
        return ngrams.select(
            "language", key, F.least("count", F.lit(_COUNT_CAP)), F.lit(1), "count"
        ).toDF(*_HISTOGRAM_COLUMNS)

    key_cols = ["language", "key"]
    total_count = F.sum("count").alias("count")
    pivots = filter_stats(_PIVOT).distinct()
    bigrams = materialize(
        filter_stats(_PAIR)
        .groupBy(*key_cols, *_TARGET_SHARD_COLUMNS, "pivot", "word")
        .agg(total_count)
    )
    partial_counts = (
        filter_stats(_WORD)
        .union(pivots)
        .select(*key_cols, *_TARGET_SHARD_COLUMNS, "count")
    )
    partial_counts = partial_counts.union(
        bigrams.select("language", "word", *_TARGET_SHARD_COLUMNS, F.lit(1))
    )
    unigrams = materialize(partial_counts.groupBy(key_cols).agg(total_count))

    frequency_conditions = {
        "once": "times = 1",
        "twice": "times = 2",
        "more": "times > 2",
    }
    contexts = filter_stats(_CONTEXT, _PIVOT).unionByName(
        to_histogram(bigrams, F.col("pivot")), allowMissingColumns=True
    )
    contexts = contexts.groupBy(key_cols).agg(
        F.sum("count").alias("total"),
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in frequency_conditions.items()
        ),
        *(F.max(name).alias(name) for name in _TARGET_SHARD_COLUMNS),
    )
    counts = (
        partial_counts.drop("count")
        .join(unigrams.hint("merge"), key_cols)
        .unionByName(bigrams.drop("pivot", "word"))
    )
    shared = counts.unionByName(contexts, allowMissingColumns=True)
    target_shard = F.explode(F.sequence(*_TARGET_SHARD_COLUMNS))
    shared = materialize(
        shared.select(
            "language", target_shard.alias("shard"), *SHARED_COUNTS_SCHEMA.names
        )
    )

    histograms = (
        filter_stats(_ORDER)
        .select(_HISTOGRAM_COLUMNS)
        .union(to_histogram(bigrams, F.lit(2)))
        .union(to_histogram(unigrams, F.lit(1)))
    )
    smoothing = _estimate_smoothing(histograms, order)
    delete_materialized(bigrams)
    delete_materialized(unigrams)
    return shared, smoothing


def _estimate_smoothing(
    histograms: DataFrame, order: int
) -> dict[int, SmoothingParams]:
    """Estimate each language's smoothing parameters from count histograms keyed by n-gram order."""
    aggregated = histograms.groupBy("language", "key", "times").sum("n", "count")
    by_language = defaultdict(partial(np.zeros, (2, order + 1, _COUNT_CAP + 1)))
    smoothing = {}
    for language, length, times, *sums in collect_bounded(
        aggregated, MAX_LANGUAGES * order * _COUNT_CAP, "tallies"
    ):
        by_language[language][:, length, times] = sums
    for language, (n, counts) in by_language.items():
        discounts = np.array([(0, *_estimate_discounts(row)) for row in n])
        total = int(counts[1].sum())
        discount_mass = n[1] @ discounts[1, np.minimum(np.arange(_COUNT_CAP + 1), 3)]
        smoothing[language] = SmoothingParams(
            discounts, total, discount_mass / total / (n[1].sum() + 1)
        )
    return smoothing


def _estimate_discounts(n: np.ndarray) -> tuple[float, ...]:
    """Estimate the three discounts from `n[k]`, the number of n-grams with count k, for k from 1 to 4."""
    if not n[1:4].all():
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
