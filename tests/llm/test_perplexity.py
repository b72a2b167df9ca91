"""Test perplexity against a reference Kneser-Ney model, and thresholds and sampling against hand-computed cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmarket.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    prepare_model_input,
    train_kneser_ney,
)
from moodmarket.llm.ngram_shards import ShardPass, plan_shards
from moodmarket.llm.perplexity import (
    classify_by_perplexity,
    score_perplexity,
    select_training_texts,
)
from moodmarket.llm.words import hash_words
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)


class ReferenceKneserNey:
    """Dictionary-based implementation of modified Kneser-Ney smoothing, as defined by Chen and Goodman."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2] or 1)
            estimates = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        words = [" <s>"] * (self.order - 1) + split_words(text) + [" </s>"]
        return [
            tuple(words[start : start + self.order])
            for start in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def chained(seed, n_words=60):
    """Generate synthetic Markov-chain text in which each word usually depends on the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append(
            (word_ids[-1] * 7 + int(rng.paretovariate(1))) % 150
            if rng.random() < 0.9
            else rng.randrange(400)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


TRUSTED_DOCS = [(n, chained(n), ("en", "de", None)[n % 3]) for n in range(150)]
TRUSTED_DOCS += [(150, "a b a b c", "xx"), (151, None, "xx")]


@pytest.fixture(scope="module")
def trigrams(spark):
    return train_kneser_ney(with_clashing_columns(documents(spark, TRUSTED_DOCS)))


@pytest.mark.parametrize(
    ("order", "shard_ngrams"), [(3, None), (3, 12), (2, 20), (4, 20)]
)
def test_perplexity_matches_reference(spark, trigrams, order, shard_ngrams):
    model = (
        train_kneser_ney(documents(spark, TRUSTED_DOCS), order, shard_ngrams)
        if shard_ngrams
        else trigrams
    )
    assert any(
        len(layout.sides) for layout in model.sharding.layouts.value.values()
    ) == bool(shard_ngrams)
    reference_models = {
        lang: ReferenceKneserNey(
            [row[1] for row in TRUSTED_DOCS if row[2] == lang], order
        )
        for lang in ("en", "de", None, "xx")
    }
    rows = [
        *edge_case_rows(),
        *TRUSTED_DOCS[-8:],
        *((n, chained(n), "de") for n in range(200, 210)),
        (1, "b a", "xx"),
        (2, "a", "fi"),
    ]
    scored_df = score_perplexity(
        with_clashing_columns(documents(spark, rows)), model, waves=2
    )
    expected = sort_rows(
        (
            doc_id,
            lang,
            len(split_words(text)),
            (
                reference_models[lang].perplexity(text)
                if lang in reference_models and split_words(text)
                else None
            ),
        )
        for doc_id, text, lang, *_ in rows
    )
    assert rows_of(scored_df) == [
        (*row, perplexity and pytest.approx(perplexity, rel=1e-9))
        for *row, perplexity in expected
    ]
    assert reference_models["en"].discounts[order][1:] != list(FALLBACK_DISCOUNTS)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\0é\x08\x0e \t\n\r", "a" * 7, "a" * 15])).map(
            "".join
        )
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_frequent_words_and_duplicate_texts_do_not_skew_shards(spark):
    rows = [
        (n, " ".join(f"the w{n}x{position}" for position in range(100)))
        for n in range(100)
    ]
    texts_df = prepare_model_input(documents(spark, rows))
    sharding = plan_shards(texts_df, 3, 500)
    loads = [load for _, load in sharding.loads(texts_df).collect()]
    assert sum(loads) == 100 * 201 and max(loads) < 700

    duplicates_df = prepare_model_input(
        documents(spark, [(n, "one and the same") for n in range(2000)]),
        F.xxhash64("doc_id"),
    )
    occurrences_df = sharding.occurrences(
        duplicates_df,
        ShardPass(0, 1),
        spark.sparkContext.broadcast(np.full(sharding.n_shards, 10)),
    )
    loads = [
        load
        for *_, load in occurrences_df.groupBy("shard", "copy")
        .sum("n_records")
        .collect()
    ]
    assert sum(loads) == 2000 * 5 and max(loads) < 700


def test_reference_probabilities_sum_to_one():
    reference_model = ReferenceKneserNey(map(chained, range(50)), 3)
    assert sum(
        reference_model.probability(("w0", "w1", word))
        for word in [*reference_model.followers[()], "new"]
    ) == pytest.approx(1)


def test_rejects_highest_perplexity_decile_per_language(spark, many_groups, trigrams):
    def make_text(n):
        return " ".join(sorted(split_words(chained(n)))) if n % 20 < 2 else chained(n)

    rows = [(n, make_text(n), "en" if n < 1020 else "de") for n in range(1000, 1040)]
    tied_rows = [(n, "a b c", "xx") for n in range(10)]
    classified_df = classify_by_perplexity(
        documents(spark, [*rows, *tied_rows, (20, None, "en"), (21, "hei", "fi")]),
        trigrams,
    )
    assert classified_df.count() == 52
    assert rows_of(classified_df.filter("NOT kept").select("doc_id")) == [
        (20,),
        (1000,),
        (1001,),
        (1020,),
        (1021,),
    ]


def test_training_texts_are_filtered_deduplicated_and_stratified_when_capped(spark):
    docs_df = documents(
        spark, [(n, f"text {n // 2}", "de" if n < 60 else "en") for n in range(1000)]
    )
    labels_df = spark.range(900).selectExpr(
        "id AS doc_id", "int(id < 800) AS quality", "if(id >= 700, 1, NULL) AS toxic"
    )
    assert select_training_texts(docs_df, labels_df.union(labels_df)).count() == 350
    counts_by_lang = dict(
        select_training_texts(docs_df, labels_df, 40).groupBy("lang").count().collect()
    )
    assert sum(counts_by_lang.values()) == 40 and min(counts_by_lang.values()) > 10
