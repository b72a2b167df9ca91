"""Language identification using unigram models over a fixed public subword vocabulary.

Each language model assigns a probability to every token. A text's likelihood is marginalized over all segmentations
rather than taken from the tokenizer's single segmentation. Probabilities are trained with expectation-maximization
(Kudo, 2018); the vocabulary stays fixed. Tokens do not cross word boundaries, so each distinct word is evaluated only
once per language during training, and once per batch of texts during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.arrays import lengths_to_offsets, run_offsets, sums
from moodmarket.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    share,
    slice_by_size,
    make_struct_array,
    make_text_udf,
)
from moodmarket.llm.frames import materialize
from moodmarket.llm.lattice import Lattice, Vocabulary
from moodmarket.llm.vocabularies import read_ranks, get_tokenizer_path
from moodmarket.llm.words import (
    count_characters,
    factorize,
    normalize_texts,
    split_words,
)
from moodmarket.operators.bounded import collect_bounded

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SCORING_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 16
_LANGUAGE_BATCH_SIZE = 4


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. `log_probs` has one row per vocabulary token and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words, offsets = _extract_words(texts)
        unique_words, word_indices = factorize(words)
        text_scores = []
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            log_probs = self.log_probs[:, start : start + _LANGUAGE_BATCH_SIZE].astype(
                float
            )
            word_scores = np.empty((log_probs.shape[1], len(unique_words)))
            for word_slice, lattice in self.lattices(unique_words):
                word_scores[:, word_slice] = lattice.log_likelihoods(log_probs).T
            text_scores += [
                sums(log_likelihoods[word_indices], offsets, float)
                for log_likelihoods in word_scores
            ]
        log_joint = np.column_stack(text_scores) + self.log_priors
        has_letter = (
            sums(count_characters(unique_words, str.isalpha)[0][word_indices], offsets)
            > 0
        )
        return make_struct_array(
            lang_pred=pa.array(
                np.where(
                    has_letter,
                    np.take(self.languages, log_joint.argmax(axis=1)),
                    UNDETERMINED,
                )
            ),
            score=has_letter
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1),
        )

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield word slices with their size-bounded lattices, adding the vocabulary's leading space to each word."""
        prefixed = pc.binary_join_element_wise("", words, " ")
        return (
            (chunk, Lattice(prefixed[chunk], self.vocabulary))
            for chunk in slice_by_size(byte_lengths(words), _LATTICE_BYTES)
        )


def train_language_models(
    docs: DataFrame,
    ranks_path: str | None = None,
    iterations: int = 3,
    smoothing: float = 0.1,
) -> LanguageModels:
    """Train on the `text` of all rows with a non-null `lang`, using the `.tiktoken` vocabulary at `ranks_path`.

    `smoothing` is a pseudocount added to each token's expected count. Null texts contribute only to their language's
    prior, and rows are not deduplicated. Empty input produces models that always predict `und`.
    """
    labeled_df = docs.select("lang", F.make_valid_utf8("text").alias("text")).filter(
        F.isnotnull("lang")
    )
    doc_counts = dict(
        sorted(
            collect_bounded(
                labeled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    vocabulary = Vocabulary(read_ranks(ranks_path or get_tokenizer_path(DEFAULT_RANKS)))

    def estimate_models(counts: np.ndarray) -> LanguageModels:
        log_probs = np.log(counts + smoothing) - np.log(
            (counts + smoothing).sum(axis=0)
        )
        return LanguageModels(
            vocabulary, list(doc_counts), log_priors, log_probs.astype(np.float32)
        )

    partial_counts_df = labeled_df.filter(F.isnotnull("text")).mapInArrow(
        _count_words, "lang string, word string, uses bigint"
    )
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("uses").alias("uses")
    )
    word_counts_df = materialize(word_counts_df.sortWithinPartitions("lang", "word"))
    models = estimate_models(np.zeros((len(vocabulary.pieces), len(doc_counts))))
    for _ in range(iterations):
        models = estimate_models(_compute_expected_counts(word_counts_df, models))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id`, the language `lang_pred` of its full text, and the posterior probability `score`.

    Texts that are null or contain no letters get `und` with score 0. Ties are broken alphabetically by language.
    Rows are processed independently, so null or duplicate IDs pass through, and empty input returns an empty result.
    """
    broadcast_models = share(docs.sparkSession, models)
    return_type = "lang_pred string, score double"
    classify_udf = make_text_udf(
        lambda texts: broadcast_models.value.classify(texts),
        return_type,
        _SCORING_BYTES,
    )
    return docs.select("doc_id", classify_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words (runs of letters and combining marks) and each text's offsets into the word array."""
    chunks = [
        split_words(normalize_texts(texts[row_slice], "LM"))
        for row_slice in slice_by_size(byte_lengths(texts), SLICE_BYTES)
    ]
    n_words = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return pa.concat_arrays([words for words, _ in chunks]), lengths_to_offsets(n_words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_size(byte_lengths(texts), _SCORING_BYTES):
                words, counts = (
                    _extract_words(texts[row_slice])[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "word": words,
                        "uses": counts,
                    }
                )


def _compute_expected_counts(
    word_counts_df: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute expected token counts per language (E-step). The result scales with the model, not the data."""
    broadcast_models = share(word_counts_df.sparkSession, models)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_models = broadcast_models.value
        totals = {}
        for batch in batches:
            lang_indices = pc.index_in(
                batch["lang"], pa.array(current_models.languages)
            ).to_numpy()
            for start, end in pairwise(run_offsets(lang_indices)):
                lang_index = lang_indices[start]
                word_counts = batch["uses"][start:end].to_numpy()
                log_probs = current_models.log_probs[:, lang_index].astype(float)
                for word_slice, lattice in current_models.lattices(
                    batch["word"][start:end]
                ):
                    totals[lang_index] = totals.get(
                        lang_index, 0
                    ) + lattice.expected_counts(log_probs, word_counts[word_slice])
        for lang_index, counts in totals.items():
            token_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": token_ids * len(current_models.languages) + lang_index,
                    "count": counts[token_ids],
                }
            )

    sparse_counts = (
        word_counts_df.mapInArrow(compute_partition_counts, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_models.destroy()
    counts = np.zeros(models.log_probs.shape)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return counts
