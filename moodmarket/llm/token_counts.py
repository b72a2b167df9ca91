"""Exact token counts for every prefix of a text under a byte-level BPE tokenizer.

Truncating a text changes how its end is tokenized, so prefix counts cannot be derived from the tokens of the full
text, and a longer prefix may even have fewer tokens. However, dropping the last token of a BPE encoding gives the
encoding of the remaining text. A single pass can therefore find the last token of each prefix, and
`count[i] = count[i - length of that token] + 1`.

`prefix_token_counts` returns these counts as a column that can be persisted. The other column functions use it to
answer token budget and truncation queries in plain SQL, without a tokenizer.
"""

import json
import re
from array import array
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from moodmarket.llm.arrays import lengths_to_offsets
from moodmarket.llm.batches import make_list_array, share, make_text_udf
from moodmarket.llm.vocabularies import PIECE_PATTERN, get_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_REGEX = regex.compile(PIECE_PATTERN)
# Truncation changes pre-tokenization in two cases: trailing whitespace stays one piece, and these contractions split.
_WHITESPACE_RUN_REGEX = regex.compile(r"\s\s+")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_MAX_CACHE_SIZE = 1 << 19
_NUM_BYTE_TOKENS = 256


def count_tokens(
    docs: DataFrame, limit: int = 512, tokenizer: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, and longest prefix within the token limit.

    The prefix is `fit_text`, with `fit_chars` characters and `fit_tokens` tokens. `prefix_tokens` holds the output of
    `prefix_token_counts`. Null texts are treated as empty and have no tokens. Texts are counted in full. Rows are
    processed independently, so null or duplicate ids and duplicate rows pass through, and empty input gives an empty
    result.
    """
    prefix_counts = F.col("prefix_tokens")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with_counts = texts.withColumn(
        "prefix_tokens", prefix_token_counts(docs.sparkSession, "text", tokenizer)
    )
    return with_counts.withColumn(
        "fit_chars", longest_prefix_within(prefix_counts, limit)
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        total_tokens(prefix_counts).alias("n_tokens"),
        (total_tokens(prefix_counts) > limit).alias("over_limit"),
        "fit_chars",
        tokens_in_prefix(prefix_counts, F.col("fit_chars")).alias("fit_tokens"),
        F.left("text", F.col("fit_chars").cast("int")).alias("fit_text"),
        prefix_counts,
    )


def prefix_token_counts(
    spark: SparkSession, text: Column | str, tokenizer: str | None = None
) -> Column:
    """Return an array column whose element i (zero-based) is the token count of the text's first i characters.

    `tokenizer` is the path to a byte-level BPE file for the `tokenizers` library. As in that library, a special token's
    string counts as one token. No tokens are added at either end.
    """
    counter = share(
        spark, PrefixCounter(tokenizer or get_tokenizer_path(DEFAULT_TOKENIZER))
    )

    def count_batch(texts: pa.Array) -> pa.ListArray:
        counts = [counter.value.prefix_counts(text) for text in texts.to_pylist()]
        return make_list_array(
            np.concatenate(counts),
            lengths_to_offsets(np.array([len(row) for row in counts])),
        )

    return make_text_udf(count_batch, "array<int>")(text)


def total_tokens(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1).cast("bigint")


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the full text if it is shorter."""
    return F.get(
        prefix_counts, F.least(F.lit(n_chars), F.size(prefix_counts) - 1).cast("int")
    ).cast("bigint")


def longest_prefix_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens, or null for a negative budget."""
    position_from_end = F.array_position(
        F.reverse(F.transform(prefix_counts, lambda count: count <= budget)), True
    )
    return F.when(
        F.lit(budget) >= 0,
        F.size(prefix_counts)
        - F.when(total_tokens(prefix_counts) <= budget, 1).otherwise(position_from_end),
    )


class PrefixCounter(dict):
    """Compute prefix token counts by dynamic programming. The dict caches each piece's per-character count deltas.

    Token ids follow merge rank: the 256 byte tokens come first, followed by the merges in order.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        token_ids = {character: byte for byte, character in enumerate(_byte_alphabet())}
        self.lengths = [1] * _NUM_BYTE_TOKENS
        self.right_parts = [-1] * _NUM_BYTE_TOKENS
        self.merges_onto = [
            {} for _ in range(_NUM_BYTE_TOKENS + len(config["model"]["merges"]))
        ]
        for token, merge in enumerate(config["model"]["merges"], _NUM_BYTE_TOKENS):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token_ids[left + right] = self.merges_onto[token_ids[right]][
                token_ids[left]
            ] = token
            self.lengths.append(len(left + right))
            self.right_parts.append(token_ids[right])
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self.special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of `text[:i]` for each i from 0 to `len(text)`, inclusive."""
        *parts, tail = self.special.split(text)
        segment_counts, running_total = [], 0
        for ordinary, special in zip(parts[::2], parts[1::2], strict=True):
            # An incomplete special token is tokenized as ordinary text.
            segment_counts.append(
                running_total + self._ordinary_counts(ordinary + special[:-1])
            )
            running_total = segment_counts[-1][len(ordinary)] + 1
        return np.concatenate(
            [*segment_counts, running_total + self._ordinary_counts(tail)]
        )

    def _ordinary_counts(self, text: str) -> np.ndarray:
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(
            np.frombuffer(
                b"".join(map(self.__getitem__, _pretokenize(text))), np.int16
            ),
            out=counts[1:],
        )
        for run in _WHITESPACE_RUN_REGEX.finditer(text):
            counts[run.end()] = counts[run.start()] + sum(array("h", self[run[0]]))
        return counts

    def __missing__(self, piece: str) -> bytes:
        counts = self._byte_counts(piece.encode())
        if piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        if not piece.isascii():
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        deltas = self[piece] = array(
            "h", [current - previous for previous, current in pairwise(counts)]
        ).tobytes()
        return deltas

    def _byte_counts(self, piece: bytes) -> list[int]:
        """Return the token count of each byte prefix of one piece.

        Each new byte is repeatedly merged with its left neighbor. The candidates are the last token of the preceding
        prefix, its right child in the merge tree, that token's right child, and so on. The lowest-ranked candidate
        is chosen among those not already consumed by an earlier merge.
        """
        lengths = self.lengths
        right_children = self.right_parts
        merges_by_right = self.merges_onto
        sentinel_rank = len(lengths)
        last_tokens, counts = [-1], [0]
        for merged_token in piece:
            token = -1
            while merged_token != token:
                token = merged_token
                merges = merges_by_right[merged_token]
                neighbor = last_tokens[-lengths[token]]
                consumed_rank = sentinel_rank
                while neighbor >= 0:
                    if neighbor in merges and merges[neighbor] < consumed_rank:
                        merged_token = merges[neighbor]
                    neighbor, consumed_rank = right_children[neighbor], neighbor
            counts.append(counts[-lengths[token]] + 1)
            last_tokens.append(token)
        return counts


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces.

    Regex engines support different Unicode versions, so texts with rare characters fall back to the library's own,
    slower pre-tokenizer.
    """
    if text.isascii() or text.replace("\n", " ").isprintable():
        return _PIECE_REGEX.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _require_plain_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    changes_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    )
    changes_merges = any(
        model.get(option)
        for option in ("dropout", "ignore_merges", "end_of_word_suffix")
    )
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or changes_text
        or changes_merges
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _byte_alphabet() -> list[str]:
    """Map each byte to its character in a tokenizer file: itself if visible, otherwise the next unused from U+0100."""
    fallback_chars = map(chr, range(_NUM_BYTE_TOKENS, 2 * _NUM_BYTE_TOKENS))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(_NUM_BYTE_TOKENS))
    ]
