"""Helpers for public tokenizer files, which are read once on the driver and broadcast to the executors."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern for byte-level BPE. Merges never cross piece boundaries.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a mapping from token to rank."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
