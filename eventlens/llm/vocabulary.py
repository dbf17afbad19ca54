"""Reads byte-level vocabularies: one base64 token and its rank per line."""

from __future__ import annotations

import base64
import os

# Splits a text into the stretches that are encoded separately; the rank files were made with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
