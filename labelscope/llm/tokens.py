"""Byte-level BPE token ids of texts from a public vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# How the vocabulary's tokeniser cuts a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# ``tiktoken`` fails on runs of white space of a million characters.
LONG_SPACE = re.compile(r"(?<!\s)\s{900000}")


def vocabulary_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The given file, or the named one in the folder of TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabulary files use for bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """The tokeniser of a byte-level ``.json`` vocabulary, loaded once in each worker.

    The vocabulary's ids are its merge ranks, so the ranks alone define it.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    of = _byte_of()
    ranks = {bytes(of[c] for c in t): n for t, n in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(path: str):
    """The same tokeniser from ``tokenizers``: slower, but without a limit on white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a text; special tokens' strings inside it get their own ids. Null: none."""
    if text and LONG_SPACE.search(text):
        return np.array(_patient_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return encoder(path).encode_to_numpy(text or "", allowed_special="all")
