"""Public byte-level BPE vocabularies, in the ``tokenizers`` JSON format.

The vocabulary is read once where the job is planned and travels to the tasks as text, so worker machines need no
copy of the file.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

# The published split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_text(encoding="utf-8")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such files: printable Latin-1 characters stand for
    themselves, the other bytes, in order, for the characters from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


def shared(vocabulary: str) -> str:
    """The worker's first copy of the same text. Each task brings its own, and finding the merge rules by another copy
    compares the whole text every time."""
    return sys.intern(vocabulary)
