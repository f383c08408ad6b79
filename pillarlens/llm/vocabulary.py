"""Byte-level BPE vocabularies in the JSON format of the tokenizers library, and exact encoding of whole texts.

Text is split at single spaces between other characters, where this kind of vocabulary never joins two tokens. Each
word is then encoded once per worker and found in a cache after that, so long corpora cost a lookup per word.
"""

from __future__ import annotations

import json
import os
import re

import tiktoken

PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_FILE = "byte_bpe_50k.json"


def vocabulary_path(path: str | None = None) -> str:
    """path, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content, read on the driver and sent to workers, which may not have the file."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        return f.read()


def _byte_of_char() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes text as the tokenizers library does for a byte-level BPE file without added begin or end tokens."""

    def __init__(self, content: str):
        spec = json.loads(content)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        table = _byte_of_char()
        ranks = {bytes(map(table.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._bpe = tiktoken.Encoding("bpe", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        self.special = special
        self._specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.ids = ranks
        self.tokens = list(ranks)

    def ordinary(self, text: str) -> list[int]:
        return self._bpe.encode_ordinary(text)

    def parts(self, text: str) -> list[str]:
        """text cut at special tokens, which stay as parts of their own."""
        return [p for p in self._specials.split(text) if p] if self._specials else [text]


def joins_next(word: str) -> bool:
    """Whether the spaces around a word may belong to a longer run of white space, so that it can't be encoded alone."""
    return not word or word[0].isspace() or word[-1].isspace()


class WordCache(dict):
    """Value of each word seen by this worker, computed on first use. It starts anew when it holds `limit` words.

    The value is None for a word that can't be encoded alone; its text is then encoded whole."""

    def __init__(self, compute, limit: int = 800_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word: str):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = None if joins_next(word) else self._compute(word)
        return value
