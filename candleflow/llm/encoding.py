"""Token ids and token counts of whole texts, through caches that a Python worker keeps between tasks."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import regex
from tokenizers import Tokenizer

CACHE_ENTRIES = 900_000
MARKED = re.compile(rb"([A-Za-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]+)")
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b if b in prints else 256 + sum(c not in prints for c in range(b)) for b in range(256)}


BYTE_CHARACTERS = _byte_characters()


def as_bytes_are_written(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class _Cache(dict):
    """Values of `make`, kept until there are CACHE_ENTRIES of them; then it starts afresh."""

    def __init__(self, make, always=()):
        super().__init__(always)
        self.make, self.always = make, always

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES + len(self.always):
            self.clear()
            self.update(self.always)
        value = self[key] = self.make(key)
        return value


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Token ids for a tokenizer that ignores case and white space and splits letters from marks."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        model = tokenizer.model

        def encode(word: bytes) -> bytes:
            # Marks after a word never join its tokens, so a word is encoded once for all marks that follow it.
            if (parts := MARKED.fullmatch(word)) and parts[1].decode().lower().isalpha():
                return self._ids[parts[1]] + self._ids[parts[2]]
            text = word.decode()
            # A word of Latin letters is one piece already and needs only the merges.
            if max(text) < "\u0250" and (small := text.lower()).isalpha():
                ids = [token.id for token in model.tokenize(as_bytes_are_written(small))]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)

        self._ids = _Cache(encode)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Bytes split at ASCII white space only."""
        data = (text or "").encode()
        # Special tokens are told apart by case, and all have this mark.
        return b"".join(map(self._ids.__getitem__, (data if b"<|" in data else data.lower()).split()))


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class LengthTable:
    """Token counts for a byte-level tokenizer: frequent pre-tokens from a table, others encoded once per worker."""

    def __init__(self, path: str, frequent: dict[str, int]):
        tokenizer = load_tokenizer(path)
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._split = regex.compile("|".join(map(regex.escape, self._special))) if self._special else None
        model = tokenizer.model
        self._pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self._lengths = _Cache(lambda piece: len(model.tokenize(as_bytes_are_written(piece))), frequent)

    def count(self, text: str | None) -> int:
        """Tokens of the text; a special token's string counts as that one token."""
        text = text or ""
        if any(s in text for s in self._special):
            parts = self._split.split(text)
            return len(parts) - 1 + sum(map(self._count, parts))
        return self._count(text)

    def _count(self, text: str) -> int:
        return sum(map(self._lengths.__getitem__, self._pieces(text)))


_length_tables: dict[str, LengthTable] = {}


def length_table(path: str, frequent, name: str) -> LengthTable:
    """The worker's table for a broadcast variable of frequent pre-token lengths, with what earlier tasks cached.

    `name` tells the tables of different corpora apart.
    """
    if name not in _length_tables:
        _length_tables.clear()
        _length_tables[name] = LengthTable(path, frequent.value)
    return _length_tables[name]
