"""Words of whole Arrow batches as 64-bit hashes, computed without a Python loop over words.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased unless told otherwise.
Equal words always have equal hashes; different words share one with a chance near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_rng = np.random.Generator(np.random.PCG64(20_231))
_BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[list(WHITE_SPACE)] = 0
_EXACT_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IN_WORD = _BYTE_VALUE != 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `limit` bytes; a longer text is a run alone.

    Yields first row, row after the last, the run's bytes and its row offsets (one more than rows).
    NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in `data`, and for each row the index of its first word (one more than rows)."""
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in `data`, and for each row the index of its first word (one more than rows)."""
    starts, _, rows = word_spans(data, offsets)
    return span_hashes(data, starts, fold_case), rows


def span_hashes(data: np.ndarray, starts: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hashes of the words that begin at `starts`, which are all words of `data`."""
    values = _BYTE_VALUE if fold_case else _EXACT_VALUE
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[data[starts[0] :]] * powers[place], starts - starts[0]))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the `n` words that begin at each position; positions run up to len(words) - n."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = mix(total * _STEP + words[k : k + size] + np.uint64(k + 1))
    return total


def rows_of(rows: np.ndarray) -> np.ndarray:
    """The row number of every word, from the index of each row's first word."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))
