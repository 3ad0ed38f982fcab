"""Vectorized word and shingle hashes of whole Arrow string columns.

A word is a maximal run of bytes that are not separators. All separators are ASCII, so cutting
the UTF-8 bytes cuts the text at the same places. Upper-case ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # text hashed at once; a longer text is hashed alone


def byte_classes(separators: bytes) -> np.ndarray:
    """Byte -> hashed value: 0 for separators, the lower-cased byte plus 1 otherwise."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


SPACE_SEPARATED = byte_classes(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)))

_MIX_A, _MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX_A
    h = (h ^ (h >> np.uint64(29))) * _MIX_B
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets into them); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk_bytes, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first byte and end of every word, and the number of words of each row."""
    values = classes[data]
    inside = values != 0
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    after_gap = np.ones(len(data), dtype=bool)
    after_gap[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (after_gap | cut[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, np.zeros(len(offsets) - 1, np.int64)
    before_gap = np.ones(len(data), dtype=bool)
    before_gap[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (before_gap | cut[1:])) + 1
    letters = np.flatnonzero(inside)
    lengths = ends - starts
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    sums = np.add.reduceat(values[letters] * powers[place], np.cumsum(lengths) - lengths)
    counts = np.diff(np.searchsorted(starts, offsets))
    return mixed(sums), starts, ends, counts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + n] * _POWERS[i]
    return mixed(total)


def shingle_sets(column: pa.Array, size: int, classes: np.ndarray = SPACE_SEPARATED) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer words has its whole word
    sequence as its only shingle; a text without words has none."""
    for _, data, offsets in text_chunks(column):
        words, _, _, counts = hashed_words(data, offsets, classes)
        shingles = shingle_hashes(words, size)
        at = 0
        for n in counts.tolist():
            if n >= size:
                yield np.unique(shingles[at : at + n - size + 1])
            else:
                yield shingle_hashes(words[at : at + n], n) if n else np.zeros(0, np.uint64)
            at += n


def row_slices(column: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Consecutive row ranges of about ``slice_bytes`` of text each, at least one row long."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + slice_bytes, side="right")))
        yield slice(first, last)
        first = last
