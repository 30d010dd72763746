"""Words and word-window fingerprints of whole texts, computed for many texts at once.

A word is a run of bytes other than space and the ASCII controls tab to carriage return.
Texts are processed as the concatenated UTF-8 bytes that Arrow already holds, in chunks of
whole texts, so memory is bounded by the chunk size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= CHUNK_BYTES + 1:
            _powers[name] = table
    return table


@dataclass
class Words:
    """Words of a run of rows: ``first[i]:first[i + 1]`` are those of row ``row + i``."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def owners(self) -> np.ndarray:
        """For each word, the index of its text within this chunk."""
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit fingerprint for each word; ``lower`` folds A-Z first."""
        codes = (_BYTE_CODE[_LOWER] if lower else _BYTE_CODE)[self.data]
        size = len(codes) + 1
        codes *= _power_table("up", _BASE, size)[: len(codes)]
        total = np.zeros(size, dtype=np.uint64)
        np.cumsum(codes, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * _power_table("down", _BASE_INVERSE, size)[self.starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string array; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def word_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES, separators: np.ndarray = _SPACE) -> Iterator[Words]:
    """Split the column into runs of whole texts of about ``chunk_bytes`` and find their words.

    ``separators`` says for each byte whether it ends a word.
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        own, bounds = data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        space = np.ones(len(own) + 1, dtype=bool)
        np.take(separators, own, out=space[:-1])
        begin = np.ones(len(own) + 1, dtype=bool)
        begin[1:] = space[:-1]
        begin[bounds] = True
        starts = np.flatnonzero(begin & ~space)
        ends = np.flatnonzero(~space[:-1] & (space[1:] | begin_of_text(bounds, len(own))[1:])) + 1
        yield Words(row, own, starts, ends, np.searchsorted(starts, bounds))
        row = stop


def begin_of_text(bounds: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size + 1, dtype=bool)
    marks[bounds] = True
    return marks


def window_hashes(words: np.ndarray, length: int, seed: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Fingerprints of all runs of ``length`` consecutive values, built by doubling.

    Runs over the ends of texts are included; callers mask them out.
    """
    factor, span = seed | 1, 1
    power, done, result, result_power = words, 0, None, 1
    remaining = length
    while remaining:
        if remaining & 1:
            tail = power[done:] if done else power
            if result is None:
                result = tail.copy()
            else:
                size = max(0, len(words) - done - span + 1)
                result = result[:size] * np.uint64(factor_power(seed | 1, span)) + power[done: done + size]
            done += span
        remaining >>= 1
        if remaining:
            size = max(0, len(power) - span)
            power = power[:size] * np.uint64(factor) + power[span: span + size]
            factor = factor * factor % 2**64
            span *= 2
    return mix(result)


def factor_power(base: int, exponent: int) -> int:
    return pow(base, exponent, 2**64)


def full_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that lie inside one text."""
    total = int(first[-1])
    if total < length:
        return np.zeros(0, dtype=np.int64)
    inside = np.ones(total, dtype=bool)
    counts = np.diff(first)
    last = np.minimum(counts, length - 1)
    ends = np.repeat(first[1:], last)
    within = np.arange(len(ends)) - np.repeat(np.cumsum(last) - last, last)
    inside[ends - 1 - within] = False
    return np.flatnonzero(inside)
