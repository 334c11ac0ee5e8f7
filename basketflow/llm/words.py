"""Word hashes of many texts at once, as numpy arrays.

A slice of an Arrow text column is one run of bytes; words are found and
hashed there without a Python loop. Words are runs of anything but ASCII white
space; hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """``hashes`` of all words in order; text i has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15


def _powers(count: int) -> np.ndarray:
    powers = np.full(max(count, 1), _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def words_of(texts: pa.Array, lower: bool) -> Words:
    """Words of each text; null texts have none. ``lower`` reads A-Z as a-z."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = inside[heads]
    letters = np.flatnonzero(inside)
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    begins = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    codes = (_LOWER_CODES if lower else _CODES)[data[letters]] * _powers(int(lengths.max()))[place]
    hashes = mixed(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, bounds))


def runs_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and where each starts."""
    total = len(words.hashes) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(total, np.uint64)
    for step in range(length):
        hashes *= np.uint64(_BASE)
        hashes += words.hashes[step:step + total]
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))[:total]
    starts = np.flatnonzero(np.arange(total) + length <= ends)
    return mixed(hashes[starts]), starts


def slices(batch: pa.RecordBatch | pa.Table, column: str, size: int = SLICE_BYTES) -> Iterator:
    """Cut a batch so that each part has about ``size`` bytes of text, one row at least."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def array_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def found_in(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted table has, and their places there."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[places] == values, places


def parts_for(text_bytes: int) -> int:
    """Bits of a hash that name its part, so that a part gets a few million runs at any corpus size."""
    return max(6, (max(text_bytes, 1) // 14_000_000).bit_length())


def short_key(hashes: np.ndarray, part_bits: int) -> np.ndarray:
    """The part and 48 bits more of each hash."""
    return hashes >> np.uint64(max(0, 16 - part_bits))


def pack48(values: np.ndarray) -> bytes:
    """The lower 48 bits of each value."""
    return values.astype("<u4").tobytes() + (values >> np.uint64(32)).astype("<u2").tobytes()


def unpack48(data: bytes) -> np.ndarray:
    count = len(data) // 6
    low = np.frombuffer(data, "<u4", count).astype(np.uint64)
    return low | np.frombuffer(data, "<u2", count, 4 * count).astype(np.uint64) << np.uint64(32)


def with_part(values: np.ndarray, part: int, part_bits: int) -> np.ndarray:
    """The ``short_key`` that unpacked values of a part had."""
    return values | np.uint64(part) << np.uint64(min(48, 64 - part_bits))


def groups_of(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)


def part_cuts(ordered: np.ndarray, part_bits: int) -> np.ndarray:
    """Where each part begins, and the last ends, in sorted hashes."""
    return np.searchsorted(ordered >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1, dtype=np.uint64))
