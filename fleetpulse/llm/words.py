"""Vectorized word arrays over Arrow text columns.

Texts stay UTF-8 bytes: a batch of documents becomes one byte array with the
bounds of its words, and words or runs of words become 64-bit hashes, so tasks
work on NumPy arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_MIX_A, _MIX_B = U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15

# Byte classes: white space splits words; or all ASCII but letters and digits does.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of several texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no piece holds more than ``most`` bytes of text,
    but for single longer texts, which come alone."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        total, start = np.cumsum(size), 0
        while start < len(size):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array, splits: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    base, end = int(offsets[0]), int(offsets[-1])
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[base:end] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - base
    if lower:
        data = LOWER[data]
    inside = ~splits[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = ~inside
    after[offsets] = True
    ends = np.flatnonzero(inside & after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs."""
    x = (x ^ (x >> U64(30))) * _MIX_A
    x = (x ^ (x >> U64(27))) * _MIX_B
    return x ^ (x >> U64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    length = words.ends - words.starts
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U64)
    out = mix(length.astype(U64) + U64(_STEP))
    at, left, active = words.starts.copy(), length.copy(), np.arange(len(length))
    while len(active):
        lane = lanes[at] & keep[np.minimum(left, 8)]
        out[active] = mix(out[active] ^ lane) + U64(_STEP)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values, built by doubling."""
    if len(hashes) < length:
        return np.zeros(0, U64)
    out, covered, size = np.zeros(len(hashes), U64), 0, 1
    level = hashes
    while True:
        if length & size:
            shifted = level[covered : covered + len(out)]
            out = mix(out[: len(shifted)] + U64(_STEP)) + shifted
            covered += size
        if 2 * size > length:
            break
        level = mix(level[: len(level) - size] * U64(3) + U64(size)) + level[size:]
        size *= 2
    return out[: len(hashes) - length + 1]


def sliding(values: np.ndarray, length: int, of: np.ufunc) -> np.ndarray:
    """Minimum or maximum (``of``) of each run of ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    size = 1
    while 2 * size <= length:
        values = of(values[: len(values) - size], values[size:])
        size *= 2
    rest = length - size
    return of(values[: len(values) - rest], values[rest:]) if rest else values


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, least: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of at least ``least`` rows
    (the last may be smaller) that never split a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        rows = table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text as its words where ``keep`` is true, with one space between them."""
    starts, ends, rows = words.starts[keep], words.ends[keep], words.rows()[keep]
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    size = ends - starts + ~last
    after = np.cumsum(size)
    source = np.repeat(starts - after + size, size) + np.arange(int(size.sum()))
    data = words.data[np.minimum(source, max(0, len(words.data) - 1))]
    data[after[~last] - 1] = 0x20
    texts = len(words.first) - 1
    offsets = np.zeros(texts + 1, np.int64)
    np.add.at(offsets, rows + 1, size)
    buffers = [None, pa.py_buffer(np.cumsum(offsets).tobytes()), pa.py_buffer(data.tobytes())]
    return pa.LargeStringArray.from_buffers(texts, buffers[1], buffers[2]).cast(pa.string())
