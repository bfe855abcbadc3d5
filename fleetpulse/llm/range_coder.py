"""A range coder for token ids whose odds come from mixed predictions.

Ids are coded in blocks that share nothing, so each can be read alone and a
damaged one costs no other. All blocks of a call advance together, one id a
step, as lanes of NumPy arrays.

Three models predict each id from the ids before it in its block. The order-2
and order-1 models remember which id followed the same two or one ids last
time, and how often they were right in a row. The order-0 model counts the
lengths of ids in bits; short ids are common words. The id's share of the range
is a mixture: each remembered id gets a share that follows how often such
predictions came true in this block, two equal predictions add theirs up, and the
order-0 model divides what is left.
"""

from __future__ import annotations

import zlib

import numpy as np

U64 = np.uint64
LENGTHS = 17  # an id below 2**16 has 0 to 16 bits
_SLOTS = 256  # remembered contexts per model and block
_RENEW = 64  # ids between two updates of the shares
_MOST = 7  # longest run of successes that counts
_IDS = np.arange(1 << 16)
_LENGTH = np.ceil(np.log2(_IDS + 1)).astype(np.int64)
_FIRST = np.r_[0, 1 << np.arange(16)]  # smallest id of each length
_BITS = np.maximum(np.arange(LENGTHS) - 1, 0)  # bits that tell ids of one length apart
_WORD = U64(0xFFFFFFFF)


class _Lanes:
    """What coder and decoder know about each block before its next id."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        # Per model and context the expected id and, above it, its run of successes.
        self.after = np.zeros((2, lanes * _SLOTS), np.int64)
        self.right = np.full((2, lanes * (_MOST + 1)), 1.0)
        self.tried = np.full((2, lanes * (_MOST + 1)), 10.0)
        self.seen = np.ones(lanes * LENGTHS)
        self.previous, self.context = np.zeros((2, lanes), np.int64)
        self.levels, self.hits = np.zeros((2, 2, _RENEW, lanes), np.int64)
        self.lengths = np.zeros((_RENEW, lanes), np.int64)
        self.step = 0
        self.low, self.range = np.zeros(lanes, U64), np.full(lanes, ~U64(0))

    def _renew(self) -> None:
        """Set all shares anew from what the blocks have shown so far."""
        lanes, spread = len(self.lane), np.arange(len(self.lane)) * LENGTHS
        if self.step:
            for model in range(2):
                levels = self.levels[model].ravel()
                self.tried[model] += np.bincount(levels, minlength=len(self.tried[model]))
                self.right[model] += np.bincount(levels, self.hits[model].ravel(), len(self.tried[model]))
            self.seen += np.bincount((self.lengths + spread).ravel(), minlength=len(self.seen))
        # Parts of 2**16 for the remembered ids, at most 31,000 each.
        self.odds = (16 + 30984 * self.right / self.tried).astype(np.int64)
        # Parts of 256 for each length in what is left.
        seen = self.seen.reshape(lanes, LENGTHS)
        parts = 1 + (seen * (256 - LENGTHS) / seen.sum(axis=1, keepdims=True)).astype(np.int64)
        parts[self.lane, seen.argmax(axis=1)] += 256 - parts.sum(axis=1)
        before = np.cumsum(parts, axis=1) - parts
        self.parts = ((before << 16) | parts).ravel()
        self.length_at = np.repeat(np.tile(np.arange(LENGTHS), lanes), parts.ravel())

    def predict(self) -> None:
        """Set the expected ids and their parts of 2**16."""
        turn = self.step % _RENEW
        if not turn:
            self._renew()
        self.places = [self.lane * _SLOTS + (x & (_SLOTS - 1)) for x in (self.context, self.previous)]
        found = [model[place] for model, place in zip(self.after, self.places)]
        self.expected = [x & 0xFFFF for x in found]
        self.runs = [x >> 16 for x in found]
        for model, run in enumerate(self.runs):
            np.add(self.lane * (_MOST + 1), run, out=self.levels[model, turn])
        self.chance = [self.odds[model][self.levels[model, turn]] for model in range(2)]
        self.known = self.chance[0] + self.chance[1]
        self.left = ((1 << 16) - self.known) >> 8

    def choose(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start and size of the id's part of 2**16, and the bits that remain to be
        told. ``first`` and ``second`` say whose expectation is right."""
        parts = self.parts[self.lane * LENGTHS + length]
        start = self.known + self.left * (parts >> 16)
        size, bits = self.left * (parts & 0xFFFF), _BITS[length]
        np.copyto(start, self.chance[0], where=second)
        np.copyto(size, self.chance[1], where=second)
        start[first] = 0
        np.copyto(size, self.chance[0] + self.chance[1] * second, where=first)
        bits[first | second] = 0
        return start.view(U64), size.view(U64), bits.view(U64)

    def narrow(self, start: np.ndarray, size: np.ndarray, extra: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Go on with part ``start``, ``size`` of the range and part ``extra`` of
        2**``bits`` of that. Returns the lanes whose next 32 bits are settled, which
        are then in ``settled``. A range across a carry is cut off there."""
        unit = self.range >> U64(16)
        self.range = (unit * size) >> bits
        self.low += unit * start + self.range * extra
        short = np.flatnonzero(self.range <= _WORD)
        low, width = self.low[short], self.range[short]
        self.range[short] = np.minimum(width, U64(1 << 32) - (low & _WORD)) << U64(32)
        self.low[short] = low << U64(32)
        self.settled = low >> U64(32)
        return short

    def learn(self, ids: np.ndarray, hits: list[np.ndarray], length: np.ndarray) -> None:
        turn = self.step % _RENEW
        self.lengths[turn] = length
        for model, hit in enumerate(hits):
            self.hits[model, turn] = hit
            self.after[model][self.places[model]] = ids | ((np.minimum(self.runs[model] + 1, _MOST) * hit) << 16)
        self.context = self.previous * 40503 + ids * 7
        self.previous = ids
        self.step += 1


def encode(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code each row of ``ids`` (below 2**16) as one block; row ``i`` counts up to
    ``sizes[i]``. A block starts with the checksum of its ids."""
    count, steps = ids.shape
    lanes = _Lanes(count)
    out, used = np.zeros((count, steps + 4), np.uint32), np.zeros(count, np.int64)
    columns = np.ascontiguousarray(ids.T, np.int64)
    for step, now in enumerate(columns):
        lanes.predict()
        hits = [x == now for x in lanes.expected]
        length = _LENGTH[now]
        start, size, bits = lanes.choose(*hits, length)
        extra = (now - _FIRST[length]) * (bits > 0)
        short = lanes.narrow(start, size, extra.view(U64), bits)
        out[short, used[short]] = lanes.settled
        used[short] += sizes[short] > step
        lanes.learn(now, hits, length)
        ends = np.flatnonzero(sizes == step + 1) if step + 1 == steps or step + 1 in sizes else ()
        if len(ends):  # any number in the range will do; take its start
            out[ends, used[ends]] = lanes.low[ends] >> U64(32)
            out[ends, used[ends] + 1] = lanes.low[ends] & _WORD
            used[ends] += 2
    wide = ids.astype("<u4")
    return [
        zlib.crc32(wide[i, : sizes[i]]).to_bytes(4, "little") + out[i, : used[i]].astype("<u4").tobytes()
        for i in range(count)
    ]


def decode(blocks: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Read blocks back; row ``i`` holds ``sizes[i]`` ids, then zeros. A block whose
    ids don't match its checksum raises ``ValueError``."""
    count, steps = len(blocks), int(sizes.max(initial=0))
    lanes = _Lanes(count)
    words = np.zeros((count, max(map(len, blocks)) // 4 + steps + 4), np.uint32)
    for i, block in enumerate(blocks):
        words[i, : len(block) // 4 - 1] = np.frombuffer(block, "<u4", offset=4)
    code = (words[:, 0].astype(U64) << U64(32)) | words[:, 1]
    used = np.full(count, 2)
    ids = np.zeros((steps, count), np.uint32)
    for step in range(steps):
        lanes.predict()
        offset, unit = code - lanes.low, lanes.range >> U64(16)
        part = np.minimum(offset // unit, U64(0xFFFF)).view(np.int64)
        known = part < lanes.known
        same = lanes.expected[0] == lanes.expected[1]
        first = known & (same | (part < lanes.chance[0]))
        second = known & (same | ~first)
        place = np.minimum(np.maximum(part - lanes.known, 0) // lanes.left, 255)
        length = lanes.length_at[lanes.lane * 256 + place]
        start, size, bits = lanes.choose(first, second, length)
        inner = np.maximum((unit * size) >> bits, U64(1))
        extra = np.minimum((offset - unit * start) // inner, (U64(1) << bits) - U64(1))
        now = _FIRST[length] + extra.view(np.int64)
        np.copyto(now, lanes.expected[1], where=second)
        np.copyto(now, lanes.expected[0], where=first)
        hits = [x == now for x in lanes.expected]
        short = lanes.narrow(start, size, extra, bits)
        code[short] = (code[short] << U64(32)) | words[short, used[short]]
        used[short] += 1
        ids[step] = now
        lanes.learn(now, hits, _LENGTH[now])
    found = np.where(np.arange(steps) < sizes[:, None], ids.T, 0).astype(np.uint32)
    for row, block, size in zip(found, blocks, sizes):
        if zlib.crc32(row[:size].astype("<u4")) != int.from_bytes(block[:4], "little"):
            raise ValueError("token block is damaged")
    return found
