"""Documents as files of token ids, written and read back by Spark.

A token file is a Parquet table of segments. Each row holds the ids of several
whole documents in ascending ``doc_id`` order, coded in blocks by
``range_coder``, with the ``doc_id`` and length of each document. ``part`` and
``segment`` number the rows in order, so the place of every id in the whole
corpus follows from the lengths alone.

Texts are split at white space and ASCII punctuation, where the tokenizer
splits as well, and each task has the tokenizer encode only words that its
process hasn't met yet.

Null texts count as empty and give one end id. Documents without ``doc_id``
come first; repeated ids stand next to each other. Other columns are ignored.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import range_coder
from fleetpulse.llm.words import LOWER, U64, Words, pieces, word_hashes
from fleetpulse.session import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 2048
SEGMENT_IDS = 2 << 20  # a segment ends with the document that fills it

SEGMENTS = (
    "part int, segment int, doc_ids array<bigint>, n_tokens array<bigint>, total bigint, "
    "last_size int, blocks array<binary>"
)
_SPACE, _LETTER, _SIGN, _OTHER = range(4)

# Signs that always stand alone beside a letter or digit. Not among them are the
# apostrophe, which begins endings like 's, and the signs of special tokens.
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = _SIGN


def _units(texts: pa.Array) -> Words:
    """Parts of each text that the tokenizer encodes without regard to their neighbours."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if b"<|" not in data.tobytes():  # special tokens keep their case
        data = LOWER[data]
    kind = _KIND[data]
    cut = np.ones(len(data) + 1, bool)
    before, after = kind[:-1], kind[1:]
    cut[1:-1] = (before == _SPACE) | (after == _SPACE) | (before + after == _LETTER + _SIGN) & (before != after)
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    filled = kind[edges[:-1]] != _SPACE
    starts, ends = edges[:-1][filled], edges[1:][filled]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


class WordCodes:
    """Token ids of the words met so far, found by 64-bit hashes of the words.

    Beyond ``most`` words it starts afresh; one call's words always fit."""

    def __init__(self, path: str, most: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        self._clear(most)

    def _clear(self, room: int) -> None:
        self.mask = (1 << (2 * room).bit_length()) - 1
        self.keys, self.slots = np.zeros(self.mask + 1, U64), np.full(self.mask + 1, -1, np.int32)
        self.count, self.first = 0, np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 if unknown."""
        place = (hashes & U64(self.mask)).astype(np.int64)
        found = self.slots[place]
        open_ = np.flatnonzero((found >= 0) & (self.keys[place] != hashes))
        while len(open_):
            place[open_] = (place[open_] + 1) & self.mask
            found[open_] = self.slots[place[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[place[open_]] != hashes[open_])]
        return found

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        codes = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        flat = np.fromiter((x for code in codes for x in code), np.uint16, int(sizes.sum()))
        self.first = np.r_[self.first, self.first[-1] + np.cumsum(sizes)]
        self.ids = np.r_[self.ids, flat]
        number = self.count + np.arange(len(words), dtype=np.int32)
        self.count += len(words)
        place = (hashes & U64(self.mask)).astype(np.int64)
        left = np.arange(len(words))
        while len(left):
            free = left[self.slots[place[left]] < 0]
            self.slots[place[free]] = number[free]  # of several, the last one stays
            done = free[self.slots[place[free]] == number[free]]
            self.keys[place[done]] = hashes[done]
            left = left[self.slots[place[left]] != number[left]]
            place[left] = (place[left] + 1) & self.mask

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``END_ID`` after it, and how many each has."""
        words = _units(texts)
        hashes = word_hashes(words)
        found = self._find(hashes)
        if (found < 0).any():
            if self.count + np.count_nonzero(found < 0) > self.most:
                self._clear(max(self.most, len(found)))
                found[:] = -1
            new, at = np.unique(hashes[found < 0], return_index=True)
            at = np.flatnonzero(found < 0)[at]
            raw = words.data.tobytes()
            ends = words.ends[at].tolist()
            written = [raw[s:e].decode() for s, e in zip(words.starts[at].tolist(), ends)]
            self._add(new, written)
            found = self._find(hashes)
        sizes = (self.first[1:] - self.first[:-1])[found]
        after = np.cumsum(sizes)
        source = np.repeat(self.first[found] - after + sizes, sizes) + np.arange(int(sizes.sum()))
        ends = np.r_[0, after][words.first[1:]]
        return np.insert(self.ids[source], ends, END_ID), np.diff(ends, prepend=0) + 1


@functools.cache
def known_words(path: str) -> WordCodes:
    """The words met by all tasks of this worker process."""
    return WordCodes(path)


def _segment(part: int, number: int, doc_ids: list, sizes: list[int], ids: np.ndarray) -> dict:
    count = -(-len(ids) // BLOCK_IDS)
    last = len(ids) - (count - 1) * BLOCK_IDS
    rows = np.zeros(count * BLOCK_IDS, np.uint16)
    rows[: len(ids)] = ids
    rows, filled = rows.reshape(count, BLOCK_IDS), np.r_[np.full(count - 1, BLOCK_IDS), last]
    blocks = []
    for at in range(0, count, 2048):
        blocks += range_coder.encode(rows[at : at + 2048], filled[at : at + 2048])
    return {
        "part": part, "segment": number, "doc_ids": doc_ids, "n_tokens": sizes,
        "total": len(ids), "last_size": last, "blocks": blocks,
    }


def write_token_file(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write ``documents`` (``doc_id``, ``text``) as a token file at ``path``.
    ``tokenizer`` is the path of a vocabulary file that every task can read."""
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("part", F.spark_partition_id())
    schema = pa.schema(
        [
            ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())), ("total", pa.int64()), ("last_size", pa.int32()),
            ("blocks", pa.list_(pa.binary())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(tokenizer)
        doc_ids, sizes, held, part, number = [], [], [], 0, 0

        def written() -> pa.RecordBatch:
            row = _segment(part, number, doc_ids, sizes, np.concatenate(held))
            return pa.RecordBatch.from_pylist([row], schema)

        for piece in pieces(batches, most=2 << 20):
            part = piece["part"][0].as_py()
            ids, counts = known.encode(piece["text"])
            doc_ids += piece["doc_id"].to_pylist()
            sizes += counts.tolist()
            held.append(ids)
            if sum(map(len, held)) >= SEGMENT_IDS:
                yield written()
                doc_ids, sizes, held, number = [], [], [], number + 1
        if held:
            yield written()

    rows.mapInArrow(run, SEGMENTS).write.option("compression", "none").parquet(path)


def decode_segment(blocks: list[bytes], last_size: int) -> np.ndarray:
    """All ids of a segment."""
    sizes = np.r_[np.full(len(blocks) - 1, BLOCK_IDS), last_size]
    found = [
        range_coder.decode(blocks[at : at + 2048], sizes[at : at + 2048]).ravel() for at in range(0, len(blocks), 2048)
    ]
    return np.concatenate(found)[: int(sizes.sum())]


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part``, ``segment`` and ``start``: how many ids stand before each segment."""
    earlier = lambda window: F.coalesce(F.sum("total").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("total").alias("total"))  # one row per task of the writer
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("before"))
    inside = segments.select("part", "segment", "total").withColumn(
        "inside", earlier(Window.partitionBy("part").orderBy("segment"))
    )
    return inside.join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("start"))


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file. One row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers."""
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes = batch["doc_ids"][row].values, batch["n_tokens"][row].values.to_numpy()
                ids = decode_segment(batch["blocks"][row].as_py(), batch["last_size"][row].as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size : end]) for size, end in zip(sizes.tolist(), ends.tolist())]
                same = [np.full(len(sizes), batch[x][row].as_py(), np.int32) for x in ("part", "segment")]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, same), doc_ids, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    schema = "part int, segment int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"
    read = segments.select("part", "segment", "doc_ids", "n_tokens", "last_size", "blocks").mapInArrow(run, schema)
    return read.join(segment_starts(segments), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` to a token file and describe each
    document as read back from it."""
    path = f"{new_run_folder(spark, 'token_ids')}/documents"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_file(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_token_counts(spark, path)
