"""Benchmark passages in documents, by Wu-Manber multi-pattern search on words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one pattern). A search step reads the block of words
that ends at the current position. A shift table says how far the search may
move on without missing a pattern; where it says 0, the patterns that end in
that block are looked up by its hash and compared word by word.

Words are compared as 64-bit hashes. Patterns reach the tasks in blocks of at
most ``most_patterns``; with more, documents pass one block after the other
inside the same task, so no benchmark is too large and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetpulse.llm.words import PUNCTUATION, U64, pieces, run_hashes, word_hashes, words_of

_TABLE_BITS = 20
_LANE = 256


@dataclass
class Patterns:
    """Search tables of the patterns of one length."""

    words: np.ndarray  # one row of word hashes for each distinct pattern
    items: np.ndarray  # for each pattern the ids of its items
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray  # sorted hashes of the patterns' last blocks

    @classmethod
    def of(cls, owners: dict[tuple[int, ...], set[str]]) -> Patterns:
        words = np.array(list(owners), dtype=U64)
        items = np.empty(len(words), object)
        items[:] = [sorted(x) for x in owners.values()]
        length = words.shape[1]
        block = min(3, length)
        shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.uint8 if length < 255 else np.int64)
        for end in range(block, length + 1):
            ending = run_hashes(words[:, end - block : end].ravel(), block)[::block]
            np.minimum.at(shifts, ending >> U64(64 - _TABLE_BITS), length - end)
        order = np.argsort(ending)
        return cls(words[order], items[order], block, shifts, ending[order])

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words and patterns of all occurrences within the texts that
        ``first`` bounds. Long texts are searched in overlapping lanes, and all
        lanes move on together."""
        length = self.words.shape[1]
        blocks = run_hashes(hashes, self.block)
        room = np.maximum(np.diff(first) - length + 1, 0)
        lanes = -(-room // _LANE)
        begin = np.repeat(first[:-1], lanes) + _LANE * (
            np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        )
        stop = np.minimum(begin + _LANE, np.repeat(first[:-1] + room, lanes)) + length - 1
        at, ends = begin + length - 1, []
        while len(at):
            shift = self.shifts[blocks[at - self.block + 1] >> U64(64 - _TABLE_BITS)]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        suffix = blocks[end - self.block + 1]
        low = np.searchsorted(self.suffixes, suffix, "left")
        many = np.searchsorted(self.suffixes, suffix, "right") - low
        ends, patterns = [], []
        for rank in range(int(many.max(initial=0))):
            end, low, many = end[many > rank], low[many > rank], many[many > rank]
            same = np.ones(len(end), bool)
            for back in range(length):
                same[same] = hashes[end[same] - back] == self.words[low[same] + rank, length - 1 - back]
            ends.append(end[same])
            patterns.append(low[same] + rank)
        if not ends:
            return end[:0], end[:0]
        return np.concatenate(ends), np.concatenate(patterns)


def _pattern_blocks(
    benchmark: DataFrame, window: int, most_patterns: int
) -> Iterator[list[Patterns]]:
    """Read the benchmark item by item and build search tables block by block."""
    owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text"))
    for row in rows.where("text IS NOT NULL").toLocalIterator():
        hashes = word_hashes(words_of(pa.array([row.text]), PUNCTUATION, lower=True)).tolist()
        length = min(window, len(hashes))
        for at in range(len(hashes) - length + 1 if length else 0):
            owner = owners[length][tuple(hashes[at : at + length])]
            if row.item is not None:
                owner.add(row.item)
            held += 1
        if held >= most_patterns:
            yield [Patterns.of(x) for x in owners.values()]
            owners.clear()
            held = 0
    if owners:
        yield [Patterns.of(x) for x in owners.values()]


def mark_passages(
    rows: DataFrame, benchmark: DataFrame, window: int = 10, most_patterns: int = 500_000
) -> DataFrame:
    """Add to ``rows``, which need a ``text`` column, the search result as
    ``passages``: ``n_words``, the word ``spans`` (start, end) that benchmark
    passages cover and the ``items`` they stem from, sorted as strings.

    Null and word-free texts have no words and no spans. Items without words
    match nothing; an item without id marks words but is not listed.
    """
    spark = rows.sparkSession
    spans = ArrayType(ArrayType(LongType()))
    kind = StructType(
        [
            StructField("n_words", LongType()),
            StructField("spans", spans),
            StructField("items", ArrayType(StringType())),
        ]
    )
    rows = rows.withColumn("passages", F.lit(None).cast(kind))
    schema = rows.schema
    arrow_kind = pa.struct(
        [("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
    )

    def scan(tables) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                words = words_of(piece["text"], PUNCTUATION, lower=True)
                hashes = word_hashes(words)
                earlier = piece["passages"].to_pylist()
                covered = np.zeros(len(hashes) + 1, np.int64)
                items = [set(x["items"]) if x else set() for x in earlier]
                for i, x in enumerate(earlier):
                    for start, end in x["spans"] if x else ():
                        covered[words.first[i] + start] += 1
                        covered[words.first[i] + end] -= 1
                for patterns in tables.value:
                    ends, which = patterns.find(hashes, words.first)
                    np.add.at(covered, ends - patterns.words.shape[1] + 1, 1)
                    np.add.at(covered, ends + 1, -1)
                    texts = np.searchsorted(words.first, ends, "right") - 1
                    for text, pattern in set(zip(texts.tolist(), which.tolist())):
                        items[text].update(patterns.items[pattern])
                hit = np.r_[0, np.cumsum(covered[:-1]) > 0, 0]
                found = []
                for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    own = np.diff(np.r_[0, hit[low + 1 : high + 1], 0])
                    bounds = np.stack([np.flatnonzero(own > 0), np.flatnonzero(own < 0)], axis=1)
                    found.append({"n_words": int(high - low), "spans": bounds.tolist(), "items": sorted(items[i])})
                columns = [*piece.columns[:-1], pa.array(found, arrow_kind)]
                yield pa.RecordBatch.from_arrays(columns, piece.schema.names)

        return rows.mapInArrow(run, schema)

    empty = True
    for block in _pattern_blocks(benchmark, window, most_patterns):
        rows, empty = scan(spark.sparkContext.broadcast(block)), False
    return scan(spark.sparkContext.broadcast([])) if empty else rows


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    marked = mark_passages(rows, benchmark, window)
    return marked.where(F.size("passages.spans") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word benchmark passages, and
    a digest of the items they come from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    return marked.select(
        "doc_id",
        "passages.n_words",
        hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
