"""Rank all documents for many queries at once.

Queries share words, and often the same groups of words. Before any document is
scored, these shared term sets are mined: terms that stand side by side in
several queries, ordered by how many queries use them, become one partial sum,
and such sums pair up again. The result is a graph in which each partial sum of a
document is worked out once and every query adds up only a few of them.

Scores are whole numbers, so they don't depend on the order of additions. Words
are compared by 64-bit hashes.

Rows of one query id are one query; null texts have no words. Equal scores rank by
``doc_id``, those without one last. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved
from fleetpulse.llm.words import PUNCTUATION, pieces, word_hashes, words_of

PIECE = 1 << 20  # bytes of text that a task looks at together
CELLS = 4 << 20  # partial sums that a task holds at once
MOST_TERMS = 50_000  # terms of the queries that are answered in one pass


@dataclass
class SharedSums:
    """Sums to work out for each document. Terms come first, then the sums of each
    round, which add up two earlier ones (``left``, ``right``)."""

    rounds: list[tuple[np.ndarray, np.ndarray]]
    parts: list[list[int]]  # per query, the sums that make its score
    size: int


def share_terms(queries: list[list[int]], terms: int) -> SharedSums:
    """Find sums that several of ``queries`` (lists of distinct terms) have in common."""
    used = Counter(term for query in queries for term in query)
    parts = [sorted(query, key=lambda x: (-used[x], x)) for query in queries]
    rounds, size = [], terms
    while True:
        pairs = Counter(pair for part in parts for pair in zip(part, part[1:]))
        made: dict[tuple[int, int], int] = {}
        for number, part in enumerate(parts):
            shorter, at = [], 0
            while at < len(part):
                pair = tuple(part[at : at + 2])
                if pairs[pair] > 1:
                    shorter.append(made.setdefault(pair, size + len(made)))
                    at += 2
                else:
                    shorter.append(part[at])
                    at += 1
            parts[number] = shorter
        if not made:
            return SharedSums(rounds, parts, size)
        rounds.append(tuple(np.array(x) for x in zip(*made)))
        size += len(made)


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """Distinct ``(query, term)`` of a table with ``key`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE):
            words = words_of(piece["text"], PUNCTUATION, lower=True)
            ids = piece[key].take(pa.array(words.rows()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(word_hashes(words).view(np.int64))], ["query", "term"])

    return queries.select(key, "text").mapInArrow(run, "query bigint, term bigint").distinct()


def find_terms(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document its number of words ``n`` and which of the sorted ``terms`` it
    holds (``places``), how often (``counts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE):
            words = words_of(piece["text"], PUNCTUATION, lower=True)
            hashes = word_hashes(words).view(np.int64)
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[place] == hashes
            cells, counts = np.unique(words.rows()[hit] * len(terms) + place[hit], return_counts=True)
            ends = np.searchsorted(cells, np.arange(piece.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cells % len(terms), counts)]
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(words.counts()), *lists], ["doc_id", "n", "places", "counts"]
            )

    schema = "doc_id bigint, n bigint, places array<int>, counts array<int>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _document_counts(found: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["places"].flatten().to_numpy(), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "documents"])

    rows = found.select("places").mapInArrow(run, "place bigint, documents bigint")
    out = np.zeros(terms, np.int64)
    for row in rows.groupBy("place").agg(F.sum("documents").alias("documents")).collect():  # one row a term
        out[row.place] = row.documents
    return out


def _best(scores: np.ndarray, ids: np.ndarray, missing: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal ones by id, missing ids last."""
    least = max(1, np.partition(scores, -top)[-top]) if len(scores) > top else 1
    near = np.flatnonzero(scores >= least)
    return near[np.lexsort((ids[near], missing[near], -scores[near]))][:top]


def _rank_some(found: DataFrame, queries: list, members: list[list[int]], terms: int, top: int) -> DataFrame:
    """The ``top`` documents of each query, as ``query``, ``doc_id``, ``score``, ``rank``."""
    total = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holding = _document_counts(found, terms)
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(x) + 1))) for x in holding])
    plan = share_terms(members, terms)
    flat = np.array([x for part in plan.parts for x in part])
    first = np.cumsum([0, *map(len, plan.parts)])[:-1]
    step = max(16, CELLS // (plan.size + len(flat)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))] * len(queries)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part["doc_id"].fill_null(0).to_numpy()
                missing = part["doc_id"].is_null().to_numpy(zero_copy_only=False)
                m = 50 + 50 * part["n"].to_numpy() * total.documents // total.words
                sizes = np.diff(part["places"].offsets.to_numpy())
                document = np.repeat(np.arange(part.num_rows), sizes)
                place, often = part["places"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                sums = np.zeros((plan.size, part.num_rows), np.int64)
                sums[place, document] = weight[place] * (1_000_000_000 * often // (1000 * often + 20 * m[document]))
                made = terms
                for left, right in plan.rounds:
                    np.add(sums[left], sums[right], out=sums[made : made + len(left)])
                    made += len(left)
                scores = np.add.reduceat(sums[flat], first, axis=0)
                for number, row in enumerate(scores):
                    old = held[number]
                    worst = old[0][-1] if len(old[0]) == top else 1
                    good = np.flatnonzero(row >= worst)
                    if len(good):
                        new = [np.r_[x, y[good]] for x, y in zip(old, (row, ids, missing))]
                        keep = _best(*new, top)
                        held[number] = tuple(x[keep] for x in new)
        size = [len(x[0]) for x in held]
        scores, ids, missing = (np.concatenate(x) for x in zip(*held))
        columns = [pa.array(np.repeat(np.arange(len(queries)), size)), pa.array(ids, mask=missing), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])

    names = found.sparkSession.createDataFrame(list(enumerate(queries)), "number bigint, query bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.where("n > 0").mapInArrow(run, "number bigint, doc_id bigint, score bigint")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(names, "number").select("query", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, key: str = "item_id", top: int = 50) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each query (``key``,
    ``text``): ``key``, ``rank``, ``doc_id`` and ``score``. A word weighs more the fewer
    documents hold it, and counts less the more often it stands in one and the
    longer that is. Queries without a hit give no row."""
    wanted = saved(query_terms(queries, key))
    # Queries go in passes of about MOST_TERMS terms; the driver sees one pass at a time.
    spread = math.ceil(wanted.count() / MOST_TERMS)
    turn = F.pmod(F.xxhash64("query"), F.lit(max(1, spread)))
    out = None
    for number in range(spread):
        rows = wanted.where(turn == number).collect()
        if not rows:
            continue
        terms = np.unique(np.array([x.term for x in rows], np.int64))
        members: dict[int | None, list[int]] = {}
        for row in rows:
            members.setdefault(row.query, []).append(int(np.searchsorted(terms, row.term)))
        found = saved(find_terms(documents, terms))
        ranked = _rank_some(found, list(members), list(members.values()), len(terms), top)
        ranked = saved(ranked) if spread > 1 else ranked
        out = ranked if out is None else out.union(ranked)
    if out is None:
        out = documents.sparkSession.createDataFrame([], "query bigint, rank int, doc_id bigint, score bigint")
    return out.withColumnRenamed("query", key)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    documents, items = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return rank_documents(documents, items)
