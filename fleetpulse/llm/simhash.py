"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has one bit per bit position of its shingle hashes: 1 if more
than half of them set it. Fingerprints that differ in at most ``max_bits`` bits
are linked, and linked documents form components.

The self-join walks pairs of nodes of a binary trie over the fingerprints,
adds up the bits in which the two prefixes differ, and drops a pair once they
exceed ``max_bits``. To spread the walk over a cluster, the fingerprint is
rotated ``max_bits + 1`` times by one block. Any two linked fingerprints agree
in at least one whole block, so in one of the rotations their tries' top
levels differ in no bit: rows meet on that first block and only the walk below
it is left. Node pairs that hold too many rows are split into their children's
pairs before any task loads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetpulse.llm.components import connected_components, saved
from fleetpulse.llm.words import U64, pieces, whole_groups, words_of

SEED = 42
_SHIFTS = np.arange(64, dtype=U64)


def fingerprint_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text over runs of ``shingle`` lower-cased words,
    repeats included. A shorter text is one shingle; one without words gives 0."""
    words = words_of(texts, lower=True)
    length = words.ends - words.starts
    # Write the words once more with single spaces between them.
    places = np.cumsum(length + 1) - length - 1
    keep = np.repeat(words.starts - places, length + 1) + np.arange(int((length + 1).sum()))
    spaced = np.append(words.data, np.uint8(32))[np.minimum(keep, len(words.data))]
    spaced[places[1:] - 1] = 32
    joined = spaced.tobytes()
    ends = places + length
    out = np.zeros(len(texts), U64)
    digest = xxhash.xxh64_intdigest
    for i in np.flatnonzero(words.counts()):
        low, high = int(words.first[i]), int(words.first[i + 1])
        size = min(shingle, high - low)
        begins, stops = places[low : high - size + 1].tolist(), ends[low + size - 1 : high].tolist()
        hashes = np.fromiter(
            (digest(joined[s:e], SEED) for s, e in zip(begins, stops)), U64, len(begins)
        )
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = ((2 * ones > len(hashes)).astype(U64) << _SHIFTS).sum(dtype=U64)
    return out


def with_fingerprints(documents: DataFrame, columns: list[str], shingle: int = 3) -> DataFrame:
    """``columns`` of ``documents`` and their ``fingerprint`` as a signed long."""
    rows = documents.select(*columns, F.col("text").alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text", 1 << 20):
            found = fingerprint_texts(piece["_text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(found)], [*columns, "fingerprint"]
            )

    return rows.mapInArrow(run, schema)


def _split_pairs(pairs: DataFrame, max_bits: int) -> DataFrame:
    """Replace node pairs by the pairs of their grandchildren four levels down.
    ``side`` is 0 for rows of a node paired with itself, else 1 or 2."""
    own = F.expr("cast(shiftrightunsigned(bits, 60 - depth) & 15 AS int)")
    child = pairs.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(15))))
    child = child.withColumn("wrong", F.expr("wrong + bit_count(own ^ other)")).where(F.col("wrong") <= max_bits)
    left = F.expr("if(side = 2 OR (side = 0 AND own > other), other, own)")
    right = F.expr("if(side = 2 OR (side = 0 AND own > other), own, other)")
    return child.select(
        F.xxhash64("node", left, right).alias("node"),
        F.expr("CASE WHEN side > 0 THEN side WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END").alias("side"),
        (F.col("depth") + 4).alias("depth"),
        "wrong",
        "turn",
        "bits",
    )


def _walk(table: pa.Table, top: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of node pairs within ``max_bits``, by a trie walk from bit ``top``."""
    node = table["node"].to_numpy()
    side = table["side"].to_numpy()
    bits = table["bits"].to_numpy().view(U64)
    order = np.lexsort((bits, side, node))
    node, side, bits = node[order], side[order], bits[order]
    new = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (side[1:] != side[:-1])])
    end = np.r_[new[1:], len(node)]
    alone = side[new] == 0
    cross = np.flatnonzero((side[new][:-1] == 1) & (side[new][1:] == 2) & (node[new][:-1] == node[new][1:]))
    lo1, hi1 = np.r_[new[alone], new[cross]], np.r_[end[alone], end[cross]]
    lo2, hi2 = np.r_[new[alone], new[cross + 1]], np.r_[end[alone], end[cross + 1]]
    wrong = np.zeros(len(lo1), np.int64)
    found: list[np.ndarray] = []
    depth = top
    while len(lo1):
        small = ((hi1 - lo1) * (hi2 - lo2) <= 64) | (depth >= 64)
        found.append(_compare(bits, lo1[small], hi1[small], lo2[small], hi2[small], max_bits))
        lo1, hi1, lo2, hi2, wrong = (x[~small] for x in (lo1, hi1, lo2, hi2, wrong))
        if not len(lo1):
            break
        ones = np.r_[0, np.cumsum((bits >> U64(63 - depth)) & U64(1), dtype=np.int64)]
        mid1, mid2 = hi1 - (ones[hi1] - ones[lo1]), hi2 - (ones[hi2] - ones[lo2])
        apart = (lo1 != lo2) | (hi1 != hi2)
        ever = np.ones_like(apart)
        lo1, hi1, lo2, hi2, wrong, kept = (
            np.concatenate(x)
            for x in (
                (lo1, mid1, lo1, mid1),
                (mid1, hi1, mid1, hi1),
                (lo2, mid2, mid2, lo2),
                (mid2, hi2, hi2, mid2),
                (wrong, wrong, wrong + 1, wrong + 1),
                (ever, ever, ever, apart),
            )
        )
        kept &= (wrong <= max_bits) & (hi1 > lo1) & (hi2 > lo2)
        lo1, hi1, lo2, hi2, wrong = (x[kept] for x in (lo1, hi1, lo2, hi2, wrong))
        depth += 1
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def _compare(
    bits: np.ndarray, lo1: np.ndarray, hi1: np.ndarray, lo2: np.ndarray, hi2: np.ndarray, most: int
) -> np.ndarray:
    """Compare the rows of small node pairs one by one."""
    out = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(lo1), 1 << 15):
        a, b, c, d = (x[at : at + (1 << 15)] for x in (lo1, hi1, lo2, hi2))
        size = (b - a) * (d - c)
        which = np.repeat(np.arange(len(a)), size)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        wide = (d - c)[which]
        i, j = a[which] + rank // wide, c[which] + rank % wide
        near = np.bitwise_count(bits[i] ^ bits[j]) <= most
        near &= (i < j) | (a[which] != c[which])
        out.append(np.stack([i[near], j[near]], axis=1))
    return np.concatenate(out)


def _forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label ``count`` items by their smallest connected item."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = np.minimum(after, after[after])
        if np.array_equal(after, label):
            return label
        label = after


def linked_fingerprints(
    fingerprints: DataFrame, max_bits: int = 3, most_rows: int = 50_000
) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within
    ``max_bits`` bits of each other. Links that others imply are left out."""
    turns = max_bits + 1
    block = 64 // turns
    pairs = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        .selectExpr(
            "turn",
            f"if(turn = 0, fingerprint, shiftleft(fingerprint, turn * {block}) | shiftrightunsigned(fingerprint, 64 - turn * {block})) AS bits",
        )
        .selectExpr(
            f"xxhash64(turn, shiftrightunsigned(bits, {64 - block})) AS node",
            "0 AS side",
            f"{block} AS depth",
            "0 AS wrong",
            "turn",
            "bits",
        )
    )
    done = []
    while True:
        crowded = pairs.groupBy("node").count().where(F.col("count") > most_rows).select("node")
        crowded = saved(crowded.join(pairs.where("depth < 64").select("node").distinct(), "node", "left_semi"))
        if crowded.isEmpty():
            done.append(pairs)
            break
        done.append(pairs.join(crowded, "node", "left_anti"))
        pairs = saved(_split_pairs(pairs.join(crowded, "node", "left_semi"), max_bits))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node", 1 << 16):
            a, b = _walk(table, block, max_bits)
            near, at = np.unique(np.r_[a, b], return_inverse=True)
            turn = table["turn"].to_numpy()[near].astype(U64) * U64(block)
            bits = table["bits"].to_numpy().view(U64)[near]
            own = np.where(turn == 0, bits, (bits >> turn) | (bits << (U64(64) - turn))).view(np.int64)
            root = own[_forest(len(near), at[: len(a)], at[len(a) :])]
            other = own != root
            yield pa.RecordBatch.from_arrays([pa.array(own[other]), pa.array(root[other])], ["a", "b"])

    return (
        rows.select("node", "side", "turn", "bits")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(run, "a long, b long")
    )


def _classes(prints: DataFrame, id_column: str, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` of all distinct fingerprints."""
    kinds = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    joined = connected_components(linked_fingerprints(prints, max_bits))
    kinds = kinds.join(joined, kinds["fingerprint"] == joined["id"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = kinds.groupBy("component").agg(F.min("least").alias("component_id"))
    return kinds.join(smallest, "component").select("fingerprint", "component_id")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id"
) -> DataFrame:
    """Give each document its fingerprint and near-duplicate component.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id that a chain of links
    reaches. Empty, null and word-free texts share fingerprint zero and are
    linked like any others. Rows with a null id get a component but never name
    one, unless all of its ids are null.
    """
    prints = saved(with_fingerprints(documents, [id_column], shingle))
    return prints.join(_classes(prints, id_column, max_bits), "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each component,
    unchanged; of rows that share that id, one. Rows with a null id are kept."""
    prints = saved(with_fingerprints(documents, ["doc_id"], shingle))
    kept = prints.join(_classes(prints, "doc_id", max_bits), "fingerprint").where("doc_id = component_id")
    named = documents.where("doc_id IS NOT NULL").join(kept.select("doc_id").distinct(), "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"]).select(documents.columns).union(documents.where("doc_id IS NULL"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: three-word shingles, at most
    three differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
