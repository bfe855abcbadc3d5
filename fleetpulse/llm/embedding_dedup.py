"""Near-duplicate embeddings by NN-descent.

A neighbour graph gives every vector a list of its most similar others. It
starts from blocks of vectors that random hyperplanes place next to each other,
and improves by comparing the neighbours of each vector among themselves. A list
that holds near duplicates only is saturated and may grow to twice its length.
After each round a sample of vectors is compared with all others, and rounds go
on until the graph joins nearly all pairs that this audit finds.

Pairs above the threshold join vectors into components. As full lists can hide
farther near duplicates, all vectors of a label are then compared in blocks. This
counts every link and joins the components that the graph left apart, so the
result is exact. Large groups of copies neither meet in one task nor are written
out pair by pair, as only links between components are named.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components, saved
from fleetpulse.llm.words import whole_groups


@dataclass(frozen=True)
class Search:
    threshold: float = 0.98
    neighbours: int = 8
    orders: int = 10  # random hyperplane orders to start from
    block: int = 64
    least_recall: float = 0.98
    audited: int = 200
    most_rounds: int = 8
    most_members: int = 2048  # of a label in one block


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy().astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very long or short vectors keep their direction
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(keys: np.ndarray) -> Iterator[slice]:
    ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True]) + 1
    start = 0
    for end in ends.tolist():
        yield slice(start, end)
        start = end


def _closest(units: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector the ``most`` closest others: rows, columns, cosines."""
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    most = min(most, len(units) - 1)
    if most < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    others = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
    rows = np.repeat(np.arange(len(units)), most)
    return rows, others.ravel(), cosines[rows, others.ravel()]


def _pairs(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "other", "cosine"])


PAIRS = "id long, other long, cosine double"


def first_graph(nodes: DataFrame, search: Search) -> DataFrame:
    """Compare vectors that stand in the same block of some hyperplane order."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["size"].to_numpy()).tolist():
                own = batch.filter(pc.equal(batch["size"], size))
                units = _units(own["vector"])
                planes = np.random.default_rng(size).standard_normal((search.orders, size, 48))
                for order in range(search.orders):
                    signs = (units @ planes[order] > 0).astype(np.int64)
                    code = signs @ (1 << np.arange(47, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [own["id"], own["kind"], own["vector"], pa.array(np.full(len(own), order)), pa.array(code)],
                        ["id", "kind", "vector", "order", "code"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            line = batch["kind"].to_numpy() + batch["order"].to_numpy()
            for own in _groups(line):
                units, ids = _units(batch["vector"].slice(own.start, own.stop - own.start)), batch["id"].to_numpy()[own]
                for at in range(0, len(ids), search.block // 2):  # blocks overlap by half
                    part = ids[at : at + search.block]
                    rows, others, cosines = _closest(units[at : at + search.block], search.neighbours)
                    found.append((part[rows], part[others], cosines))
            yield _pairs(found)

    placed = nodes.mapInArrow(place, f"id long, kind long, vector {dict(nodes.dtypes)['vector']}, order long, code long")
    line = ["kind", "order", "code", "id"]
    return placed.repartitionByRange(*line).sortWithinPartitions(*line).mapInArrow(compare, PAIRS)


def shortened(pairs: DataFrame, search: Search, growth: int) -> DataFrame:
    """Keep each vector's closest neighbours, and ``growth`` times as many if
    they are all near duplicates."""
    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    ranked = pairs.groupBy("id", "other").agg(F.max("cosine").alias("cosine")).withColumn("rank", F.row_number().over(best))
    near = (F.col("cosine") >= search.threshold) & (F.col("rank") <= search.neighbours * growth)
    return ranked.where((F.col("rank") <= search.neighbours) | near).drop("rank")


def refine(graph: DataFrame, nodes: DataFrame, search: Search) -> DataFrame:
    """Compare the neighbours of each vector among themselves, in both
    directions of the graph; returns pairs closer than those they had."""
    both = graph.select("id", "other").union(graph.select("other", "id")).distinct()
    bars = graph.groupBy("id").agg(F.min("cosine").alias("bar"))
    vectors = nodes.select("id", "vector").join(bars, "id", "left").withColumnRenamed("id", "other")
    met = both.join(vectors, "other").select("id", "other", "vector", F.coalesce("bar", F.lit(-2.0)).alias("bar"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "id", 4096):
            others, bars, vectors, found = table["other"].to_numpy(), table["bar"].to_numpy(), table["vector"].combine_chunks(), []
            for own in _groups(table["id"].to_numpy()):
                for at in range(own.start, own.stop, 4 * search.block):  # a hub's neighbours come in parts
                    end = min(own.stop, at + 4 * search.block)
                    rows, columns, cosines = _closest(_units(vectors.slice(at, end - at)), search.neighbours)
                    better = cosines > bars[at:end][rows]
                    found.append((others[at:end][rows[better]], others[at:end][columns[better]], cosines[better]))
            yield _pairs(found)

    return met.repartition("id").sortWithinPartitions("id", "other").mapInArrow(compare, PAIRS)


def recall(nodes: DataFrame, components: DataFrame, search: Search) -> float:
    """Share of the pairs between a sample of vectors and all others that the
    components join."""
    named = nodes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    share = search.audited / max(1, nodes.count())
    sample = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("id", "kind", "component", "vector").collect()
    queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for kind in {x.kind for x in sample}:
        own = [x for x in sample if x.kind == kind]
        queries[kind] = (np.array([x.id for x in own]), np.array([x.component for x in own]), _units(pa.array([x.vector for x in own])))
    shared = nodes.sparkSession.sparkContext.broadcast(queries)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = joined = 0
        for batch in batches:
            for kind, (ids, components, units) in shared.value.items():
                own = batch.filter(pc.equal(batch["kind"], kind))
                if len(own):
                    near = (_units(own["vector"]) @ units.T >= search.threshold) & (own["id"].to_numpy()[:, None] != ids)
                    true += int(near.sum())
                    joined += int((near & (own["component"].to_numpy()[:, None] == components)).sum())
        yield pa.RecordBatch.from_arrays([pa.array([true]), pa.array([joined])], ["true", "joined"])

    x = named.select("id", "kind", "component", "vector").mapInArrow(audit, "true long, joined long").agg(F.sum("true"), F.sum("joined")).first()
    return x[1] / x[0] if x[0] else 1.0


def compared(nodes: DataFrame, components: DataFrame, search: Search) -> DataFrame:
    """Compare all vectors of equal label and length, block by block.

    Returns ``id``, ``joined`` and ``links``. Where ``joined`` is null, ``links``
    counts the rows that vector ``id`` is linked with, its own copies included.
    Other rows name two components that a link joins.
    """
    named = nodes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = nodes.groupBy("kind").agg(F.ceil(F.count("*") / search.most_members).alias("blocks"))
    large = F.broadcast(sizes.where("blocks > 1"))  # at most one for every most_members vectors
    named = named.join(large, "kind", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    named = named.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    each = named.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    meetings = each.select(
        F.xxhash64("kind", F.least("own", "block"), F.greatest("own", "block")).alias("meeting"),
        F.signum(F.col("own") - F.col("block")).cast("int").alias("side"),  # 0 where a block meets itself
        "id", "component", "copies", "vector",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting", 1024):
            sides, ids, components, copies = (table[x].to_numpy() for x in ("side", "id", "component", "copies"))
            vectors, links, joined = table["vector"].combine_chunks(), np.zeros(len(ids)), [np.zeros((0, 2), np.int64)]
            for own in _groups(table["meeting"].to_numpy()):
                units, side = _units(vectors.slice(own.start, own.stop - own.start)), sides[own]
                asking, given = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
                others = units[given]
                for at in range(0, len(asking), 256):
                    part = asking[at : at + 256]
                    near = units[part] @ others.T >= search.threshold
                    near |= part[:, None] == given
                    rows, columns = np.nonzero(near)
                    rows, columns = own.start + part[rows], own.start + given[columns]
                    links[own] += np.bincount(rows - own.start, copies[columns], len(side))
                    if side[0]:
                        links[own] += np.bincount(columns - own.start, copies[rows], len(side))
                    apart = components[rows] != components[columns]
                    if apart.any():
                        joined.append(np.unique(np.c_[components[rows[apart]], components[columns[apart]]], axis=0))
            pairs = np.unique(np.concatenate(joined), axis=0)
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids), none, pa.array(links.astype(np.int64))], ["id", "joined", "links"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.zeros(len(pairs), np.int64))], ["id", "joined", "links"]
            )

    found = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "id long, joined long, links long")
    return found.groupBy("id", "joined").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, search: Search = Search()) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine reaches the threshold.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest linked id)
    and ``kept`` (true for that one). Rows whose id, label or vector is null and
    vectors that are empty, all zero or hold null, NaN or infinite values have no
    links; nor have vectors of different length with each other. Equal vectors
    are compared once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.when(usable, F.xxhash64("label", "embedding"))
    )
    nodes = saved(
        rows.where("node IS NOT NULL")
        .groupBy(F.col("node").alias("id"), "label", F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector").cast("long"))
        .withColumn("kind", F.xxhash64("label", "size"))
    )
    graph = saved(shortened(first_graph(nodes, search), search, 1))
    for number in range(1, search.most_rounds + 1):
        graph = saved(shortened(graph.union(refine(graph, nodes, search)), search, 2**number))
        near = graph.where(F.col("cosine") >= search.threshold)
        components = saved(connected_components(near, "id", "other"))
        if recall(nodes, components, search) >= search.least_recall:
            break
    found = saved(compared(nodes, components, search))
    links = found.where("joined IS NULL").select("id", (F.col("links") - 1).alias("n_links"))
    joined = connected_components(found.where("joined IS NOT NULL"), "id", "joined")
    joined = joined.select(F.col("id").alias("part"), F.col("component").alias("whole"))
    classes = (
        nodes.join(components, "id", "left")
        .withColumn("part", F.coalesce("component", "id"))
        .join(joined, "part", "left")
        .join(links, "id")
        .select(F.col("id").alias("node"), "least", F.coalesce("whole", "part").alias("component"), "n_links")
    )
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
