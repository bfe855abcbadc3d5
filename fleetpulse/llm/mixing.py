"""Mix document sources to target weights.

Each source gets a target number of words, and its documents are taken as often
as that needs: whole passes over the source, then a drawn part of it. A source
is dealt into blocks of documents by hash. Blocks are drawn in permuted order up
to the target; the block that crosses it is cut between documents.

A splitting tree then deals the drawn blocks among output shards: at each node a
multivariate hypergeometric draw says how many blocks of each source go left, as
if all blocks had been shuffled. Only block counts pass through the driver.
Every shard takes a separate range of each source's permuted blocks and orders
its own documents at random.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved

WEIGHTS = (3.0, 1.0, 2.0)


@dataclass(frozen=True)
class Mixture:
    """How to mix. ``weights`` repeat over the sources in code-point order, null
    last. All targets add up to ``share`` of the sources' words, but none
    exceeds ``most`` times its own source."""

    weights: tuple[float, ...] = WEIGHTS
    share: float = 1.5
    most: float = 2.0
    block_words: int = 4096
    most_blocks: int = 512
    shard_words: int = 20_000_000
    seed: int = 17


def source_targets(sizes: list[int], mixture: Mixture) -> list[float]:
    """Share out the total by weight; what exceeds a source's limit goes to the others."""
    weights = [mixture.weights[i % len(mixture.weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_sources = mixture.share * sum(sizes), [i for i, n in enumerate(sizes) if n]
    while open_sources:
        per_weight = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * per_weight > mixture.most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = mixture.most * sizes[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def split_blocks(counts: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``counts`` blocks per source among shards: one row of counts per shard."""
    if shards == 1:
        return np.array([counts], np.int64)
    left = shards // 2
    total = int(sum(counts))
    taken = rng.multivariate_hypergeometric(counts, total * left // shards, method="marginals")
    rest = np.asarray(counts) - taken
    return np.vstack([split_blocks(taken, left, rng), split_blocks(rest, shards - left, rng)])


def word_count(text: str) -> Column:
    """Number of runs between white space in column ``text``; 0 for null."""
    white = [" ", "\t", "\n", "\x0b", "\f", "\r"]
    between = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
    before = F.left(text, F.lit(1)).isin(["", *white]).cast("int")
    after = F.right(text, F.lit(1)).isin(white).cast("int")
    return F.coalesce(between - before - after, F.lit(0)).cast("long")


def _sent(table: DataFrame, rows: int, most: int = 100_000) -> DataFrame:
    """Send a table of at most ``most`` rows to all tasks, so that the documents
    need not be shuffled to meet it; a larger one is joined the usual way."""
    return F.broadcast(table) if rows <= most else table


def draw_documents(documents: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None) -> DataFrame:
    """Decide how often the mixture takes each document, and into which shards.

    Returns ``row`` (the document as it came), ``size`` (its words, unless the
    caller gives another measure), its source's ``source_size`` and ``target``,
    and ``shards``: one output shard for each time that it is taken, so an empty
    list if it isn't. Documents without words are taken along with their block.
    The order of rows does not change what is drawn. At most ``most_blocks``
    block sizes for each source reach the driver.
    """
    spark = documents.sparkSession
    # Rows without an id are told apart by their text.
    nameless = [F.when(F.col("doc_id").isNull(), F.col("text"))] if "text" in documents.columns else []
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        (word_count("text") if size is None else size).alias("size"),
        F.xxhash64("doc_id", *nameless, F.lit(mixture.seed)).alias("draw"),
    ).withColumn("block", F.pmod("draw", F.lit(mixture.most_blocks)).cast("int"))
    fine: dict[str | None, dict[int, int]] = {}
    for x in rows.groupBy("source", "block").agg(F.sum("size").alias("size")).toLocalIterator():
        fine.setdefault(x.source, {})[x.block] = x["size"]
    sources = sorted(fine, key=lambda x: (x is None, x or ""))
    sizes = [sum(fine[x].values()) for x in sources]
    targets = source_targets(sizes, mixture)
    blocks, weighed = [], {}
    for i, (source, n) in enumerate(zip(sources, sizes)):
        blocks.append(mixture.most_blocks)
        while blocks[i] % 2 == 0 and blocks[i] * mixture.block_words > n:
            blocks[i] //= 2
        for block, words in fine[source].items():
            key = i, block % blocks[i]
            weighed[key] = weighed.get(key, 0) + words
    plan = spark.createDataFrame(
        list(zip(sources, range(len(sources)), sizes, targets, blocks)),
        "source string, rank int, source_size long, target double, blocks int",
    )
    named = rows.withColumnRenamed("source", "own_source")
    rows = named.join(_sent(plan, len(sources)), F.col("own_source").eqNullSafe(F.col("source"))).withColumn(
        "block", F.expr("block % blocks")
    )

    rng = np.random.default_rng(mixture.seed)
    drawn: list[list[int]] = []  # for each source the blocks to take, in permuted order
    parts: dict[tuple[int, int], float] = {}  # words to take of blocks that are cut
    for i, (size, target) in enumerate(zip(sizes, targets)):
        own = [b for b in range(blocks[i]) if (i, b) in weighed]
        passes = int(target // size) if size else 0
        left = target - passes * size
        taken = [b for _ in range(passes) for b in rng.permutation(own).tolist()]
        for b in rng.permutation(own).tolist() if left >= 0.5 else ():
            taken.append(b)
            if weighed[i, b] > left:
                parts[i, b] = left / weighed[i, b]
                break
            left -= weighed[i, b]
        drawn.append(taken)
    shards = max(1, round(sum(targets) / mixture.shard_words))
    quotas = split_blocks([len(x) for x in drawn], shards, rng) if drawn else np.zeros((1, 0), np.int64)
    dealt: dict[tuple[int, int], list[int]] = {}
    for i, own in enumerate(drawn):
        for block, shard in zip(own, np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            dealt.setdefault((i, block), []).append(shard)
    table = []
    for key in weighed:
        own = dealt.get(key, [])
        # Only some documents of a cut block join its last pass.
        cut = own.pop() if key in parts else None
        table.append((*key, own, cut, parts.get(key)))
    fates = spark.createDataFrame(table, "rank int, block int, shards array<int>, cut int, part double")
    rows = rows.join(_sent(fates, len(table)), ["rank", "block"])

    kept = ["row", "size", "source_size", "target", "shards"]
    part = rows.where("part IS NOT NULL")
    # Only sizes go into the task that cuts a block; equal rows share their fate.
    keys = ["rank", "block", "draw", "size"]
    weighed_rows = part.groupBy(*keys).agg(F.count("*").alias("copies"), F.first("cut").alias("cut"), F.first("part").alias("part"))
    schema = "rank int, block int, draw long, size long, extra int"

    def cut_block(table: pa.Table) -> pa.Table:
        """Take a document while the words taken lag behind the part due of
        those seen. Long ones come first, so the sum ends close to its target."""
        copies = table["copies"].to_numpy()
        size, draw = table["size"].to_numpy(), table["draw"].to_numpy()
        part, shard = table["part"][0].as_py(), table["cut"][0].as_py()
        extra: list[int | None] = [None] * len(size)
        seen = taken = 0
        for i in np.lexsort((draw, -size)).tolist():
            words = int(size[i] * copies[i])
            seen += words
            if taken + words / 2 <= part * seen:
                taken += words
                extra[i] = shard
        return table.select(keys).append_column("extra", pa.array(extra, pa.int32()))

    fate = weighed_rows.groupBy("rank").applyInArrow(cut_block, schema)
    part = part.join(fate, keys)
    part = part.withColumn("shards", F.expr("if(extra IS NULL, shards, array_append(shards, extra))"))
    return rows.where("part IS NULL").select(*kept).union(part.select(*kept))


def mixed_documents(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mixture itself: each document as often as it is taken, shard by
    shard, in random order within a shard."""
    copies = draw_documents(documents, mixture).select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("row.doc_id", "copy", F.lit(mixture.seed + 1))
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mixture takes from each document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = saved(documents.select("doc_id", "source", word_count("text").alias("size")))
    drawn = draw_documents(sized, size=F.col("size"))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return drawn.select("row.doc_id", "size", "source_size", "target", taken)
