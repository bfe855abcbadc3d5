"""Deal documents into shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text. A sample in which long rows are
likelier gives splitters, and these cut that order into many ranges of like
size. Ranges that turn out overfull are subdivided: texts that fill a good part
of a range by themselves leave it as ranges of their own. All ranges are then
packed into shards, largest first.

Rows of equal text stay in one shard. Only texts whose rows together exceed a
shard's fair share are spread, since shards could not be of like size otherwise.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved


def assign_shards(
    rows: DataFrame, shards: int = 24, ranges_per_shard: int = 32, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Add ``place`` (``size``, ``shard``, ``slot``) to ``rows``, which need ``doc_id`` and ``text``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` counts each shard's rows
    from 0 without gaps. Null texts count as one text of no bytes, apart from
    empty ones. What reaches the driver is a sample and summaries of ranges, as
    many as there are shards times ``ranges_per_shard``, or one for each
    ``rows_per_range`` rows.
    """
    spark = rows.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    spread = lambda *columns: F.shiftrightunsigned(F.xxhash64(*columns), 11) * 2.0**-53
    keyed = rows.withColumn(
        "place", F.struct(size.alias("size"), spread("text", F.isnull("text")).alias("key"), spread("doc_id").alias("tie"))
    )
    light = saved(keyed.select("place.*"))
    total, count = light.agg(F.sum("size"), F.count("*")).first()
    ranges = max(shards * ranges_per_shard, (count or 0) // rows_per_range)
    share = (total or 0) / ranges
    sample = light.where(spread("key", "tie") * share < F.col("size") * 16.0).select("key").collect()
    splitters = np.unique([x.key for x in sample])
    if len(splitters) > ranges:
        splitters = splitters[np.linspace(0, len(splitters), ranges, endpoint=False).astype(int)[1:]]
    splits = [-1.0, *(x for x in splitters.tolist() if -1 < x < 2), 2.0]
    cut = Bucketizer(splits=splits if len(splits) > 2 else [-1.0, 0.5, 2.0], inputCol="key", outputCol="range")
    light = cut.transform(light)

    full = light.groupBy("range").agg(F.sum("size").alias("size")).where(F.col("size") > 2 * share)
    heavy = (
        light.join(full.select("range"), "range", "left_semi")
        .groupBy("key")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") > share / 2)
        .collect()
    )
    # Each heavy text fills half a range or more, so these are at most two per range.
    alone = spark.createDataFrame(
        [(x.key, x.key, max(1, round(x.size / share)), x.size * shards > total) for x in heavy],
        "key double, text double, pieces long, loose boolean",
    )

    def ranged(frame: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(alone), "key", "left").withColumns(
            {
                "text": F.coalesce("text", F.lit(-1.0)),
                "range": F.when(F.col("text").isNull(), F.col("range")).otherwise(F.lit(-1.0)),
                "piece": F.when(F.col("text").isNull(), 0).otherwise(F.floor(F.col("tie") * F.col("pieces"))),
            }
        )

    parts = ranged(light).groupBy("range", "text", "piece", "loose").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    units: dict[tuple, list] = {}
    for x in sorted(parts.collect(), key=lambda x: (x.range, x.text, x.piece)):
        units.setdefault((x.range, x.text, x.piece if x.loose else -1), []).append(x)
    loads = [(0, i) for i in range(shards)]
    used, table = [0] * shards, []
    for unit in sorted(units.values(), key=lambda unit: -sum(x["size"] for x in unit)):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + sum(x["size"] for x in unit), shard))
        for x in unit:
            table.append((x.range, x.text, x.piece, shard, used[shard]))
            used[shard] += x.rows
    packed = spark.createDataFrame(table, "range double, text double, piece long, shard int, start long")

    wide = keyed.select(F.struct(*rows.columns).alias("row"), "place.*")
    placed = ranged(cut.transform(wide)).join(F.broadcast(packed), ["range", "text", "piece"])
    order = Window.partitionBy("range", "text", "piece").orderBy("key", "tie")
    slot = F.col("start") + F.row_number().over(order) - 1
    return placed.withColumn("slot", slot).select("row.*", F.struct("size", "shard", "slot").alias("place"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all ``documents`` into 24 shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    placed = assign_shards(documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    return placed.select(
        "doc_id",
        "place.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
