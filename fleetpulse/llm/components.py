"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Cut the lineage of ``frame`` with a checkpoint in the shared folder."""
    ensure_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Assign every id in ``links`` the smallest id it is connected with.

    Links are two long columns; their order, repeats and self-links don't
    matter, and links with a null end are ignored. Returns ``id`` and
    ``component``; ids without a link to another id are absent. Each pass
    points every id's larger neighbours, then its smaller ones, at the smallest
    of them, so paths shrink fast and a hub's links are never gathered.
    """
    edges = saved(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b")
        .distinct()
    )
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (
            both.where("b > a")
            .join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a > b")
            .distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a")
            .selectExpr("if(b = least, a, b) AS a", "least AS b")
            .where("a > b")
            .distinct()
        )
        edges = saved(small)
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if found == mark:
            break
        mark = found
    ends = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(ends)
