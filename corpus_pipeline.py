"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept. Between stages
they are written as Parquet below the session's checkpoint folder, so a failed
stage starts from a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.decontamination import without_passages
from fleetpulse.llm.mixing import mixed_documents
from fleetpulse.llm.sharding import assign_shards
from fleetpulse.llm.simhash import without_near_duplicates
from fleetpulse.llm.toxicity import without_toxic
from fleetpulse.session import apply_defaults, new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    apply_defaults(spark)
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target weight."""
    return mixed_documents(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document into one of 24 even shards, with its slot there. The new
    column is ``placement``, with underscores after it if the documents have such a column."""
    name = "placement"
    while name in docs.columns:
        name += "_"
    placed = assign_shards(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    return placed.select("row.*", F.col("place").alias(name))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
