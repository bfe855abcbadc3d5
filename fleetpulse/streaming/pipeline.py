"""The continuous bronze -> silver -> gold job on Structured Streaming.

Three streaming queries, one checkpoint each:

* **silver** reads bronze incrementally and, per micro-batch, judges rows
  commit by commit (``operators.commit_watermark``): rows at or before the
  watermark of their commit are dropped as late, and a reading already
  added is dropped as a duplicate. Its state -- the largest event time seen
  and the keys newer than the watermark -- is a small versioned table under
  the checkpoint, bounded by the watermark. Output goes to one partition per
  micro-batch; a replayed batch finds its partition complete and skips it,
  so restarts neither lose nor repeat rows.
* **minute_agg** reads the silver table as a stream and keeps 1-minute
  windows in Spark's state store until its own 2-minute watermark closes
  them; each closed window is appended once.
* **anomalies** reads the silver table as a stream and appends the rows
  with a device ALERT or a threshold breach.

Each micro-batch is one partition of its table. Readings that the gold streams
can't take any more are set aside, and ``streaming.repair`` adds them to all three
tables: late ones on request, and on-time ones of a commit that arrived over
several micro-batches when a drained run ends.

``trigger="availableNow"`` drains what is there and stops (silver first,
then both gold streams); a processing-time trigger keeps all three running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.constants import (
    ANOMALY_SCHEMA,
    BRONZE_SCHEMA,
    MINUTE_AGG_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    WATERMARK_DELAY,
    WATERMARK_DELAY_S,
)
from fleetpulse.operators import commit_watermark as cw
from fleetpulse.operators import gold
from fleetpulse.operators.expectations import SILVER_RULES, Rule, rule_metric_columns
from fleetpulse.operators.silver import first_readings
from fleetpulse.sources.tables import ANOMALIES_TABLE, MINUTE_AGG_TABLE, SILVER_TABLE, create_tables
from fleetpulse.streaming import storage
from pyspark.sql import types as T

LATE, BEHIND = "late", "behind"
# Up to so many commits (three weeks of one every 2 seconds, about 50 MB) every task gets
# the watermarks of all of them. Beyond that, Spark chooses how to join.
FEW_COMMITS = 1_000_000
SILVER_TABLE_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
STATE_SCHEMA = (
    "newest bigint, last_commit timestamp, newest_before_last bigint, live array<struct<batch_id: bigint, newest: bigint>>"
)
PROGRESS_SCHEMA = "batch_id bigint, n_rows bigint, n_invalid bigint, n_late bigint, n_added bigint, first_watermark timestamp"


@dataclass(frozen=True)
class PipelineLayout:
    """Where the pipeline keeps its tables and checkpoints, under one root."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def silver(self) -> str:
        return self.table(SILVER_TABLE)

    @property
    def minute_agg(self) -> str:
        return self.table(MINUTE_AGG_TABLE)

    @property
    def anomalies(self) -> str:
        return self.table(ANOMALIES_TABLE)

    def minutes(self, batch_id: int, revision: int = 0) -> str:
        return f"{self.minute_agg}/revision={revision}/batch_id={batch_id}"

    def set_aside(self, kind: str) -> str:
        """Readings kept out of silver, as they are ``late`` or ``behind`` the gold streams."""
        return f"{self.root}/set_aside/{kind}"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def silver_progress(self) -> str:
        return f"{self.checkpoint('silver')}/progress"


@dataclass(frozen=True)
class SilverState:
    """What the silver stream remembers between micro-batches. It stands in the
    progress row of each.

    ``newest`` is the largest event time so far in epoch microseconds, and
    ``newest_before_last`` the largest before ``last_commit``: a commit that goes
    on in the next micro-batch is judged by the same watermark. ``live`` lists the
    batches whose rows may still be repeated; their keys are in the silver table.
    """

    newest: int | None = None
    last_commit: dt.datetime | None = None
    newest_before_last: int | None = None
    live: tuple[tuple[int, int], ...] = ()

    def prior(self) -> Column | None:
        """Largest event time before each commit, as far as earlier batches know."""
        if self.last_commit is None:
            return None
        known = [F.timestamp_micros(F.lit(x).cast("bigint")) for x in (self.newest_before_last, self.newest)]
        return F.when(F.col(cw.COMMIT) <= F.lit(self.last_commit), known[0]).otherwise(known[1])


class SilverBatch:
    """``foreachBatch`` body of the silver stream. Deterministic per batch id.

    A batch is written beside the table and appears in it by one rename, so
    readers see all of it or nothing, and a batch once published is never written
    again. This needs a file system that renames folders atomically.
    """

    def __init__(
        self,
        layout: PipelineLayout,
        delay_s: int = WATERMARK_DELAY_S,
        rules: tuple[Rule, ...] = SILVER_RULES,
        catalog_table: str | None = None,
    ):
        self.layout = layout
        self.catalog_table = catalog_table
        self.delay_s = delay_s
        self.rules = rules
        self._latest = (-1, SilverState())  # the last batch done here and the state after it

    def _progress_dir(self, batch_id: int) -> str:
        return f"{self.layout.silver_progress}/batch_id={batch_id}"

    def _prior_state(self, spark: SparkSession, batch_id: int) -> SilverState:
        """State after the batch before this one, read only after a restart."""
        known, state = self._latest
        if known == batch_id - 1:
            return state
        row = spark.read.schema(STATE_SCHEMA).parquet(self._progress_dir(batch_id - 1)).first()
        return SilverState(row.newest, row.last_commit, row.newest_before_last, tuple(map(tuple, row.live)))

    def _known_keys(self, spark: SparkSession, state: SilverState) -> DataFrame:
        """Keys that an on-time copy may still repeat."""
        paths = [f"{self.layout.silver}/batch_id={batch}" for batch, _ in state.live]
        known = spark.read.schema(SILVER_SCHEMA).parquet(*paths).select("device_id", "event_time")
        if state.newest_before_last is None:
            return known
        horizon = F.lit(state.newest_before_last - self.delay_s * 1_000_000)
        return known.where(F.col("event_time") > F.timestamp_micros(horizon))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out_dir, progress_dir = f"{self.layout.silver}/batch_id={batch_id}", self._progress_dir(batch_id)
        if storage.exists(spark, progress_dir):
            return  # replay of a batch that already completed

        state = self._prior_state(spark, batch_id)
        # Pass and fail counts of the quality rules, collected by the first action on the batch.
        rule_counts = Observation(f"silver_rules_{batch_id}")
        batch = batch.observe(rule_counts, *rule_metric_columns(self.rules))
        typed = cw.typed_rows(batch, self.rules)
        # One row a commit, however many readings it has: the readings needn't be shuffled to find theirs.
        marks, n_commits = storage.measured(cw.commit_watermarks(typed, self.delay_s, state.prior()))
        judged = cw.mark_late(typed, F.broadcast(marks) if n_commits <= FEW_COMMITS else marks)
        micros = F.unix_micros("event_time")
        delay = self.delay_s * 1_000_000
        on_time = F.col("valid") & ~F.col("late")
        # Up to here the gold streams may have closed the windows of a commit seen in part.
        behind = F.lit(False) if state.newest is None else micros <= state.newest - delay
        stats = judged.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~F.col("valid")).alias("n_invalid"),
            F.count_if(F.col("valid") & F.col("late")).alias("n_late"),
            F.count_if(on_time & behind).alias("n_behind"),
            F.min("watermark").alias("first_watermark"),
            F.max(cw.COMMIT).alias("last_commit"),
            F.max(F.when(F.col("valid"), micros)).alias("newest"),
            (F.unix_micros(F.max_by("watermark", cw.COMMIT)) + delay).alias("newest_before_last"),
        ).first()
        # Later copies of a late reading are late too, so the first copy on time is the first of all.
        n_on_time = stats.n_rows - stats.n_invalid - stats.n_late
        added = first_readings(judged.where(on_time), n_on_time)
        known = storage.measured(self._known_keys(spark, state))[0] if state.live else None
        if known:
            added = added.join(known, ["device_id", "event_time"], "left_anti")
        added = added.select(*SILVER_COLUMNS)
        if stats.n_behind:
            storage.publish(spark, added.where(behind), f"{self.layout.set_aside(BEHIND)}/batch_id={batch_id}", self.layout.staging)
            added = added.where(~behind)
        if stats.n_late:
            late = judged.where("valid AND late").select(*SILVER_COLUMNS)
            storage.publish(spark, late, f"{self.layout.set_aside(LATE)}/batch_id={batch_id}", self.layout.staging)
        storage.publish(spark, added, out_dir, self.layout.staging)
        for kept in filter(None, (marks, known)):
            kept.unpersist()
        if self.catalog_table:
            spark.sql(f"ALTER TABLE {self.catalog_table} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")

        kept = spark.read.schema(SILVER_SCHEMA).parquet(out_dir).agg(F.count("*"), F.max(micros)).first()
        state = self._next_state(state, stats, [(batch_id, kept[1])] if kept[0] else [])
        counts = rule_counts.get
        progress = spark.createDataFrame(
            [
                (batch_id, stats.n_rows, stats.n_invalid, stats.n_late, kept[0], stats.first_watermark)
                + (*counts.values(), state.newest, state.last_commit, state.newest_before_last, list(state.live))
            ],
            ", ".join([PROGRESS_SCHEMA, *(f"{rule} bigint" for rule in counts), STATE_SCHEMA]),
        )
        storage.publish(spark, progress.coalesce(1), progress_dir, self.layout.staging)
        self._latest = (batch_id, state)

    def _next_state(self, state: SilverState, stats: Row, added: list[tuple[int, int]]) -> SilverState:
        """State after a batch with these ``stats``, which ``added`` readings to silver or none."""
        largest = lambda *values: max((x for x in values if x is not None), default=None)
        last = stats.last_commit or state.last_commit
        before = state.newest_before_last if last == state.last_commit else largest(state.newest, stats.newest_before_last)
        horizon = None if before is None else before - self.delay_s * 1_000_000
        live = [x for x in (*state.live, *added) if horizon is None or x[1] > horizon]
        return SilverState(largest(state.newest, stats.newest), last, before, tuple(live))


def read_bronze_stream(
    spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None, nested: bool = False
) -> DataFrame:
    """Bronze as a stream of Parquet files under ``source`` (optionally only
    files matching ``glob``, or also those in folders), in arrival order."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("recursiveFileLookup", nested)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def read_silver_stream(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """What the silver stream adds, without the partitions that repairs add."""
    arrivals = f"{layout.silver}/batch_id=[0-9]*"
    return spark.readStream.schema(SILVER_TABLE_SCHEMA).option("basePath", layout.silver).parquet(arrivals)


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_silver(
    bronze: DataFrame, layout: PipelineLayout, trigger: str = "2 seconds", schema: str | None = None
) -> StreamingQuery:
    table = f"`{schema}`.`{SILVER_TABLE}`" if schema else None
    writer = (
        bronze.writeStream.queryName(f"silver_{abs(hash(layout.root))}")
        .foreachBatch(SilverBatch(layout, catalog_table=table))
        .option("checkpointLocation", layout.checkpoint("silver"))
    )
    return _trigger(writer, trigger).start()


def _start_gold(
    frame: DataFrame, layout: PipelineLayout, table: str, checkpoint: str, trigger: str, schema: str | None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        target = layout.minutes(batch_id) if table == MINUTE_AGG_TABLE else f"{layout.table(table)}/batch_id={batch_id}"
        if storage.exists(batch.sparkSession, target):  # a replay: only the stream's state needs it
            batch.write.format("noop").mode("overwrite").save()
        else:
            storage.publish(batch.sparkSession, batch, target, layout.staging)
        if schema and table == MINUTE_AGG_TABLE:
            name_minutes(batch.sparkSession, schema, {batch_id: target})

    writer = frame.writeStream.outputMode("append").foreachBatch(write)
    return _trigger(writer.option("checkpointLocation", layout.checkpoint(checkpoint)), trigger).start()


def start_minute_agg(
    spark: SparkSession, layout: PipelineLayout, trigger: str = "2 seconds", schema: str | None = None
) -> StreamingQuery:
    agg = gold.minute_aggregates(read_silver_stream(spark, layout), delay=WATERMARK_DELAY)
    return _start_gold(agg, layout, MINUTE_AGG_TABLE, "minute_agg", trigger, schema)


def start_anomalies(
    spark: SparkSession, layout: PipelineLayout, trigger: str = "2 seconds", schema: str | None = None
) -> StreamingQuery:
    anoms = gold.anomalies(read_silver_stream(spark, layout))
    return _start_gold(anoms, layout, ANOMALIES_TABLE, "anomalies", trigger, schema)


def ensure_tables(spark: SparkSession, layout: PipelineLayout, schema: str | None = None) -> None:
    """Create the table folders, and catalog entries when ``schema`` is given."""
    for path in (layout.silver, layout.minute_agg, layout.anomalies):
        storage.make_folder(spark, path)
    if schema:
        create_tables(
            spark,
            schema,
            {SILVER_TABLE: layout.silver, MINUTE_AGG_TABLE: layout.minute_agg, ANOMALIES_TABLE: layout.anomalies},
        )


def run_pipeline(
    spark: SparkSession,
    bronze: DataFrame,
    layout: PipelineLayout,
    trigger: str = "2 seconds",
    schema: str | None = None,
    gold_tables: tuple[str, ...] = (MINUTE_AGG_TABLE, ANOMALIES_TABLE),
) -> list[StreamingQuery]:
    """Start (or resume from the checkpoints) the silver stream and those that
    feed ``gold_tables``.

    With ``availableNow`` the call returns after all input is processed:
    silver drains first so the gold streams see its final batches."""
    from fleetpulse.streaming.repair import add_readings

    ensure_tables(spark, layout, schema)
    silver = start_silver(bronze, layout, trigger, schema)
    drain = trigger == "availableNow"
    if drain:
        silver.awaitTermination()
    starters = {MINUTE_AGG_TABLE: start_minute_agg, ANOMALIES_TABLE: start_anomalies}
    queries = [silver, *(starters[table](spark, layout, trigger, schema) for table in gold_tables)]
    if drain:
        for query in queries:
            query.awaitTermination()
        if storage.exists(spark, layout.set_aside(BEHIND)):
            add_readings(spark, layout, BEHIND, schema)
    return queries


def stop_pipeline(queries: list[StreamingQuery]) -> None:
    """Stop the streams, silver first. A batch that this interrupts is done again
    on the next start."""
    for q in queries:
        if q.isActive:
            q.stop()


def read_silver(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    return spark.read.schema(SILVER_TABLE_SCHEMA).parquet(layout.silver).select(*SILVER_COLUMNS)


def read_minute_agg(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    return minute_partitions(spark, layout).select(*MINUTE_AGG_SCHEMA.names)


def minute_partitions(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """The per-minute table with the ``batch_id`` of each row. A repair writes changed
    partitions once more, as a later revision; only the latest one counts."""
    fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in MINUTE_AGG_SCHEMA)
    rows = spark.read.schema(f"{fields}, revision bigint, batch_id bigint").parquet(layout.minute_agg)
    latest: dict[int, int] = {}
    for revision in sorted(storage.partition_values(spark, layout.minute_agg, "revision")):
        for batch in storage.batch_ids(spark, f"{layout.minute_agg}/revision={revision}"):
            if batch in latest:
                rows = rows.where(f"NOT (revision = {latest[batch]} AND batch_id = {batch})")
            latest[batch] = revision
    return rows


def name_minutes(spark: SparkSession, schema: str, partitions: dict[int, str]) -> None:
    """Let partitions of the catalog's per-minute table name these folders."""
    table = f"`{schema}`.`{MINUTE_AGG_TABLE}`"
    for batch, path in partitions.items():
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch_id={batch}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} PARTITION (batch_id={batch}) SET LOCATION '{path}'")


def read_anomalies(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    return spark.read.schema(ANOMALY_SCHEMA).option("recursiveFileLookup", True).parquet(layout.anomalies)


def read_silver_progress(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """One row per silver micro-batch: rows received, invalid, late (dropped
    behind the watermark), added, and the pass/fail counts of each rule."""
    return spark.read.parquet(layout.silver_progress)


def table_counts(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """One row per pipeline table with its row count."""
    parts = [
        (SILVER_TABLE, read_silver(spark, layout)),
        (MINUTE_AGG_TABLE, read_minute_agg(spark, layout)),
        (ANOMALIES_TABLE, read_anomalies(spark, layout)),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out
