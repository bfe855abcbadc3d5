"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects. UTC makes window bounds and whole-second
# arithmetic independent of the machine; AQE re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Python tasks hold several batches of rows at once; long texts make them large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(
    master: str | None = None,
    app_name: str = "fleetpulse",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, pipeline tables and materialized intermediates go
    below it, so every executor and a restarted driver can reach them.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def set_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as the checkpoint folder unless the session already names one."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        pass
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:  # core settings may be read-only at runtime; the context keeps it
        pass
    return folder


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A session that names none gets one
    under its warehouse, the folder it already shares with its executors."""
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return set_checkpoint_dir_if_unset(spark, f"{warehouse}/_checkpoints")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint folder."""
    import uuid

    return f"{ensure_checkpoint_root(spark)}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"
