"""fleetpulse: sensor telemetry analytics on Apache Spark.

Raw readings (bronze) are cleaned into a deduplicated silver table, rolled
up into per-minute gold statistics and filtered into an anomaly table, in
batch or as Structured Streaming jobs; reports, data-quality checks and
learned device profiles read those tables.
"""

__version__ = "0.1.0"
