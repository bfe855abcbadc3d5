"""Run the bronze -> silver -> gold streams from the command line.

    python -m fleetpulse.streaming --bronze <bronze folder> --root <pipeline folder> [--trigger "2 seconds"]

``--trigger availableNow`` drains the current input and exits; any other
value is a processing-time interval and the streams run until interrupted,
then stop after their current batch. ``--schema`` registers the tables in
the session catalog with their comments and quality properties.
"""

from __future__ import annotations

import argparse

from fleetpulse.session import build_session
from fleetpulse.streaming import pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetpulse.streaming")
    parser.add_argument("--bronze", required=True, help="folder of bronze Parquet files")
    parser.add_argument("--glob", default=None, help="only bronze files matching this pattern")
    parser.add_argument("--root", required=True, help="folder for the pipeline tables and checkpoints")
    parser.add_argument("--trigger", default="2 seconds")
    parser.add_argument("--schema", default=None)
    args = parser.parse_args(argv)

    spark = build_session()
    bronze = pipeline.read_bronze_stream(spark, args.bronze, glob=args.glob)
    layout = pipeline.PipelineLayout(args.root.rstrip("/"))
    queries = pipeline.run_pipeline(spark, bronze, layout, trigger=args.trigger, schema=args.schema)
    if args.trigger != "availableNow":
        try:
            spark.streams.awaitAnyTermination()
        except KeyboardInterrupt:
            pass
        finally:
            pipeline.stop_pipeline(queries)
    pipeline.table_counts(spark, layout).show()


if __name__ == "__main__":
    main()
