"""Command-line entry points for the long-running jobs.

    python -m hourglass batch-layer --tables DIR --view DIR [--as-of-s N]
    python -m hourglass speed-layer --root DIR (--kafka SERVERS | --log DIR) [--topic T] [--bounded]
                                    [--restart | --recover-from ARCHIVE]
    python -m hourglass archive-ingest --archive DIR --offsets DIR --checkpoints DIR (--kafka SERVERS | --log DIR)
    python -m hourglass file-ingest --landing DIR --output DIR --checkpoint DIR [--bounded]

On a cluster, submit this file with the package shipped to the executors
(``spark-submit --py-files hourglass.zip hourglass/__main__.py ...``).
Paths are shared storage the cluster can reach.  Live runs trigger every 4
seconds until stopped; ``--bounded`` consumes what is there and stops.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from hourglass.plans import batch
from hourglass.session import apply_recommended_conf
from hourglass.sources.event_stream import read_event_stream
from hourglass.sources.publish import DEFAULT_TOPIC
from hourglass.sources.tables import read_archive
from hourglass.streaming import ingest
from hourglass.streaming.common import finish
from hourglass.streaming.speed_layer import SpeedLayerPaths, recover_speed_layer, restart_speed_layer, start_speed_layer


def _stream(spark: SparkSession, args) -> object:
    if args.kafka:
        return read_event_stream(spark, args.topic, args.kafka, "kafka", args.max_per_trigger)
    return read_event_stream(spark, args.topic, args.log, "files", args.max_per_trigger)


def _wait(spark: SparkSession, queries, bounded: bool) -> None:
    if bounded:
        finish(*queries)
        return
    while all(q.isActive for q in queries):
        time.sleep(10)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourglass")
    sub = parser.add_subparsers(dest="job", required=True)

    b = sub.add_parser("batch-layer", help="counts and exact visitors of the recent archive, stored by hour")
    b.add_argument("--tables", required=True)
    b.add_argument("--view", required=True)
    b.add_argument("--as-of-s", type=int, default=None, help="cutoff in epoch seconds (default: now)")

    for name, text in (("speed-layer", "archive, expiring counts and visitor sketches"),
                       ("archive-ingest", "archive every parsed message with its log position")):
        s = sub.add_parser(name, help=text)
        s.add_argument("--topic", default=DEFAULT_TOPIC)
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka", help="bootstrap servers")
        src.add_argument("--log", help="folder of envelope Parquet files")
        s.add_argument("--max-per-trigger", type=int, default=None)
        s.add_argument("--bounded", action="store_true")
        if name == "speed-layer":
            s.add_argument("--root", required=True)
            begin = s.add_mutually_exclusive_group()
            begin.add_argument("--restart", action="store_true", help="resume from existing checkpoints")
            begin.add_argument("--recover-from", help="archive folder to continue after, when the checkpoints are lost")
        else:
            s.add_argument("--archive", required=True)
            s.add_argument("--offsets", required=True)
            s.add_argument("--checkpoints", required=True)

    f = sub.add_parser("file-ingest", help="parse edge-host log files landing in a folder")
    f.add_argument("--landing", required=True)
    f.add_argument("--output", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--suffix", default=".tsv")
    f.add_argument("--bounded", action="store_true")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hourglass-{args.job}").getOrCreate()
    apply_recommended_conf(spark)

    if args.job == "batch-layer":
        as_of = args.as_of_s if args.as_of_s is not None else int(time.time())
        batch.batch_layer(spark, args.tables, as_of_s=as_of, view_path=args.view)
    elif args.job == "speed-layer":
        paths = SpeedLayerPaths(args.root)
        if args.recover_from:
            source, fmt = (args.kafka, "kafka") if args.kafka else (args.log, "files")
            archive = read_archive(spark, args.recover_from)
            queries = recover_speed_layer(spark, args.topic, source, archive, paths, fmt, args.max_per_trigger, args.bounded)
        else:
            start = restart_speed_layer if args.restart else start_speed_layer
            queries = start(spark, _stream(spark, args), paths, bounded=args.bounded)
        _wait(spark, queries, args.bounded)
    elif args.job == "archive-ingest":
        q = ingest.start_archive_ingest(_stream(spark, args), args.archive, args.offsets, args.checkpoints, bounded=args.bounded)
        _wait(spark, [q], args.bounded)
    else:
        q = ingest.start_file_ingest(spark, args.landing, args.output, args.checkpoint, args.suffix, bounded=args.bounded)
        _wait(spark, [q], args.bounded)


if __name__ == "__main__":
    main()
