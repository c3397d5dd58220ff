"""Command line: run a monitor until stopped, or a batch job once.

Monitors (run until stopped, or until all input is processed with --once)::

    python -m sensorwatch threshold-monitor --kafka HOST:9092 --output OUT --checkpoint CK
    python -m sensorwatch combined-monitor --file-topics ROOT --output OUT --checkpoint CK
    python -m sensorwatch critical-alert-monitor --landing FOLDER --output OUT --checkpoint CK --once
    python -m sensorwatch compact OUT

Batch jobs over a landing folder (result written as Parquet to --output, or
the job's own table for the backfills)::

    python -m sensorwatch run status_backfill --landing FOLDER
    python -m sensorwatch run late_records --landing FOLDER --output OUT
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import SparkSession

from sensorwatch.plans import alerts, cleaning, decoding, landing, pairs, topics
from sensorwatch.session import disk_backed_state, shuffle_partitions
from sensorwatch.sources.transport import FileTopics, KafkaTopics
from sensorwatch.streaming import clean_monitors, monitors
from sensorwatch.streaming.compaction import BATCH_COLUMN, compact_batches

BATCH_JOBS = {
    "decode_temperature": decoding.decode_temperature,
    "decode_humidity": decoding.decode_humidity,
    "decode_with_event_time": decoding.decode_with_event_time,
    "encode_readings": decoding.encode_readings,
    "payload_quarantine": decoding.payload_quarantine,
    "temperature_alerts": alerts.temperature_alerts,
    "humidity_alerts": alerts.humidity_alerts,
    "temperature_alert_text": alerts.temperature_alert_text,
    "humidity_alert_text": alerts.humidity_alert_text,
    "spec_threshold_alerts": alerts.spec_threshold_alerts,
    "alert_backfill": alerts.alert_backfill,
    "alert_share": alerts.alert_share,
    "interval_join": pairs.interval_join,
    "pair_projection": pairs.pair_projection,
    "classify_status": pairs.classify_status,
    "critical_alerts": pairs.critical_alerts,
    "status_report_text": pairs.status_report_text,
    "status_backfill": pairs.status_backfill,
    "status_mix": pairs.status_mix,
    "unpaired_readings": pairs.unpaired_readings,
    "join_fanout_by_warehouse": pairs.join_fanout_by_warehouse,
    "windowed_status_counts": pairs.windowed_status_counts,
    "warehouse_last_seen": decoding.warehouse_last_seen,
    "landing_dedup": landing.landing_dedup,
    "offset_gaps": landing.offset_gaps,
    "late_records": landing.late_records,
    "retry_duplicates": landing.retry_duplicates,
    "sensor_junk_readings": alerts.sensor_junk_readings,
    "message_rate_per_minute": landing.message_rate_per_minute,
    "publish_readings": topics.publish_readings,
    "mirror_topic": topics.mirror_topic,
    "late_critical_alerts": pairs.late_critical_alerts,
    "recovered_readings": cleaning.recovered_readings,
    "clean_readings": cleaning.clean_readings,
    "alert_incidents": cleaning.alert_incidents,
    "current_warehouse_status": cleaning.current_warehouse_status,
    "daily_climate_log": cleaning.daily_climate_log,
    "reading_percentiles": cleaning.reading_percentiles,
    "nearest_reading_status": cleaning.nearest_reading_status,
    "status_timeline": cleaning.status_timeline,
}
WRITES_ITS_OWN_TABLE = {
    "status_backfill", "alert_backfill", "landing_dedup", "payload_quarantine",
    "recovered_readings", "clean_readings", "daily_climate_log", "reading_percentiles", "status_timeline",
}
MONITORS = {
    "threshold-monitor": monitors.start_threshold_monitor,
    "alert-once-monitor": partial(monitors.start_threshold_monitor, alerts=monitors.alert_once_stream),
    "combined-monitor": monitors.start_combined_monitor,
    "critical-alert-monitor": monitors.start_critical_alert_monitor,
    "status-counts-monitor": monitors.start_status_counts_monitor,
    "incident-monitor": clean_monitors.start_incident_monitor,
    "board-monitor": clean_monitors.start_board_monitor,
    "silence-monitor": clean_monitors.start_silence_monitor,
}


def session(app: str) -> SparkSession:
    spark = SparkSession.builder.appName(app).getOrCreate()
    disk_backed_state(spark)
    return spark


def _topics(args):
    if args.kafka:
        limit = {"maxOffsetsPerTrigger": str(args.max_per_trigger)} if args.max_per_trigger else None
        return KafkaTopics(args.kafka, stream_options=limit)
    limit = {"maxFilesPerTrigger": str(args.max_per_trigger)} if args.max_per_trigger else None
    if args.file_topics:
        return FileTopics(args.file_topics, stream_options=limit)
    return FileTopics.landing_folder(args.landing, stream_options=limit)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in MONITORS:
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka", help="bootstrap servers of the broker")
        src.add_argument("--file-topics", help="folder of Parquet topic folders")
        src.add_argument("--landing", help="folder of landed topic tables")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--starting", default="latest", choices=["earliest", "latest"])
        p.add_argument("--trigger-seconds", type=float, default=None)
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name in ("combined-monitor", "critical-alert-monitor"):
            p.add_argument(
                "--no-buckets",
                action="store_true",
                help="join on warehouse and band only; for live feeds with seconds of state per warehouse",
            )
        if name == "combined-monitor":
            p.add_argument("--critical-output", help="also write the critical alert feed here, from the same join")
        p.add_argument(
            "--state-partitions",
            type=int,
            default=None,
            help="shuffle partitions of a new query's state (fixed by its checkpoint afterwards)",
        )
        p.add_argument(
            "--max-per-trigger",
            type=int,
            default=None,
            help="bound each micro-batch: records per trigger for Kafka, files for file topics",
        )
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("--landing", required=True)
    run.add_argument("--output")
    compact = sub.add_parser("compact", help="merge a monitor's finished batches into large files")
    compact.add_argument("output", help="folder that the monitor writes to (one for each sensor of an alert monitor)")
    args = parser.parse_args(argv)

    if args.command == "compact":
        spark = session("sensorwatch-compact")
        schema = spark.read.parquet(args.output).drop(BATCH_COLUMN).schema
        print(f"{compact_batches(spark, args.output, schema)} batches merged")
        return 0

    if args.command == "run":
        if args.job not in WRITES_ITS_OWN_TABLE and not args.output:
            parser.error("--output is required for this job")
        spark = session(f"sensorwatch-{args.job}")
        if args.job in WRITES_ITS_OWN_TABLE:
            BATCH_JOBS[args.job](spark, args.landing, output=args.output)
        else:
            BATCH_JOBS[args.job](spark, args.landing).write.parquet(args.output)
        return 0

    spark = session(f"sensorwatch-{args.command}")
    trigger = {"availableNow": True} if args.once else (
        {"processingTime": f"{args.trigger_seconds} seconds"} if args.trigger_seconds else None
    )
    topics_ = _topics(args)
    partitions = args.state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffle_partitions(spark, partitions):
        queries = _start_monitor(spark, args, topics_, trigger)
    try:
        monitors.run_until_stopped(spark, queries)
    except KeyboardInterrupt:
        for q in queries:
            q.stop()
    return 0


def _start_monitor(spark: SparkSession, args, topics_, trigger) -> list:
    options = {}
    if "no_buckets" in args:
        options["bucketed"] = not args.no_buckets
    if "critical_output" in args:
        options["critical_output"] = args.critical_output
    started = MONITORS[args.command](spark, topics_, args.output, args.checkpoint, trigger=trigger, starting=args.starting, **options)
    return started if isinstance(started, list) else [started]


if __name__ == "__main__":
    sys.exit(main())
