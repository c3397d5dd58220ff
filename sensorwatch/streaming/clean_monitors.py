"""Monitors over clean readings: incidents as they end, a live status board, and alarms for silent sensors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorwatch.operators.board import SILENCE_S, latest_readings, reporting_spans, silences, status_board
from sensorwatch.operators.cleaning import READING_KEY, trusted_readings
from sensorwatch.operators.incidents import INCIDENT_GAP_S, SERIES, too_high
from sensorwatch.session import session_setting
from sensorwatch.sources.tables import delete_own
from sensorwatch.specs import SENSORS, WATERMARK_DELAY_S
from sensorwatch.streaming.compaction import BATCH_COLUMN, batches_beyond
from sensorwatch.streaming.join import watermark_late_data
from sensorwatch.streaming.monitors import start_to_folder
from sensorwatch.streaming.sinks import BatchFolderWriter

#: Versions of a board that stay for readers that still have them open.
KEPT_VERSIONS = 10


def trusted_stream(spark: SparkSession, topics, starting: str = "earliest") -> DataFrame:
    """Usable readings of both topics as one stream, repeats included."""
    return trusted_readings({spec: topics.read_stream(spark, spec.topic, starting) for spec in SENSORS})


def incident_stream(readings: DataFrame, gap_s: float = INCIDENT_GAP_S, delay_s: float = WATERMARK_DELAY_S) -> DataFrame:
    """``sensor, warehouse_id, started_at, ended_at, peak, alerts`` of each incident, once it is over.

    An incident is over when the latest reading of any warehouse, less
    ``delay_s``, lies more than ``gap_s`` behind its last alert.  Alerts that
    arrive later than ``delay_s`` may be left out; repeats count once.
    """
    # The filter comes after the state, else Spark would let only alerts move the watermark on.
    alerts = watermark_late_data(readings, delay_s).dropDuplicates(READING_KEY).where(too_high())
    session = F.session_window("event_time", f"{round(gap_s * 1_000_000)} microseconds")
    totals = (F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.max("reading").alias("peak"), F.count("*").alias("alerts"))
    return alerts.groupBy(*SERIES, session).agg(*totals).drop("session_window")


def start_incident_monitor(
    spark: SparkSession,
    topics,
    output: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    starting: str = "earliest",
    gap_s: float = INCIDENT_GAP_S,
    delay_s: float = WATERMARK_DELAY_S,
) -> StreamingQuery:
    """Write each incident to ``output`` once it is over."""
    readings = trusted_stream(spark, topics, topics.lasting_start(spark, starting, checkpoint))
    return start_to_folder(incident_stream(readings, gap_s, delay_s), output, checkpoint, trigger)


class VersionWriter(BatchFolderWriter):
    """``foreachBatch`` handler writing each micro-batch's whole result as a new version.

    A version is one file, so readers see all of it or nothing.  Of the versions
    that this writer made, the last few stay.  The result is persisted meanwhile,
    so that the state is gone through once even if ``transform`` reads it twice.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame]):
        super().__init__(path, lambda result: transform(result).repartition(1))  # coalesce would also sort in one task
        self.made: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            super().__call__(batch, batch_id)
        finally:
            batch.unpersist()
        self.made.append(batch_id)
        while len(self.made) > KEPT_VERSIONS:
            delete_own(batch.sparkSession, f"{self.path}/{BATCH_COLUMN}={self.made.pop(0)}")


def start_versions(state: DataFrame, writer: VersionWriter, checkpoint: str, trigger: Mapping[str, object] | None) -> StreamingQuery:
    """Write a new version of the whole ``state`` after each micro-batch."""
    query = state.writeStream.outputMode("complete").foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (query.trigger(**trigger) if trigger else query).start()


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version in ``path``."""
    versions = batches_beyond(spark, path, schema, -1)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def start_board_monitor(
    spark: SparkSession,
    topics,
    output: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    starting: str = "earliest",
) -> StreamingQuery:
    """Keep a board of each warehouse's latest readings and status in ``output``, read with ``read_board``.

    The state is one row for each warehouse and outlives restarts, so a reading
    that arrives late, however late, never replaces a newer one.
    """
    latest = latest_readings(trusted_stream(spark, topics, topics.lasting_start(spark, starting, checkpoint)))
    return start_versions(latest, VersionWriter(output, status_board), checkpoint, trigger)


_READINGS = [T.StructField(name, kind) for s in SENSORS for name, kind in ((s.column, T.IntegerType()), (f"{s.column}_time", T.TimestampType()))]
_TEXTS = [T.StructField(name, T.StringType()) for name in ("warehouse_id", "status", "status_label")]
BOARD_SCHEMA = T.StructType([_TEXTS[0], *_READINGS, *_TEXTS[1:]])


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the board in ``path``."""
    return read_version(spark, path, BOARD_SCHEMA)


def start_silence_monitor(
    spark: SparkSession,
    topics,
    output: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    starting: str = "earliest",
    silence_s: float = SILENCE_S,
) -> StreamingQuery:
    """Keep the list of silent and resumed sensors in ``output``, read with ``read_silences``.

    Any reading of any sensor moves the clock on, so an alarm needs no further
    reading of the silent one.  A late reading corrects the alarms that it
    disproves, also after a restart.  The state, and each version, has a row for
    every silence there ever was; with very many, use a longer trigger interval.
    Readings are merged to stretches where they are read, so that the task that
    keeps a sensor of a warehouse never sorts all its readings.
    """
    spans = reporting_spans(trusted_stream(spark, topics, topics.lasting_start(spark, starting, checkpoint)), silence_s)
    with session_setting(spark, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"):
        return start_versions(spans, VersionWriter(output, lambda all_spans: silences(all_spans, silence_s)), checkpoint, trigger)


SILENCE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("sensor", "warehouse_id")] + [T.StructField(n, T.TimestampType()) for n in ("silent_since", "resumed_at")]
)


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """The newest list of silences in ``path``."""
    return read_version(spark, path, SILENCE_SCHEMA)
