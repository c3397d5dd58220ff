"""Publishing jobs: readings to their topics, and topic mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.codec import encode_payload
from sensorwatch.operators.decode import long_readings
from sensorwatch.plans.decoding import DECODED_READINGS_SQL
from sensorwatch.session import run_dir
from sensorwatch.sources.tables import read_all_envelopes, read_table
from sensorwatch.sources.transport import FileTopics
from sensorwatch.specs import SENSORS, TEMPERATURE

PUBLISH_READINGS_SQL = DECODED_READINGS_SQL + """
SELECT CASE sensor WHEN 'temperature' THEN 'sensor-suhu-gudang' ELSE 'sensor-kelembaban-gudang' END AS topic,
       CAST(NULL AS BLOB) AS key,
       encode(CASE sensor
                WHEN 'temperature' THEN json_object('gudang_id', warehouse_id, 'suhu', reading)
                ELSE json_object('gudang_id', warehouse_id, 'kelembaban', reading) END::VARCHAR) AS value
FROM readings
WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL
"""

MIRROR_TOPIC_SQL = """
SELECT 'sensor-suhu-gudang-mirror' AS topic, key, value FROM suhu_envelopes
"""

DEFAULT_MIRROR_TOPIC = "sensor-suhu-gudang-mirror"


def publish_readings_to(readings: DataFrame, topics) -> None:
    """Publish long-format readings as keyless JSON messages on each sensor's topic.

    Only readings with both a warehouse id and a value are sent, one message
    per row, as the producers do.
    """
    complete = readings.where(F.col("warehouse_id").isNotNull() & F.col("reading").isNotNull())
    for spec in SENSORS:
        own = complete.where(F.col("sensor") == spec.sensor)
        messages = own.select(
            F.lit(None).cast("binary").alias("key"),
            encode_payload(spec, F.col("warehouse_id"), F.col("reading")).alias("value"),
        )
        topics.publish(messages, spec.topic)


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed readings to fresh topics and read the messages back.

    Output: ``(topic, key, value)`` of every published message.
    """
    topics = FileTopics(f"{run_dir(spark, 'publish_readings')}/topics")
    publish_readings_to(long_readings(read_all_envelopes(spark, folder)), topics)
    parts = [topics.read(spark, spec.topic).select("topic", "key", "value") for spec in SENSORS]
    return parts[0].unionByName(parts[1])


def mirror_topic(spark: SparkSession, folder: str, target: str = DEFAULT_MIRROR_TOPIC) -> DataFrame:
    """Copy every landed temperature record, key and value unchanged, to ``target``.

    Output: the target topic's records read back as ``(topic, key, value)``.
    """
    topics = FileTopics(f"{run_dir(spark, 'mirror_topic')}/topics")
    records = read_table(spark, folder, TEMPERATURE.landed_table).select("key", "value")
    topics.publish(records, target)
    return topics.read(spark, target).select("topic", "key", "value")
