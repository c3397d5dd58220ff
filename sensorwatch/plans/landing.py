"""Landing-quality jobs over the raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.operators import landing as ops
from sensorwatch.sources.tables import union_envelopes, write_table

_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT * FROM (SELECT * FROM suhu_envelopes UNION ALL SELECT * FROM kelembaban_envelopes)
)
"""

LANDING_DEDUP_SQL = _RECORDS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM records
"""

OFFSET_GAPS_SQL = _RECORDS_SQL + """
, nexts AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM records
)
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - "offset" - 1 AS missing
FROM nexts WHERE next_offset > "offset" + 1
"""

LATE_RECORDS_SQL = _RECORDS_SQL + """
, prior AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records
)
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM prior WHERE epoch_us(prior_max) - epoch_us("timestamp") > 10000000
"""

RETRY_DUPLICATES_SQL = _RECORDS_SQL + """
SELECT topic, value, "timestamp", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM records WHERE value IS NOT NULL
GROUP BY topic, value, "timestamp" HAVING count(*) >= 2
"""

MESSAGE_RATE_PER_MINUTE_SQL = _RECORDS_SQL + """
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages
FROM records GROUP BY ALL
"""


def landing_dedup(spark: SparkSession, folder: str, table: str = "landed_records", output: str | None = None) -> DataFrame:
    """Each broker record once, written as ``table`` (replaced on rerun)."""
    return write_table(ops.dedup_records(union_envelopes(spark, folder)), table, output)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return ops.offset_gaps(union_envelopes(spark, folder))


def late_records(spark: SparkSession, folder: str, lateness_s: float = 10) -> DataFrame:
    """Records that reached their partition over ``lateness_s`` behind an earlier one."""
    return ops.late_records(union_envelopes(spark, folder), lateness_s)


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the sender published more than once."""
    return ops.retry_duplicates(union_envelopes(spark, folder))


def message_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per topic and event-time minute."""
    return ops.message_rate(union_envelopes(spark, folder), "minute")
