"""Daily summaries of clean readings, and what is made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.operators.incidents import SERIES, too_high
from sensorwatch.operators.pairing import floor_div

SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Size of a day's sketch; its percentiles are off by under 1 percent of the readings, merged or not.
SKETCH_SIZE = 400


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(time), 86_400_000_000).cast("int"))


def daily_climate(readings: DataFrame) -> DataFrame:
    """Per sensor, warehouse and UTC day: readings, their lowest, highest and mean, and how many were too high."""
    return readings.groupBy(*SERIES, utc_day("event_time").alias("day")).agg(
        F.count("*").alias("readings"),
        F.min("reading").alias("lowest"),
        F.max("reading").alias("highest"),
        F.avg("reading").alias("mean"),
        F.count_if(too_high()).alias("too_high"),
    )


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Per sensor, warehouse and UTC day, the number of readings and a mergeable sketch of their distribution."""
    return readings.groupBy(*SERIES, utc_day("event_time").alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_bigint(F.col("reading").cast("long"), SKETCH_SIZE).alias("sketch")
    )


def merged_percentiles(sketches: DataFrame, period: Column, name: str) -> DataFrame:
    """Percentiles over any ``period`` of days, from their sketches alone."""
    merged = sketches.groupBy(*SERIES, period.alias(name)).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    shares = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(p) for p, q in SHARES.items()]
    return merged.select(*SERIES, name, "readings", *shares)
