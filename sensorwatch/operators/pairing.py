"""Event-time interval join of two reading streams.

A temperature reading pairs with every humidity reading of the same warehouse
whose event time lies within ``tolerance`` seconds of it, inclusive at both
ends and counted to the microsecond.  The join is many-to-many and inner.

Spark has no range join, and with the warehouse as the only equality key a
hot warehouse would compare every reading with every other one.  So both sides
also get a time bucket of width ``2 * tolerance``: a left row lands in the one
bucket holding its time, and a right row is copied into the (always two)
buckets its band ``[t - tolerance, t + tolerance]`` touches.  Joining on
warehouse, bucket and the original band finds each pair exactly once, in the
left row's bucket, and the shuffle key (warehouse, bucket) spreads a busy
warehouse over as many tasks as it has buckets.  The band stays a condition
on the two timestamp columns, so on streams Spark derives state eviction for
both sides from the watermarks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.specs import HUMIDITY, PAIR_TOLERANCE_S, TEMPERATURE

_BUCKET = "_band_bucket"
_RIGHT_KEY = "_right_key"
_MICROS = 1_000_000

PAIR_COLUMNS = ["warehouse_id", "temperature", "humidity", "temperature_time", "humidity_time"]


def floor_div(x: Column, width: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    w = F.lit(int(width))
    return ((x - F.pmod(x, w)) / w).cast("long")


def _micros(seconds: float) -> int:
    if seconds < 0:
        raise ValueError(f"a tolerance or width cannot be negative: {seconds}")
    return int(round(seconds * _MICROS))


def _interval(micros: int) -> Column:
    return F.expr(f"INTERVAL '{micros // _MICROS}.{micros % _MICROS:06d}' SECOND")


def band_bucket_width(tolerance_s: float, bucket_s: float | None = None) -> int:
    """Bucket width in microseconds: twice the tolerance unless given."""
    width = _micros(bucket_s) if bucket_s is not None else 2 * _micros(tolerance_s)
    return max(width, 1)


def _bucketed_sides(
    single: DataFrame,
    single_time: str,
    copied: DataFrame,
    copied_time: str,
    tolerance_us: int,
    width: int,
) -> tuple[DataFrame, DataFrame]:
    one = single.withColumn(_BUCKET, floor_div(F.unix_micros(F.col(single_time)), width))
    t = F.unix_micros(F.col(copied_time))
    many = copied.withColumn(
        _BUCKET,
        F.explode(F.sequence(floor_div(t - F.lit(tolerance_us), width), floor_div(t + F.lit(tolerance_us), width))),
    )
    return one, many


def _band(left_time: str, right_time: str, tolerance_us: int, streaming: bool) -> Column:
    """Times at most ``tolerance_us`` apart.

    Whole microseconds are compared, as adding an interval to a timestamp goes
    through the calendar and costs more than all the rest of a pair.  Streams
    need that form too, since Spark derives the eviction of state from it; it is
    only reached by pairs.
    """
    lt, rt = F.col(left_time), F.col(right_time)
    near = (F.unix_micros(lt) - F.unix_micros(rt)).between(-tolerance_us, tolerance_us)
    if not streaming:
        return near
    d = _interval(tolerance_us)
    return near & (lt >= rt - d) & (lt <= rt + d)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str,
    right_time: str,
    tolerance_s: float = PAIR_TOLERANCE_S,
    how: str = "inner",
    bucket_s: float | None = None,
    bucketed: bool = True,
) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal, non-null ``key`` and times within the band.

    Both inputs must carry ``key``; apart from it their column names must be
    distinct.  ``how`` is ``"inner"`` (all pairs, output has both sides'
    columns with ``key`` once) or ``"left_anti"`` (left rows with no partner).
    ``bucketed=False`` joins on the key and the band only: no copies of the
    right side, for live streams that hold only seconds of state per key.
    """
    tolerance_us = _micros(tolerance_s)
    width = band_bucket_width(tolerance_s, bucket_s)
    r = right.withColumnRenamed(key, _RIGHT_KEY)
    if bucketed:
        one, many = _bucketed_sides(left, left_time, r, right_time, tolerance_us, width)
        same_bucket = one[_BUCKET] == many[_BUCKET]
    else:
        one, many = left.withColumn(_BUCKET, F.lit(0)), r
        same_bucket = F.lit(True)
    cond = (F.col(key) == F.col(_RIGHT_KEY)) & same_bucket & _band(left_time, right_time, tolerance_us, left.isStreaming)
    # Both sides derive from the largest tables, so the join always shuffles
    # on (key, bucket); a sort-merge join spills instead of failing when a
    # busy bucket is large, and AQE still splits skewed partitions.
    joined = one.join(many.hint("merge"), cond, how)
    if how == "left_anti":
        return joined.drop(_BUCKET)
    return joined.drop(_BUCKET, _RIGHT_KEY)


def pair_readings(
    temperature: DataFrame,
    humidity: DataFrame,
    tolerance_s: float = PAIR_TOLERANCE_S,
    bucket_s: float | None = None,
    bucketed: bool = True,
) -> DataFrame:
    """All temperature-humidity pairs per warehouse within the band.

    Inputs are timed readings ``(warehouse_id, temperature|humidity,
    event_time)``.  Output: ``warehouse_id, temperature, humidity,
    temperature_time, humidity_time``.
    """
    left = temperature.select(
        "warehouse_id", TEMPERATURE.column, F.col("event_time").alias("temperature_time")
    )
    right = humidity.select("warehouse_id", HUMIDITY.column, F.col("event_time").alias("humidity_time"))
    pairs = interval_join(
        left,
        right,
        key="warehouse_id",
        left_time="temperature_time",
        right_time="humidity_time",
        tolerance_s=tolerance_s,
        bucket_s=bucket_s,
        bucketed=bucketed,
    )
    return pairs.select(*PAIR_COLUMNS)


def unpaired_rows(
    rows: DataFrame,
    rows_time: str,
    others: DataFrame,
    others_time: str,
    *,
    key: str = "warehouse_id",
    tolerance_s: float = PAIR_TOLERANCE_S,
) -> DataFrame:
    """Rows of ``rows`` with no row of ``others`` sharing the key within the band.

    A null key never pairs, so such rows are always returned; duplicates are
    kept as often as they occur.
    """
    others = others.select(key, F.col(others_time).alias("_other_time"))
    return interval_join(
        rows,
        others,
        key=key,
        left_time=rows_time,
        right_time="_other_time",
        tolerance_s=tolerance_s,
        how="left_anti",
    )


_SIDE = "_side"
_T_US = "_t_us"


def band_partner_counts(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str,
    right_time: str,
    counts: Mapping[str, Column],
    tolerance_s: float = PAIR_TOLERANCE_S,
) -> DataFrame:
    """Each left row with the number of right rows it would pair with.

    ``counts`` maps an output column name to a condition on right-row
    columns; each output counts the right rows within the band (same
    non-null key, times within ``tolerance_s``) that meet the condition.

    No pair is built: left rows and the bucket copies of right rows are
    placed in one partition per (key, bucket), ordered by time, and running
    counts over the right rows give each left row its partners in
    ``[t - tolerance, t + tolerance]``.  The cost is a sort and one pass, not
    the number of pairs, so a bucket crowded with readings (or with copies
    of one reading) stays linear.
    """
    tolerance_us = _micros(tolerance_s)
    width = band_bucket_width(tolerance_s)
    one, many = _bucketed_sides(left, left_time, right.where(F.col(key).isNotNull()), right_time, tolerance_us, width)
    one = one.withColumn(_SIDE, F.lit(0)).withColumn(_T_US, F.unix_micros(F.col(left_time)))
    flags = {name: F.when(cond, F.lit(1)).otherwise(F.lit(0)) for name, cond in counts.items()}
    many = many.select(
        F.col(key),
        _BUCKET,
        F.lit(1).alias(_SIDE),
        F.unix_micros(F.col(right_time)).alias(_T_US),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    both = one.unionByName(many, allowMissingColumns=True)
    # Partners in [t - tol, t + tol] are the right rows up to t + tol minus
    # those before t - tol.  Both are prefix frames, which Spark evaluates
    # incrementally; a sliding frame would re-aggregate its whole buffer for
    # every row and turn a crowded bucket quadratic.
    ordered = Window.partitionBy(key, _BUCKET).orderBy(_T_US)
    up_to_end = ordered.rangeBetween(Window.unboundedPreceding, tolerance_us)
    before_start = ordered.rangeBetween(Window.unboundedPreceding, -tolerance_us - 1)
    for name in counts:
        flag = F.when(F.col(_SIDE) == 1, F.col(name))
        both = both.withColumn(
            name, F.coalesce(F.sum(flag).over(up_to_end), F.lit(0)) - F.coalesce(F.sum(flag).over(before_start), F.lit(0))
        )
    out = both.where(F.col(_SIDE) == 0)
    return out.select(
        *left.columns, *(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in counts)
    )
