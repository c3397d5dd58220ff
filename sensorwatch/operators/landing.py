"""Checks on landed broker records: copies, gaps, lateness, retries, rate.

A broker record is identified by ``(topic, partition, offset)``.  At-least-once
landing can store a record twice (identical rows); both copies count once.

Offset-ordered scans (gaps, lateness) must not put a whole topic partition in
one task, because one partition may hold a large share of all records.  They
split each partition into fixed offset ranges ("chunks"): the row-level work
runs per chunk, and only one summary row per chunk crosses chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.operators.pairing import floor_div
from sensorwatch.specs import ENVELOPE_COLUMNS

RECORD_KEY = ["topic", "partition", "offset"]
_PART = ["topic", "partition"]
_CHUNK = "_chunk"

# Offsets per chunk: large enough that the per-chunk summary is tiny next to
# the records, small enough that a chunk sorts comfortably in one task.
DEFAULT_CHUNK_OFFSETS = 1 << 20
#: Offsets kept as the bits of one bigint.
BLOCK = 64


def dedup_records(envelopes: DataFrame) -> DataFrame:
    """One row per broker record, all seven envelope columns.

    Copies are identical in every column, so keeping any one is exact.
    """
    return envelopes.select(*ENVELOPE_COLUMNS).distinct()


def _chunked(envelopes: DataFrame, columns: list[str], chunk_offsets: int) -> DataFrame:
    return envelopes.select(*columns).withColumn(_CHUNK, floor_div(F.col("offset"), chunk_offsets))


def landed_edges(envelopes: DataFrame, chunk_offsets: int) -> DataFrame:
    """``topic, partition, offset, goes_on`` and the chunk, for landed offsets at an end of a run.

    The offsets of each block of 64 are gathered as the bits of one number,
    which combines map-side and ignores copies, so that a 64th of the records or
    less is shuffled and sorted.  ``goes_on`` tells that the next offset of the
    block is landed too; others may still go on in the next block.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("offset", F.lit(BLOCK)).cast("int"))
    blocks = envelopes.groupBy(*_PART, floor_div(F.col("offset"), BLOCK).alias("block")).agg(F.bit_or(bit).alias("bits"))
    above = F.shiftrightunsigned("bits", 1)
    ends = F.col("bits").bitwiseAND(F.bitwise_not(above.bitwiseAND(F.shiftleft("bits", 1))))
    has = lambda bits, i: F.getbit(bits, i) == 1
    places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: has(F.col("ends"), i))
    whole = F.array(F.lit(0), F.lit(BLOCK - 1))
    edges = blocks.withColumn("ends", ends).select("*", F.explode(F.when(F.col("bits") == -1, whole).otherwise(places)).alias("at"))
    offset = F.col("block") * BLOCK + F.col("at")
    return edges.select(*_PART, offset.alias("offset"), has(above, F.col("at")).alias("goes_on"), floor_div(offset, chunk_offsets).alias(_CHUNK))


def offset_gaps(envelopes: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Maximal runs of offsets missing strictly inside each topic partition.

    Output: ``topic, partition, first_missing, last_missing, missing``.
    Consecutive landed offsets ``a < b`` with ``b > a + 1`` give the run
    ``[a + 1, b - 1]``.  Pairs inside a chunk come from a ``lead`` over the
    chunk's ``landed_edges``; the pair that spans two chunks comes from the
    chunks' first and last offsets.
    """
    recs = landed_edges(envelopes, chunk_offsets)
    in_chunk = Window.partitionBy(*_PART, _CHUNK).orderBy("offset")
    inner = (
        recs.withColumn("_next", F.lead("offset").over(in_chunk))
        .where(~F.col("goes_on") & (F.col("_next") > F.col("offset") + 1))
        .select(*_PART, (F.col("offset") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"))
    )
    bounds = recs.groupBy(*_PART, _CHUNK).agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.max_by("goes_on", "offset").alias("_on")
    )
    across = Window.partitionBy(*_PART).orderBy(_CHUNK)
    between = (
        bounds.withColumn("_next_lo", F.lead("_lo").over(across))
        .where(~F.col("_on") & (F.col("_next_lo") > F.col("_hi") + 1))
        .select(*_PART, (F.col("_hi") + 1).alias("first_missing"), (F.col("_next_lo") - 1).alias("last_missing"))
    )
    return inner.unionByName(between).withColumn(
        "missing", F.col("last_missing") - F.col("first_missing") + 1
    )


def _carried_max(chunked: DataFrame) -> DataFrame:
    """The latest event time before each chunk of a topic partition, as ``_carry``."""
    # A maximum ignores landing copies, so the per-chunk summary aggregates
    # the scan directly, combining map-side before its (tiny) shuffle.
    chunk_max = chunked.groupBy(*_PART, _CHUNK).agg(F.max("timestamp").alias("_chunk_max"))
    earlier = Window.partitionBy(*_PART).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return chunk_max.withColumn("_carry", F.max("_chunk_max").over(earlier)).select(*_PART, _CHUNK, "_carry")


def with_prior_max(envelopes: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Every landed row, copies included, with ``prior_max`` as in ``arrival_lateness``.

    Whole rows go through the one shuffle of the running maximum, so they need
    no join with the result.
    """
    chunked = envelopes.withColumn(_CHUNK, floor_div(F.col("offset"), chunk_offsets))
    # A range of smaller offsets leaves out the row's own copies.
    before = Window.partitionBy(*_PART, _CHUNK).orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    running = chunked.withColumn("_in_chunk", F.max("timestamp").over(before))
    placed = running.join(_carried_max(chunked), [*_PART, _CHUNK])
    return placed.select(*envelopes.columns, F.greatest("_carry", "_in_chunk").alias("prior_max"))


def arrival_lateness(envelopes: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Each distinct record with the latest event time seen before it.

    Output: ``topic, partition, offset, timestamp, prior_max`` where
    ``prior_max`` is the greatest timestamp among records of the same topic
    partition with a smaller offset (null for a partition's first record).
    The running maximum is computed per chunk, and the maximum of all earlier
    chunks is carried in from a prefix maximum over the per-chunk summary.
    """
    chunked = _chunked(envelopes, [*RECORD_KEY, "timestamp"], chunk_offsets)
    # Copies are identical, so a distinct over these columns keeps each
    # record once; it combines copies map-side before any shuffle.
    recs = chunked.distinct()
    before = Window.partitionBy(*_PART, _CHUNK).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = recs.withColumn("_in_chunk", F.max("timestamp").over(before))
    carry = _carried_max(chunked)
    # Every chunk has a summary row, so an inner join keeps every record; it
    # also lets both branches share the one shuffle of the records.
    return running.join(carry, [*_PART, _CHUNK], "inner").select(
        *RECORD_KEY, "timestamp", F.greatest("_carry", "_in_chunk").alias("prior_max")
    )


def late_records(
    envelopes: DataFrame,
    lateness_s: float = 10,
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Records that arrived more than ``lateness_s`` behind an earlier record.

    Output: ``topic, partition, offset, timestamp, lateness_us``.
    """
    lateness = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))
    return (
        arrival_lateness(envelopes, chunk_offsets)
        .withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > F.lit(int(round(lateness_s * 1_000_000))))
        .select(*RECORD_KEY, "timestamp", "lateness_us")
    )


def retry_duplicates(envelopes: DataFrame) -> DataFrame:
    """Messages sent more than once: distinct records sharing value bytes and time.

    Output: ``topic, value, timestamp, records, first_offset, last_offset``.
    Landing copies are removed first (same offset is not a retry); the group
    count then runs with map-side partial aggregation, so even a very common
    payload is combined before the shuffle.
    """
    distinct = (
        envelopes.where(F.col("value").isNotNull())
        .select("topic", "partition", "offset", "value", "timestamp")
        .distinct()
    )
    return (
        distinct.groupBy("topic", "value", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("records") >= 2)
    )


def message_rate(envelopes: DataFrame, unit: str = "minute") -> DataFrame:
    """Distinct broker records per topic and event-time ``unit`` (default minute).

    Output: ``topic, <unit>, messages``.  A record landed twice counts once.
    """
    return (
        envelopes.select("topic", F.date_trunc(unit, F.col("timestamp")).alias(unit), "partition", "offset")
        .groupBy("topic", unit)
        .agg(F.count_distinct("partition", "offset").alias("messages"))
    )
