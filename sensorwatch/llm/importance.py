"""Importance resampling: documents drawn so that their wording comes close to a target's.

Words and word pairs are hashed to a fixed number of buckets.  A bucket weighs
as much more as it is more frequent in the target than in the corpus, and a
document weighs the mean over its features.  With seeded noise on top, the
highest scores are a weighted draw without replacement.

The scores are ranked by parallel sorting with regular sampling: each partition
is sorted on its own, evenly spaced rows of these runs give the borders of
segments, the segments are sorted alone, and the sizes of those before it turn
a row's place in its segment into its rank among all documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved
from sensorwatch.sources.tables import read_table

BUCKETS = 10_000
#: ASCII as words see it: A-Z as a-z, and all but letters and digits as spaces.
FOLDED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: A text's features are made for so many bytes at a time.
STRETCH = 1 << 20

#: Segments for each shuffle partition, and sampled rows for each segment.
SEGMENTS, SAMPLES = 4, 16
#: Low bits of monotonically_increasing_id() that count rows within a partition.
PLACE_BITS = (1 << 33) - 1


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each stretch of a UTF-8 text, and the buckets of its words and word pairs."""
    text, start, last = text.translate(FOLDED), 0, []
    while start < len(text):
        end = text.find(b" ", start + STRETCH)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        single = [crc32(w) for w in words]
        pairs = [crc32(w, crc32(b" ", before)) for before, w in zip([*last, *single], words if last else words[1:], strict=False)]
        yield len(words), np.array(single + pairs, np.int64) % BUCKETS
        start, last = end, single[-1:] or last


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in texts.cast(pa.binary()))


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in as_bytes(batch["text"]):
                for _, buckets in feature_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, one added to each count."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_weights(texts: pa.Array, gains: np.ndarray) -> pa.Array:
    rows = []
    for text in as_bytes(texts):
        n_words = n_features = total = 0
        for words, buckets in feature_buckets(text):
            n_words, n_features, total = n_words + words, n_features + len(buckets), total + int(gains[buckets].sum())
        rows.append((n_words, n_features, total // max(n_features, 1)))
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([*map(pa.array, columns)], ["n_words", "n_features", "weight"])


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), F.lit(8)), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def with_ranks(scored: DataFrame, ranked: Column, percent: int) -> DataFrame:
    """Adds ``rank`` among the rows that are ``ranked``: 1 for the highest ``score``, ties to the smaller ``doc_id``.

    Only the first ``percent`` of them get one.  Segments that lie wholly
    behind those are not sorted.  The borders held by the driver depend on the
    number of shuffle partitions, not on the rows.
    """
    spark = scored.sparkSession
    order = [F.desc("score"), F.asc("doc_id")]
    runs = saved(scored.withColumn("ranked", ranked).sortWithinPartitions(F.desc("ranked"), *order).withColumn("place", F.monotonically_increasing_id()), "importance-runs")
    rows = runs.where("ranked")
    count = rows.count()
    drawn = count * percent // 100
    segments = SEGMENTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, count // (segments * SAMPLES))
    # Each run starts to count elsewhere, so that short runs are sampled too.
    place = F.col("place").bitwiseAND(F.lit(PLACE_BITS)) + F.xxhash64(F.shiftright("place", 33))
    samples = sorted((-r.score, r.doc_id, r.place) for r in rows.where(F.pmod(place, F.lit(step)) == 0).select("score", "doc_id", "place").collect())
    borders = samples[SAMPLES::SAMPLES]

    @F.arrow_udf("int")
    def segment(scores: pa.Array, ids: pa.Array, places: pa.Array) -> pa.Array:
        keys = zip((-scores.to_numpy()).tolist(), ids.to_pylist(), places.to_pylist(), strict=True)
        return pa.array([bisect_right(borders, key) for key in keys], pa.int32())

    rows = rows.withColumn("segment", segment("score", "doc_id", "place"))
    sizes = dict(rows.groupBy("segment").count().collect())
    before = list(accumulate((sizes.get(s, 0) for s in range(len(borders))), initial=0))
    first_behind = sum(n < drawn for n in before)
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order, "place"))
    rank = F.get(F.lit(before).cast("array<bigint>"), F.col("segment")) + within
    front = rows.where(F.col("segment") < first_behind).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    behind = rows.where(F.col("segment") >= first_behind).drop("segment").unionByName(runs.where("NOT ranked")).withColumn("rank", F.lit(None).cast("long"))
    return front.drop("segment").unionByName(behind).drop("ranked", "place")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Scores every document and ranks the ones drawn: ``doc_id, n_features, weight, score, rank``.

    ``target`` has a column ``text``.  Of the documents with ``least_words`` or
    more, ``percent`` are drawn, those with the highest scores; the others have
    a null rank.

    One row per input row.  A null text has no words, and one without features
    weighs 0.  A row without an id has no score and is neither counted nor
    drawn; rows that repeat an id are ranked one by one.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    weigh = F.arrow_udf(lambda texts: text_weights(texts, gains), "struct<n_words: bigint, n_features: bigint, weight: bigint>")
    scored = docs.select("doc_id", weigh(F.coalesce("text", F.lit(""))).alias("w")).select("doc_id", "w.*")
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return with_ranks(scored, (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), percent).select("doc_id", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The drawn documents, with all columns of ``docs``; rows that repeat a drawn id come with it."""
    drawn = importance_draw(docs, target, percent, least_words, seed).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn towards the wording of ``benchmark``."""
    return importance_draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
