"""Near-duplicate vectors, by cross-polytope hashing.

A vector is rotated pseudo-randomly (sign flips and fast Hadamard transforms)
and hashed to the axis it then lies closest to.  Several rotations make up a
table's bucket; each vector also enters the next likeliest buckets, so that few
tables find nearly every close pair.  Pairs that meet are confirmed by cosine.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.components import connected_components, local_roots
from sensorwatch.llm.frames import saved
from sensorwatch.sources.tables import read_table

TABLES = 8
ROTATIONS = 3  #: hashes that name a bucket together
PROBES = 4  #: buckets of each table that a vector enters
NEXT_AXES = 3
#: Vectors of a bucket that are compared at once.
BLOCK = 512


@lru_cache(maxsize=4)
def signs(size: int) -> np.ndarray:
    """Random signs for three flips of each rotation of each table."""
    return np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, ROTATIONS, 3, size))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    size, half = x.shape[-1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def buckets(unit: np.ndarray) -> np.ndarray:
    """The buckets of each unit vector: vectors x tables x PROBES, likeliest first."""
    size = 1 << max(2, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    choices = np.array(list(product(range(NEXT_AXES), repeat=ROTATIONS)))
    out = np.empty((len(unit), TABLES, PROBES), np.int64)
    rows = np.arange(len(unit))[:, None]
    for table, flips in enumerate(signs(size)):
        loss = np.zeros((len(unit), len(choices)))
        code = np.full((len(unit), len(choices)), table, np.int64)
        for rotation, (one, two, three) in enumerate(flips):
            y = hadamard(hadamard(hadamard(padded * one) * two) * three)
            axes = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :NEXT_AXES]
            near = y[rows, axes]
            loss += ((np.abs(near[:, :1]) - np.abs(near)) ** 2)[:, choices[:, rotation]]
            code = code * 2 * size + (2 * axes + (near < 0))[:, choices[:, rotation]]
        out[:, table] = code[rows, np.argsort(loss, axis=1, kind="stable")[:, :PROBES]]
    return out


def vector_buckets(vectors: pa.Array) -> pa.Array:
    """All buckets of each vector; none for null, zero and non-finite vectors."""
    out: list[list[int]] = [[] for _ in vectors]
    by_size: dict[int, list[int]] = {}
    values = vectors.to_pylist()
    for i, v in enumerate(values):
        if v and None not in v:
            by_size.setdefault(len(v), []).append(i)
    for rows in by_size.values():
        x = np.array([values[i] for i in rows], dtype=np.float64)
        length = np.linalg.norm(x, axis=1)
        good = np.isfinite(length) & (length > 0)
        for i, own in zip(np.array(rows)[good], buckets(x[good] / length[good, None]).reshape(good.sum(), -1), strict=True):
            out[i] = own.tolist()
    return pa.array(out, pa.list_(pa.int64()))


def linked_vectors(blocks: pa.Array, least_cosine: float) -> pa.Array:
    """Links within each block: per linked vector its links' copies, and a smaller vector it is connected with.

    A pair that shares several buckets counts in the first of them only.
    """
    out = []
    for block in blocks:
        members = block.values
        ids = members.field("id").to_numpy()
        x = members.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= least_cosine
        np.fill_diagonal(linked, False)
        if members.field("across")[0].as_py():
            part = members.field("part").to_numpy()
            linked &= part[:, None] != part
        if not linked.any():
            out.append([])
            continue
        codes = members.field("codes").flatten().to_numpy().reshape(len(ids), TABLES, PROBES)
        here = int(members.field("bucket")[0].as_py())
        a, b = np.nonzero(np.triu(linked))
        for start in range(0, len(a), 20_000):
            i, j = a[start : start + 20_000], b[start : start + 20_000]
            shared = (codes[i][:, :, :, None] == codes[j][:, :, None, :]).any(axis=3)
            first = np.where(shared, codes[i], np.iinfo(np.int64).max).reshape(len(i), -1).min(axis=1)
            later = first != here
            linked[i[later], j[later]] = linked[j[later], i[later]] = False
        order = np.argsort(ids)
        linked, ids, copies = linked[np.ix_(order, order)], ids[order], members.field("copies").to_numpy()[order]
        roots, links = local_roots(linked), linked @ copies
        out.append([{"id": int(ids[i]), "links": int(links[i]), "root": int(ids[roots[i]])} for i in np.flatnonzero(links)])
    return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links vectors of one label by cosine, and groups them.

    ``vectors`` holds ``vec_id, embedding, label``.  Returns a row per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).

    Null labels, and vectors that are null, zero or hold null or non-finite
    values, link with nothing; neither do rows without an id, which get a null
    component and are kept.  Equal rows are one vector.
    """
    keys = [F.xxhash64("label", "embedding").alias("key"), F.xxhash64("embedding", "label").alias("other_key")]
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select("vec_id", "label", "embedding")
    one_each = usable.select("vec_id", *keys, "label", "embedding").dropDuplicates(["vec_id", "key", "other_key"])
    # Copies of one vector travel as one, with their number.
    distinct = one_each.groupBy("key", "other_key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"))
    distinct = saved(distinct.withColumn("codes", F.arrow_udf(vector_buckets, "array<bigint>")("vector")).where(F.size("codes") > 0), "near-vectors")

    # Labels and dimensions never mix: both are a part of the bucket's name.
    entries = distinct.select("id", F.explode("codes").alias("bucket"), "label", F.size("vector").alias("size"))
    name = ["label", "size", "bucket"]
    crowded = entries.groupBy(name).count().where("count > 1")
    parts = F.ceil(F.col("count") / (BLOCK // 2)).cast("int")
    entries = entries.join(crowded, name).withColumn("parts", F.when(F.col("count") <= BLOCK, 1).otherwise(parts)).withColumn("part", F.pmod(F.xxhash64("id", "bucket"), "parts").cast("int"))
    # A large bucket is compared part by part, each two parts once.
    entries = entries.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    entries = entries.select(*name, "id", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    member = F.struct("id", "vector", "codes", "copies", "part", "bucket", (F.col("low") != F.col("high")).alias("across"))
    blocks = entries.join(distinct.select("id", "vector", "codes", "copies"), "id").groupBy(*name, "low", "high").agg(F.collect_list(member).alias("members"))
    compare = F.arrow_udf(lambda members: linked_vectors(members, least_cosine), "array<struct<id: bigint, links: bigint, root: bigint>>")
    found = saved(blocks.select(F.inline(compare("members"))), "near-vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = distinct.select("key", "other_key", "id", "copies").join(links, "id", "left").join(connected_components(found.select("id", "root")), "id", "left")
    reached = reached.select("key", "other_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("reached"))
    usable_id = F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), keys[0]).alias("key")
    rows = vectors.select("vec_id", usable_id, keys[1]).join(reached, ["key", "other_key"], "left")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("reached", "vec_id").alias("component_id"), F.coalesce(F.col("reached") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table, label by label."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
