"""Packing documents into training sequences with little padding.

A document longer than the window fills whole sequences first.  The rest of
it, and every shorter document, stays in one piece.  Few lengths exist, however
many pieces there are, so the packing is solved on the histogram of lengths:
combinations of two or three lengths that fill the window are listed, a
non-negative least squares fit says how often to use each, and what rounding
leaves over is packed greedily.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved
from sensorwatch.llm.tokens import WITHOUT_SPACE, balanced, unit_encoder
from sensorwatch.sources.tables import read_table

BATCH_CHARS = 1 << 20
PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])
#: Groups that the pieces of one length are ranked in, at least.
RANK_GROUPS = 256


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def cut_pieces(ids: bytes, window: int) -> list[tuple[int, int, int, int]]:
    """(start, length, checksum, tokens of the document) of each piece of a document."""
    total = len(ids) // 4
    return [
        (start, min(window, total - start), zlib.crc32(ids[4 * start : 4 * (start + window)]), total)
        for start in range(0, total, window)
    ]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The pieces of every document's ids: ``doc_id, start, length, ids_crc32, doc_tokens``."""

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = unit_encoder(tokenizer, id_bytes, words=True)
        end, out, held, at = id_bytes([end_id]), [], [], 0
        for batch in balanced((t.as_py() for t in texts), BATCH_CHARS):
            units = [WITHOUT_SPACE.findall(part) for _, part in batch]
            known = encoder.learn(units)
            for (row, _), part in zip(batch, units, strict=True):
                if row != at:
                    out.append(cut_pieces(b"".join(held) + end, window))
                    held, at = [], row
                held.append(b"".join(map(known.__getitem__, part)))
        if len(texts):
            out.append(cut_pieces(b"".join(held) + end, window))
        rows = [dict(zip(("start", "length", "ids_crc32", "doc_tokens"), p, strict=True)) for doc in out for p in doc]
        offsets = np.cumsum([0] + [len(doc) for doc in out])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows, PIECE))

    cut = docs.select("doc_id", F.explode(pieces(F.coalesce("text", F.lit("")))).alias("piece"))
    return cut.select("doc_id", "piece.*")


def filling_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of the given lengths that fill the window best, short ones padded with 0.

    For each length, and for each pair of it with one of some 64 evenly chosen
    lengths, the longest length that still fits completes the combination.
    """
    longest_within = np.zeros(window + 1, dtype=np.int64)
    longest_within[lengths] = lengths
    longest_within = np.maximum.accumulate(longest_within)
    seconds = np.append(0, lengths[:: max(1, len(lengths) // 64)])
    first, second = (x.ravel() for x in np.meshgrid(lengths, seconds))
    fits = first + second <= window
    first, second = first[fits], second[fits]
    found = np.stack([first, second, longest_within[window - first - second]], axis=1)
    return np.unique(np.sort(found, axis=1), axis=0)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each combination: least squares against the histogram, none negative.

    Padding a sequence costs a little, so full combinations win where either would do.
    """
    window = len(histogram) - 1
    scale = max(1.0, float(histogram.max()))
    target = histogram / scale
    target[0] = 0
    spill = 0.05 * (1 - combinations.sum(axis=1) / window)
    used = combinations > 0

    def lengths_used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations.ravel(), np.repeat(x, 3), minlength=window + 1)
        total[0] = 0
        return total

    bound = lengths_used(np.ones(len(combinations))).max() * 3
    x = z = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(steps):
        slope = ((lengths_used(z) - target)[combinations] * used).sum(axis=1) + spill
        new = np.maximum(0, z - slope / bound)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        z, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x * scale


@dataclass
class Plan:
    """Where the pieces of each length go, as runs over their ranks.

    The piece of length ``l`` and rank ``r`` belongs to the last run with
    ``key <= l * SPAN + r``, to the sequence ``sequence + (r - rank)`` there.
    """

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    SPAN = 1 << 48

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.SPAN + rank
        run = np.searchsorted(self.key, key, side="right") - 1
        return self.sequence[run] + key - self.key[run], self.offset[run]


def greedy_patterns(left: np.ndarray) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Packs what ``left`` counts by length: ((length, how many) of a sequence, repeats).

    Takes the longest piece left and fills up with the longest that fit.  Each
    pattern repeats until one of its lengths runs out.
    """
    window = len(left) - 1
    present = np.flatnonzero(left)
    while len(present):
        room, pattern, top = window, [], len(present)
        while room > 0 and (top := int(np.searchsorted(present[:top], room, side="right"))):
            length = int(present[top - 1])
            many = min(room // length, int(left[length]))
            pattern.append((length, many))
            room -= many * length
            top -= 1
        repeats = min(int(left[length]) // many for length, many in pattern)
        for length, many in pattern:
            left[length] -= many * repeats
        yield pattern, repeats
        present = present[left[present] > 0]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """A packing of ``histogram[l]`` pieces of each length ``l`` up to the window."""
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    ranks = np.zeros_like(left)
    runs: list[tuple[int, int, int]] = []
    sequences = 0

    def use(pattern: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length, many in pattern:
            for _ in range(many):
                runs.append((length * Plan.SPAN + int(ranks[length]), sequences, offset))
                ranks[length] += repeats
                offset += length
        sequences += repeats

    if left[window]:
        use([(window, 1)], int(left[window]))
        left[window] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        combinations = filling_combinations(lengths, window)
        wanted = np.rint(repeat_counts(combinations, left)).astype(np.int64)
        for i in np.argsort(-wanted, kind="stable"):
            pattern = [(int(n), int(m)) for n, m in zip(*np.unique(combinations[i][combinations[i] > 0], return_counts=True), strict=True)]
            repeats = min(int(wanted[i]), *(int(left[n]) // m for n, m in pattern))
            if repeats > 0 and sum(n * m for n, m in pattern) >= 0.98 * window:
                for n, m in pattern:
                    left[n] -= m * repeats
                use(pattern, repeats)
        for pattern, repeats in greedy_patterns(left):
            use(pattern, repeats)
    key, sequence, offset = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T
    return Plan(key, sequence, offset)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Packs all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  A null text is an empty one, which still has its
    end id; rows that repeat a document are packed as often as they occur.  No
    documents give no pieces.
    """
    pieces = saved(token_pieces(docs, tokenizer, end_id, window), "packing")
    groups = max(RANK_GROUPS, pieces.count() // 100_000)
    pieces = pieces.withColumn("part", F.pmod(F.hash("doc_id", "start"), F.lit(groups)))

    # A piece's rank among those of its length, without one task per length.
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"), "count")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # a row per length: the window at most
        histogram[length] = n
    plan = plan_sequences(histogram)
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = pieces.withColumn("own_rank", F.row_number().over(own)).join(counts.drop("count"), ["length", "part"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in plan.place(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))], ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("own_rank") - 1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Packs ``docs`` into sequences of 2048 tokens of the lower-cased word vocabulary."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack_corpus(read_table(spark, folder, "documents"))
