"""Quality rules for texts: limits on a document, and lines that a host repeats.

Menus, notices and other boilerplate recur on many documents of a host.  Lines
are hashed in a normalised form, and those found in too many distinct texts of
one host are taken out; a document left with too little is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved
from sensorwatch.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FACTS_TYPE = "struct<{}, text_hash: bigint, lines: array<struct<line: bigint, words: bigint>>>".format(", ".join(f"{f}: bigint" for f in FACTS))


def repeated_words(words: list[str]) -> int:
    """Words that lie in a 5-word window occurring at least twice, its first place included."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + REPEAT_WINDOW - max(i, covered)
            covered = i + REPEAT_WINDOW
    return total


def signed_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def text_facts(text: str) -> tuple[list[int], dict[int, int]]:
    """The measures named in FACTS and, by hash of the normalised line, its words."""
    words: list[str] = []
    lines: dict[int, int] = {}
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        if not own:
            continue
        words += own
        repeated += line in seen
        seen.add(line)
        key = signed_hash(" ".join(own).lower())
        lines[key] = lines.get(key, 0) + len(own)
    return [len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated, repeated_words(words)], lines


def document_facts(texts: pa.Array) -> pa.Array:
    """``text_facts`` of each text, as FACTS_TYPE."""
    facts, hashes, offsets, keys, sizes = [], [], [0], [], []
    for text in texts:
        text = text.as_py() or ""
        own, lines = text_facts(text)
        facts.append(own)
        hashes.append(signed_hash(text))
        keys += lines.keys()
        sizes += lines.values()
        offsets.append(len(keys))
    columns = np.array(facts, dtype=np.int64).reshape(-1, len(FACTS)).T
    lines = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], ["line", "words"])
    return pa.StructArray.from_arrays(
        [*map(pa.array, columns), pa.array(hashes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)],
        [*FACTS, "text_hash", "lines"],
    )


def filter_by_lines(docs: DataFrame, host: str = "source", most_texts: int = 20, least_left: float = 0.5, least_words: int = 10) -> DataFrame:
    """Applies the document limits and the hosts' line limits to ``doc_id, text`` and ``host``.

    A line is removed where more than ``most_texts`` distinct texts of its host
    hold it, however large the host is.
    ``kept`` is false for documents that fail the base limits (under 10 words,
    or over a fifth of them in repeated windows), and for those of which less
    than ``least_left`` of the words, or fewer than ``least_words``, remain.

    Returns a row per input row: ``doc_id``, the measures, ``removed_words``,
    ``base_failed`` and ``kept``.  A null text has no words; a null host is a
    host of its own.
    """
    facts_of = F.arrow_udf(document_facts, FACTS_TYPE)
    facts = saved(
        docs.select("doc_id", F.col(host).alias("host"), facts_of(F.coalesce("text", F.lit(""))).alias("facts"))
        .select("doc_id", "host", "facts.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "line-rules",
    )
    # The host is a part of the line's key, so that a host with most rows is split.
    lines = facts.select("row", "host", "text_hash", F.inline("lines")).withColumn("line", F.xxhash64("line", F.coalesce("host", F.lit("")), F.col("host").isNull()))
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > most_texts).select("line")
    suspects = saved(lines.drop("host").join(often, "line"), "line-rules-frequent")
    # Copies of one text count once.
    limited = suspects.select("line", "text_hash").distinct().groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > most_texts)
    removed = suspects.join(limited.select("line"), "line").groupBy("row").agg(F.sum("words").alias("removed_words"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        facts.join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .select("doc_id", *FACTS, "removed_words", base_failed.alias("base_failed"), (~base_failed & (left >= least_words) & (left >= least_left * F.col("n_words"))).alias("kept"))
    )


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table, with each source as a host."""
    return filter_by_lines(read_table(spark, folder, "documents"))
