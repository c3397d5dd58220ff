"""Exact copies of texts, found by lists of content-defined chunks.

A text is cut where its own words say so, so equal passages give equal chunks
wherever they stand.  Each distinct chunk crosses the network once, to make
sure that its identifier belongs to no other chunk.  From then on a text is its
recipe, the ordered list of its chunks' identifiers: two texts are equal if and
only if their recipes are, and no long text is moved or compared again.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.frames import free_name, saved
from sensorwatch.sources.tables import read_table

#: One in so many words ends a chunk.
WORDS_PER_CHUNK = 128
#: Longer chunks, as in texts without spaces, are cut after so many characters.
LONGEST_CHUNK = 8192


def words(text: Column) -> Column:
    """The text between runs of white space, empty at an end where there is such a run; a null text is empty."""
    return F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1)


def chunks(words: Column) -> Column:
    """Joins words to chunks that end where a word's hash says so; in order, they are the text with single spaces."""
    ends = lambda word: F.pmod(F.hash(word), F.lit(WORDS_PER_CHUNK)) == 0
    # No word has a line feed, so it can mark the cuts.
    marked = F.transform(words, lambda w: F.when(ends(w), F.concat(w, F.lit("\n"))).otherwise(w))
    parts = F.split(F.array_join(marked, " "), "\n", -1)
    pieces = lambda part: F.regexp_extract_all(part, F.lit(f"(?s)(.{{1,{LONGEST_CHUNK}}})"))
    return F.flatten(F.transform(parts, lambda p: F.when(F.length(p) > LONGEST_CHUNK, pieces(p)).otherwise(F.array(p))))


def text_digest(words: Column) -> Column:
    """SHA-256 of the text with single spaces."""
    return F.sha2(F.array_join(words, " "), 256)


def identifier(chunk: Column, seed: int) -> Column:
    """16 bytes that stand for a chunk."""
    return F.unhex(F.md5(F.concat(F.lit(f"{seed}:"), chunk)))


def text_recipes(docs: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """The recipe of each text: ``row, doc_id, text_sha256, recipe``, a row per input row.

    Should two distinct chunks share an identifier, all are identified anew
    with another seed.
    """
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    cut = texts.select("doc_id", text_digest(F.col("words")).alias("text_sha256"), chunks(F.col("words")).alias("chunks"))
    for seed in count():
        named = cut.withColumn("recipe", F.transform("chunks", lambda chunk: identify(chunk, seed)))
        rows = saved(named.withColumn("row", F.monotonically_increasing_id()), "copy-recipes")
        distinct = rows.select(F.inline(F.arrays_zip("recipe", "chunks"))).distinct()
        if distinct.groupBy("recipe").count().where("count > 1").isEmpty():
            return rows.drop("chunks")


def exact_copies(docs: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """Groups texts that are equal but for white space: ``doc_id, keep_id, group_size, kept, text_sha256``.

    One row of each group is ``kept``, one with the smallest id, ``keep_id``.
    ``text_sha256`` is the digest of the text with single spaces.

    One row per input row.  A null text is an empty one.  Rows without an id
    are kept only if their whole group has none.  Of rows that repeat the
    smallest id, one stays.
    """
    rows = text_recipes(docs, identify)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    groups = rows.groupBy("recipe").agg(first, F.count("*").alias("group_size")).where("group_size > 1")
    found = rows.join(groups, "recipe", "left")
    return found.select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all columns of ``docs``.

    Rows that repeat the kept id and its text stay with it.
    """
    text, doc_id = free_name(docs, "kept_text"), free_name(docs, "kept_id")
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias(doc_id), F.col("text_sha256").alias(text))
    same = docs["doc_id"].eqNullSafe(kept[doc_id]) & (text_digest(words(docs["text"])) == kept[text])
    return docs.join(kept, same, "left_semi")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_copies(read_table(spark, folder, "documents"))
