"""Token counts of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.tokens import WITH_LEADING_SPACE, balanced, unit_encoder
from sensorwatch.sources.tables import read_table

#: Characters encoded together.
BATCH_CHARS = 1 << 20


def text_lengths(texts: pa.Array, tokenizer: str) -> pa.Array:
    """The number of tokens of each text, without special tokens around it."""
    encoder = unit_encoder(tokenizer, len)
    lengths = np.zeros(len(texts), dtype=np.int64)
    for batch in balanced((t.as_py() for t in texts), BATCH_CHARS):
        units = [WITH_LEADING_SPACE.findall(part) for _, part in batch]
        known = encoder.learn(units)
        for (row, _), part in zip(batch, units, strict=True):
            lengths[row] += sum(map(known.__getitem__, part))
    return pa.array(lengths)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a string column under a byte-level BPE ``tokenizer`` file.

    Texts go to Arrow functions and only their lengths come back.  Encode
    calls get batches of equal size, and long texts are split between words.
    A null or empty text has 0 tokens.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return text_lengths(texts, tokenizer)

    return F.coalesce(count(text), F.lit(0))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Size of each document: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row per input row, repeated or null ids included; a null text counts
    as an empty one.  Other columns of ``docs`` are not looked at.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table, to plan context lengths and budgets."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer)
