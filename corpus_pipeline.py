"""Training data from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
each stage's result to shared storage and hands it to the next one, so a lost
executor never costs more than the stage it worked on.  ``folder`` holds the
tables, of which the stages need ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.llm.frames import saved
from sensorwatch.llm.mixing import mix_corpus
from sensorwatch.llm.near_texts import drop_near_texts
from sensorwatch.llm.packing import pack_corpus
from sensorwatch.llm.personal_data import redact
from sensorwatch.llm.toxicity import drop_toxic
from sensorwatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model finds harmless."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share 80 percent of their shingles or more."""
    return drop_near_texts(docs, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the training mix's weights; a repeated epoch repeats its rows."""
    return mix_corpus(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in the training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
