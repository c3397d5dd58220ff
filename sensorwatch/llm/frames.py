"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorwatch.session import run_dir


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the session's shared folder and read back.

    Cuts the lineage: later steps read the files, which outlive any executor.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
