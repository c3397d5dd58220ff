"""Where jobs keep their checkpoints and written tables.

On a cluster, ``spark.checkpoint.dir`` names a folder on shared storage that
every executor can reach; streaming checkpoints, idempotent batch outputs and
lineage-cutting tables all live below it.  Jobs never fall back to a
machine-local folder: a session without the setting is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash.

    Taken from ``spark.checkpoint.dir``, or else from the folder given to
    ``SparkContext.setCheckpointDir``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable by every executor"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/sensorwatch/{job}/{uuid.uuid4().hex}"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Upload changes instead of whole snapshots at each commit, and don't look up each key before writing it just to count keys.
ROCKSDB_OPTIONS = {"changelogCheckpointing.enabled": "true", "trackTotalNumberOfRows": "false"}


def disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than on the heap, unless the session chose a store."""
    if STATE_STORE not in spark.conf.getAll:
        spark.conf.set(STATE_STORE, ROCKSDB)
        for option, value in ROCKSDB_OPTIONS.items():
            spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{option}", value)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use ``value`` for queries started inside the block, and the session's own setting, or none, after it."""
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession, partitions: int) -> AbstractContextManager[None]:
    """Use ``partitions`` shuffle partitions for queries started inside the block.

    A streaming query takes the setting when it starts and keeps it in its
    checkpoint for good, so its stateful partitioning is chosen here; the
    session's own setting is restored when the block ends.
    """
    return session_setting(spark, "spark.sql.shuffle.partitions", str(int(partitions)))
