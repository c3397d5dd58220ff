"""Landed topic tables and written result tables.

A landing folder holds one Parquet table per topic, with the broker's record
envelope as columns (``suhu_envelopes.parquet``, ``kelembaban_envelopes.parquet``)
and the ``sensor_specs`` table.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorwatch.session import shared_dir
from sensorwatch.specs import SENSORS, SensorSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a landing folder."""
    return spark.read.parquet(table_path(folder, name))


def read_envelopes(spark: SparkSession, folder: str, spec: SensorSpec) -> DataFrame:
    """The landed records of one sensor's topic."""
    return read_table(spark, folder, spec.landed_table)


def read_all_envelopes(spark: SparkSession, folder: str) -> dict[SensorSpec, DataFrame]:
    """Every built-in sensor's landed records, keyed by spec."""
    return {spec: read_envelopes(spark, folder, spec) for spec in SENSORS}


def union_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all landed topics in one DataFrame, as scanned."""
    tables = [read_table(spark, folder, spec.landed_table) for spec in SENSORS]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def read_sensor_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_specs")


def delete_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def create_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partitioned: str = "") -> None:
    """Register the Parquet files in ``path`` as table ``name``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{path}'")


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let table ``name`` show the files in ``path``, in one step if it exists and keeps its columns."""
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == [(f.name, f.dataType.simpleString()) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    create_table(spark, name, path, schema)


def write_table(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing what an earlier run wrote.

    The rows go to a fresh folder below the session's shared folder, and the
    table is pointed at it last, so a run that fails at any point leaves a whole
    table, the old or the new one.  Folders of earlier runs stay for their
    readers; the storage's retention rule removes them.

    With ``output`` the files end up in that folder, for readers that open it by
    its path.  The table shows the fresh folder while ``output`` is rewritten.
    """
    spark = df.sparkSession
    made = f"{shared_dir(spark)}/sensorwatch/tables/{name}/{uuid.uuid4().hex}"
    df.write.parquet(made)
    point_table(spark, name, made, df.schema)
    if output:
        spark.read.schema(df.schema).parquet(made).write.mode("overwrite").parquet(output)
        point_table(spark, name, output, df.schema)
        delete_own(spark, made)
    return spark.table(name)


def own_table(name: str, folder: str) -> str:
    """A table name for what is kept of one landing folder, so that two feeds never share days."""
    return f"{name}_{zlib.crc32(folder.rstrip('/').encode()):08x}"


def write_days(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing only the days (column ``day``) that it covers.

    Days that ``df`` has no rows for stay as earlier runs wrote them.  The new
    days are computed before any old one is replaced.  A new table's files go to
    ``output``, or else below the session's shared folder; a table that exists
    keeps its folder.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = output or f"{shared_dir(spark)}/sensorwatch/tables/{name}"
        create_table(spark, name, path, df.schema, "PARTITIONED BY (day)")
    path = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
    days = df.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("day").parquet(path)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*df.columns)
