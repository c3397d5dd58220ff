"""Jobs that write tables replace them when run again."""

from __future__ import annotations

from sensorwatch.plans import decoding, landing
from sensorwatch.sources.tables import write_table
from tests.conftest import folder_for


def test_write_table_replaces(spark, scratch_dir):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_table(first, "replaced_table", f"{scratch_dir}/t")
    write_table(first.limit(1), "replaced_table", f"{scratch_dir}/t")
    assert spark.table("replaced_table").count() == 1


def test_quarantine_splits_every_record_once(spark):
    folder = folder_for("odd")
    quarantined = decoding.payload_quarantine(spark, folder, "readings_split", "quarantine_split").count()
    readings = spark.table("readings_split").count()
    total = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("suhu_envelopes", "kelembaban_envelopes"))
    assert quarantined > 0 and readings + quarantined == total
    assert spark.table("readings_split").where("warehouse_id IS NULL OR reading IS NULL").count() == 0
