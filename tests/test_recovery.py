"""Landed folders, empty outputs, restarts and table replacement."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.alerts import VALID_RANGES, junk_readings, spec_threshold_alerts
from sensorwatch.operators.decode import decode_temperature
from sensorwatch.operators.reports import last_seen
from sensorwatch.sources.tables import write_table
from sensorwatch.specs import ENVELOPE_SCHEMA

NOW = {"availableNow": True}


def payloads(spark, *texts):
    return spark.createDataFrame([(None, bytearray(t.encode())) for t in texts], "key binary, value binary")


def test_only_one_complete_json_object_decodes(spark):
    bad = ['{"gudang_id":"G1","suhu":81} x', '{"gudang_id":"G1","suhu":81}{}', '{"gudang_id":"G1","suhu":81}}', "{'gudang_id':'G1','suhu':81}", '{"gudang_id":"G1","suhu":81,"x":NaN}', '{"gudang_id":"G1","suhu":81},{"gudang_id":"G2"}', '{"gudang_id":"G1","suhu":81},{"gudang_id":"G2"}],[', '{"gudang_id":"G1","suhu":81}],[', "[1]", "null", ""]
    assert {tuple(r) for r in decode_temperature(payloads(spark, *bad)).collect()} == {(None, None)}
    assert [tuple(r) for r in decode_temperature(payloads(spark, ' {"gudang_id":"G1","suhu":"81"} ')).collect()] == [("G1", None)]


def test_no_specs_give_no_alerts(spark):
    assert spec_threshold_alerts([], spark.createDataFrame([], ENVELOPE_SCHEMA)).count() == 0


def test_junk_readings_and_silence_by_hand(spark):
    at = lambda s: datetime.datetime(2026, 1, 1, 0, 0, s)
    rows = [("temperature", "G1", 999, at(1)), ("temperature", None, -40, at(2)), ("temperature", "G1", 126, at(9)), ("humidity", "G1", 101, at(3)), ("humidity", "G1", None, at(4)), ("humidity", "G2", 0, at(5))]
    readings = spark.createDataFrame(rows, "sensor string, warehouse_id string, reading int, event_time timestamp")
    found = {(r.reading, r.false_alert) for r in junk_readings(readings, VALID_RANGES).collect()}
    assert found == {(999, True), (-40, False), (101, True)}
    seen = {(r.sensor, r.warehouse_id): tuple(r)[2:] for r in last_seen(readings.where("reading IS NOT NULL")).collect()}
    assert seen["humidity", "G1"][0] == 1 and seen["temperature", "G1"][0] == 2
    assert seen["temperature", "G1"][1:3] == (at(1), at(9))


def test_a_failed_rerun_leaves_the_table(spark, scratch_dir):
    write_table(spark.range(3), "kept_table", f"{scratch_dir}/t")
    with pytest.raises(Exception, match="no more"):
        write_table(spark.range(3).select(F.raise_error(F.lit("no more")).cast("long").alias("id")), "kept_table", f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == spark.table("kept_table").count() == 3


def test_a_failure_at_any_step_leaves_a_whole_table(spark, scratch_dir, monkeypatch):
    """The last steps are broken one by one; the table always shows the old rows or the new ones."""
    from sensorwatch.sources import tables

    def broken(*_):
        raise OSError("made to fail")

    for output, step, rows in ((None, "point_table", 3), (f"{scratch_dir}/o", "point_table", 3), (f"{scratch_dir}/o", "delete_own", 5)):
        name = f"whole_{step}_{output is None}"
        write_table(spark.range(3), name, output)
        with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
            patched.setattr(tables, step, broken)
            write_table(spark.range(5), name, output)
        assert spark.table(name).count() == rows
        assert write_table(spark.range(4).withColumn("more", F.lit(1)), name, output).columns == ["id", "more"]
