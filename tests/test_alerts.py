"""Threshold alerts driven by the sensor spec table."""

from __future__ import annotations

from collections import Counter

from sensorwatch.operators.alerts import spec_threshold_alerts, specs_from_rows
from sensorwatch.plans import alerts as alert_jobs
from sensorwatch.sources.tables import read_sensor_specs, union_envelopes
from tests.conftest import folder_for


def _specs(spark, folder, **thresholds):
    rows = read_sensor_specs(spark, folder).collect()
    edited = [r.asDict() | ({"threshold": thresholds[r.sensor]} if r.sensor in thresholds else {}) for r in rows]
    return specs_from_rows(edited)


def _bag(df):
    return Counter((r.sensor, r.warehouse_id, r.reading, r.event_time) for r in df.collect())


def test_changing_one_threshold_changes_only_that_sensor(spark):
    folder = folder_for("sf0.001")
    envelopes = union_envelopes(spark, folder)
    shipped = _bag(spec_threshold_alerts(_specs(spark, folder), envelopes))
    lowered = _bag(spec_threshold_alerts(_specs(spark, folder, humidity=60), envelopes))

    def only(bag, sensor):
        return Counter({k: v for k, v in bag.items() if k[0] == sensor})

    assert only(lowered, "temperature") == only(shipped, "temperature")
    assert sum(only(lowered, "humidity").values()) > sum(only(shipped, "humidity").values())
    assert all(k[2] > 60 for k in only(lowered, "humidity"))


def test_spec_without_records_gives_no_rows(spark):
    folder = folder_for("sf0.001")
    rows = [r.asDict() for r in read_sensor_specs(spark, folder).collect()]
    rows.append({"sensor": "pressure", "topic": "sensor-tekanan-gudang", "wire_field": "tekanan", "unit": "hPa",
                 "threshold": 0})  # a made-up third sensor with no topic records
    got = _bag(spec_threshold_alerts(specs_from_rows(rows), union_envelopes(spark, folder)))
    assert "pressure" not in {k[0] for k in got}
    assert got == _bag(alert_jobs.spec_threshold_alerts(spark, folder))
