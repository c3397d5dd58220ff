"""Clean readings and what is made from them, on hand-written rows."""

from __future__ import annotations

import datetime
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.repair import uniform_id
from sensorwatch.operators.board import latest_readings, status_board
from sensorwatch.operators.cleaning import clean_readings, recovered_readings
from sensorwatch.operators.incidents import incidents
from sensorwatch.operators.nearest import nearest_statuses
from sensorwatch.operators.summaries import SHARES, daily_climate, daily_sketches, merged_percentiles
from sensorwatch.operators.timeline import lots_at_risk, status_periods
from sensorwatch.plans import cleaning
from sensorwatch.sources.tables import write_days
from sensorwatch.specs import HUMIDITY, TEMPERATURE
from tests.compare import assert_same_bag
from tests.conftest import duck, folder_for
from tests.helpers import at, envelopes, payload

READINGS = "sensor string, warehouse_id string, reading int, event_time timestamp"
#: Payloads made up for the tests, and the temperature that each means.
VALUES = {
    '{"gudang_id": "G1", "suhu": "84"}': 84,
    '{"gudang_id": "G1", "suhu": 84.0}': 84,
    '{"gudang_id": "G1", "suhu": "84.00"}': 84,
    '{"Suhu": -7, "gudang_id": "G1"}': -7,
    '{"gudang_id": "G1", "SUHU": "-0"}': 0,
    '{"gudang_id": "G1", "\\u0073uhu": "84"}': 84,
    '{"gudang_id": "G1", "suhu": null, "Suhu": 84, "SUHU": "84.0"}': 84,
    '{"gudang_id": "G1", "diag": "a \\" : 5 \\\\", "suhu": "84"}': 84,
    '{"gudang_id": "G1", "suhu": 84.5, "Suhu": 3}': 3,
    '{"gudang_id": "G1", "suhu": "84", "Suhu": 85}': None,
    '{"gudang_id": "G1", "suhu": 84.5}': None,
    '{"gudang_id": "G1", "suhu": 8.4e1}': None,
    '{"gudang_id": "G1", "suhu": 1e2}': None,
    '{"gudang_id": "G1", "suhu": "84 C"}': None,
    '{"gudang_id": "G1", "suhu": " 84"}': None,
    '{"gudang_id": "G1", "suhu": "84\\n"}': None,
    '{"gudang_id": "G1", "suhu": "+84"}': None,
    '{"gudang_id": "G1", "suhu": "84."}': None,
    '{"gudang_id": "G1", "suhu": true}': None,
    '{"gudang_id": "G1", "suhu": [84]}': None,
    '{"gudang_id": "G1", "suhu": 2147483648}': None,
    '{"gudang_id": "G1", "suhu": 84.00000000000000000001}': None,
    '{"gudang_id": "G1", "kelembaban": 84}': None,
    '{"gudang_id": "G1", "x": {"suhu": 84}}': None,
    '{"suhu": "84"}': None,
    '{"gudang_id": "G1", "suhu": "84"': None,
}


def test_each_form_of_a_lost_reading(spark):
    rows = envelopes(spark, TEMPERATURE.topic, [(text.encode(), 0) for text in VALUES])
    found = {r.offset: r.reading for r in recovered_readings({TEMPERATURE: rows}).collect()}
    assert found == {i: v for i, v in enumerate(VALUES.values()) if v is not None}


def test_humidity_counts_under_its_misspelling(spark):
    rows = envelopes(spark, HUMIDITY.topic, [(payload("G1", "Kelembapan", 71), 0), (payload("G1", "kelembaban", 71), 0), (None, 0)])
    assert [r.offset for r in recovered_readings({HUMIDITY: rows}).collect()] == [0]


def test_ids_become_uniform(spark):
    forms = {" g1": "G1", "Ｇ1": "G1", "ｇ\u200b１\t": "G1", "\u3000g\ufeff 1\x85": "G1", "7": "7", "é-ß": "é-ß", " \u2060": "", "～": "~"}
    rows = spark.createDataFrame([(k,) for k in forms], "id string")
    assert {r.id: r.u for r in rows.select("id", uniform_id(F.col("id")).alias("u")).collect()} == forms


def test_clean_readings_by_hand(spark):
    hot = envelopes(spark, TEMPERATURE.topic, [(payload(*row), s) for *row, s in [
        (" g1", "suhu", 84, 0), ("Ｇ1", "suhu", "84", 0), ("G1", "suhu", 85, 0), ("G1", "suhu", 84, 1),
        ("G1", "suhu", 999, 2), ("G1", "suhu", "127", 2), (" ", "suhu", 84, 3), (None, "suhu", 84, 3), (7, "suhu", -39, 4)]])
    damp = envelopes(spark, HUMIDITY.topic, [(payload("G1", "kelembapan", 84), 0), (payload("G1", "kelembaban", 101), 0)])
    got = [tuple(r) for r in clean_readings({TEMPERATURE: hot.unionByName(hot), HUMIDITY: damp}).collect()]
    t = "temperature"
    assert sorted(got) == [("humidity", "G1", 84, at(0)), (t, "7", -39, at(4)), (t, "G1", 84, at(0)), (t, "G1", 84, at(1)), (t, "G1", 85, at(0))]


def test_incidents_merge_by_gaps_across_stretches(spark):
    rng = random.Random(8)
    rows, now = set(), 0.0
    for _ in range(400):
        now += rng.choice([0, 1, 9.999999, 10, 10.000001, 30, 200])
        rows.add((rng.choice(["temperature", "humidity"]), rng.choice(["G1", "G2"]), rng.randint(81, 99), at(now)))
    want = []
    for series in {r[:2] for r in rows}:
        own = sorted((r[3], r[2]) for r in rows if r[:2] == series)
        for i, (time, reading) in enumerate(own):
            if i and (time - own[i - 1][0]) <= datetime.timedelta(seconds=10):
                start, _, peak, n = want.pop()[2:]
                want.append((*series, start, time, max(peak, reading), n + 1))
            else:
                want.append((*series, time, time, reading, 1))
    alerts = spark.createDataFrame(list(rows), READINGS)
    for stretch_s in (5, 60, 1e6):  # shorter and longer than the incidents
        assert sorted(tuple(r) for r in incidents(alerts, stretch_s=stretch_s).collect()) == sorted(want)


def test_board_shows_the_latest_readings(spark):
    t, h = "temperature", "humidity"
    rows = [(t, "A", 81, at(10)), (t, "A", 90, at(10)), (t, "A", 99, at(9)), (h, "A", 71, at(20)), (h, "B", 71, at(0)), (t, "C", 80, at(0)), (h, "C", 75, at(10.000001)), (h, "C", 60, at(10.000001))]
    for order in (rows, rows[::-1] * 2):
        board = status_board(latest_readings(spark.createDataFrame(order, READINGS)))
        got = {r.warehouse_id: tuple(r)[1:6] for r in board.collect()}
        assert got == {"A": (90, at(10), 71, at(20), "CRITICAL"), "B": (None, None, 71, at(0), None), "C": (80, at(0), 75, at(10.000001), None)}


def test_nearest_partner_matches_a_plain_search(spark):
    rng = random.Random(9)
    rows = sorted({(rng.choice(["temperature", "humidity"]), rng.choice("AB"), rng.randint(70, 90), at(rng.choice([rng.randint(0, 150), rng.random() * 150]))) for _ in range(300)})
    want = set()
    for row in rows:
        near = [(abs(o[3] - row[3]), -o[2], o[3]) for o in rows if o[0] != row[0] and o[1] == row[1] and abs(o[3] - row[3]) <= datetime.timedelta(seconds=10)]
        best = min(near, default=(None, None, None))
        want.add((*row, None if best[1] is None else -best[1], best[2]))
    for stretch_s in (10, 3600):
        got = nearest_statuses(spark.createDataFrame(rows, READINGS), stretch_s=stretch_s).collect()
        assert len(got) == len(rows) and {tuple(r)[:6] for r in got} == want


def test_repeated_readings_get_one_nearest_status(spark):
    rows = [("temperature", "A", 85, at(5)), ("humidity", "A", 75, at(7)), ("humidity", "A", 75, at(3600))]
    got = nearest_statuses(spark.createDataFrame(rows * 3, READINGS)).collect()
    assert sorted(tuple(r)[:5] for r in got) == [("humidity", "A", 75, at(7), 85), ("humidity", "A", 75, at(3600), None), ("temperature", "A", 85, at(5), 75)]


def test_percentiles_of_merged_days_stay_within_their_error(spark):
    """Each is a reading that occurs, at most 0.02 of the rows from its share, over one day and over a month."""
    rng = random.Random(10)
    rows = [("temperature", "G1", int(rng.gauss(80, 12)), at(86_400 * (i % 28))) for i in range(40_000)]
    sketches = daily_sketches(spark.createDataFrame(rows, READINGS))
    groups = defaultdict(list)
    for r in rows:
        groups[r[3].date()].append(r[2])
        groups["month"].append(r[2])
    found = [*merged_percentiles(sketches, F.col("day"), "period").collect(), *merged_percentiles(sketches, F.trunc("day", "month"), "period").collect()]
    assert len(found) == 29
    for row in found:
        own = groups["month" if row.readings == len(rows) else row.period]
        assert row.readings == len(own)
        for name, q in SHARES.items():
            assert row[name] in own
            assert sum(v < row[name] for v in own) / len(own) <= q + 0.02 and sum(v <= row[name] for v in own) / len(own) >= q - 0.02


def test_a_late_record_changes_its_own_day_only(spark, scratch_dir):
    day = 86_400
    first = [("temperature", "G1", 70, at(5)), ("temperature", "G1", 90, at(6)), ("temperature", "G1", 75, at(day)), ("humidity", "G1", 50, at(2 * day))]
    log = lambda rows: write_days(daily_climate(spark.createDataFrame(rows, READINGS)), "log_by_day", f"{scratch_dir}/log")
    assert log(first[:0]).count() == 0
    before = {(r.sensor, str(r.day)): tuple(r)[3:] for r in log(first).collect()}
    assert before["temperature", "2024-01-01"] == (2, 70, 90, 80.0, 1)
    after = {(r.sensor, str(r.day)): tuple(r)[3:] for r in log([*first[:2], ("temperature", "G1", 60, at(7))]).collect()}
    assert after.pop(("temperature", "2024-01-01")) == (3, 60, 90, pytest.approx(73.333333), 1)
    assert before.pop(("temperature", "2024-01-01")) and after == before and len(after) == 2


def test_status_periods_by_hand(spark):
    t, h = "temperature", "humidity"
    rows = [(t, "A", 85, at(0)), (h, "A", 60, at(4)), (h, "A", 75, at(6)), (t, "A", 70, at(8)), (t, "A", 90, at(8)), (h, "A", 74, at(17)), (t, "A", 70, at(30)), (h, "A", 60, at(39.5)), (h, "B", 60, at(0))]
    want = [(0 + 4, 6, "HIGH_TEMPERATURE"), (6, 16, "CRITICAL"), (17, 18, "CRITICAL"), (39.5, 40, "SAFE")]
    for stretch_s in (7, 3600):
        got = status_periods(spark.createDataFrame(rows * 2, READINGS), stretch_s=stretch_s).orderBy("started_at").collect()
        assert [tuple(r)[:4] for r in got] == [("A", at(a), at(b), status) for a, b, status in want]


def test_lots_at_risk_by_hand(spark):
    day = 86_400
    periods = [("A", at(day - 50), at(day + 20), "CRITICAL"), ("A", at(day + 30), at(day + 40), "SAFE"), ("A", at(3 * day), at(6 * day), "CRITICAL"), ("B", at(0), at(9), "CRITICAL")]
    lots = [(1, "A", at(0)), (2, "A", at(day)), (3, "A", at(day)), (4, "A", at(day + 20)), (5, "A", at(4.5 * day)), (6, "B", at(-day)), (7, "C", at(0))]
    found = lots_at_risk(spark.createDataFrame(lots, "lot_id long, warehouse_id string, stored_from timestamp"), spark.createDataFrame(periods, "warehouse_id string, started_at timestamp, ended_at timestamp, status string"))
    got = {r.lot_id: (r.first_at_risk, r.at_risk_us // 1_000_000) for r in found.collect()}
    assert got == {1: (at(day - 50), 50), 2: (at(day), 20), 3: (at(day), 20), 5: (at(4.5 * day), day)}


JOBS = ("recovered_readings", "clean_readings", "alert_incidents", "current_warehouse_status", "daily_climate_log", "nearest_reading_status", "status_timeline")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    folder = folder_for(scale)
    assert_same_bag(getattr(cleaning, name)(spark, folder), duck(folder), getattr(cleaning, f"{name.upper()}_SQL"))


def test_summaries_account_for_every_clean_reading(spark):
    folder = folder_for("odd")
    readings = cleaning.cleaned(spark, folder).count()
    months = cleaning.reading_percentiles(spark, folder)
    log = cleaning.daily_climate_log(spark, folder).agg(F.sum("readings"), F.sum("too_high")).first()
    assert tuple(log) == (readings, cleaning.alert_incidents(spark, folder).agg(F.sum("alerts")).first()[0])
    assert months.agg(F.sum("readings")).first()[0] == readings and months.where("p05 > p50 OR p50 > p95").isEmpty()
    assert json.dumps(months.dtypes) == json.dumps([("sensor", "string"), ("warehouse_id", "string"), ("month", "date"), ("readings", "bigint"), ("p05", "int"), ("p50", "int"), ("p95", "int")])
