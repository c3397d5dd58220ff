"""The time-bucketed interval join against the plain band rule."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorwatch.operators.pairing import pair_readings, unpaired_rows
from tests.helpers import at, timed


def brute_pairs(ts, hs, tol=10.0):
    out = Counter()
    for w1, t, s1 in ts:
        for w2, h, s2 in hs:
            if w1 is not None and w1 == w2 and abs(at(s1) - at(s2)).total_seconds() <= tol:
                out[(w1, t, h, at(s1), at(s2))] += 1
    return out


def spark_pairs(spark, ts, hs, tol=10.0, bucketed=True):
    got = pair_readings(timed(spark, "temperature", ts), timed(spark, "humidity", hs), tol, bucketed=bucketed).collect()
    return Counter(tuple(r) for r in got)


def test_band_is_inclusive_to_the_microsecond(spark):
    ts = [("G1", 81, 100.0)]
    hs = [("G1", 1, 90.0), ("G1", 2, 110.0), ("G1", 3, 89.999999), ("G1", 4, 110.000001)]
    got = spark_pairs(spark, ts, hs)
    assert sorted(h for (_, _, h, _, _) in got) == [1, 2]


def test_keys_must_match_exactly_and_null_never_pairs(spark):
    ts = [("G1", 81, 100.0), (None, 82, 100.0), ("g1", 83, 100.0), ("G1 ", 84, 100.0)]
    hs = [("G1", 71, 100.0), (None, 72, 100.0)]
    got = spark_pairs(spark, ts, hs)
    assert list(got) == [("G1", 81, 71, at(100.0), at(100.0))]


def test_identical_rows_multiply(spark):
    ts = [("G1", 81, 100.0)] * 2
    hs = [("G1", 71, 105.0)] * 2
    assert sum(spark_pairs(spark, ts, hs).values()) == 4


def test_zero_tolerance_needs_equal_times(spark):
    ts = [("G1", 81, 100.0), ("G1", 82, 100.5)]
    hs = [("G1", 71, 100.0)]
    assert set(spark_pairs(spark, ts, hs, tol=0)) == {("G1", 81, 71, at(100.0), at(100.0))}


times = st.floats(min_value=0, max_value=90, allow_nan=False).map(lambda x: round(x, 3))
rows = st.tuples(st.sampled_from(["G1", "G2", None]), st.integers(60, 90), times)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ts=st.lists(rows, max_size=12),
    hs=st.lists(rows, max_size=12),
    tol=st.sampled_from([0.0, 1.5, 10.0]),
    bucketed=st.booleans(),
)
def test_join_equals_brute_force(spark, ts, hs, tol, bucketed):
    assert spark_pairs(spark, ts, hs, tol, bucketed) == brute_pairs(ts, hs, tol)


def test_unpaired_and_paired_partition_the_input(spark):
    ts = [("G1", 81, 100.0), ("G1", 82, 130.0), (None, 83, 100.0), ("G2", 84, 100.0)]
    hs = [("G1", 71, 95.0), ("G2", 72, 111.0), ("G2", 73, 111.0)]
    t, h = timed(spark, "temperature", ts), timed(spark, "humidity", hs)
    lonely_t = unpaired_rows(t, "event_time", h, "event_time").collect()
    lonely_h = unpaired_rows(h, "event_time", t, "event_time").collect()
    assert sorted(r.temperature for r in lonely_t) == [82, 83, 84]
    assert sorted(r.humidity for r in lonely_h) == [72, 73]


def test_plan_has_no_cartesian_product_or_python(spark, capsys):
    plan = pair_readings(timed(spark, "temperature", [("G1", 81, 1.0)]), timed(spark, "humidity", [("G1", 70, 1.0)]))
    plan.explain()
    text = capsys.readouterr().out
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "_band_bucket" in text and "SortMergeJoin" in text


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ts=st.lists(rows, max_size=12), hs=st.lists(rows, max_size=12), tol=st.sampled_from([0.0, 1.5, 10.0]))
def test_partner_counts_equal_brute_force(spark, ts, hs, tol):
    from pyspark.sql import functions as F

    from sensorwatch.operators.pairing import band_partner_counts

    left = timed(spark, "temperature", ts)
    right = timed(spark, "humidity", hs)
    got = band_partner_counts(
        left, right, key="warehouse_id", left_time="event_time", right_time="event_time",
        tolerance_s=tol, counts={"n": F.lit(True), "humid": F.col("humidity") > 70},
    ).collect()
    want = Counter()
    for w1, t, s1 in ts:
        near = [h for w2, h, s2 in hs if w1 is not None and w1 == w2 and abs(at(s1) - at(s2)).total_seconds() <= tol]
        want[(w1, t, at(s1), len(near), sum(1 for h in near if h > 70))] += 1
    assert Counter((r.warehouse_id, r.temperature, r.event_time, r.n, r.humid) for r in got) == want


def test_negative_tolerance_is_rejected(spark):
    import pytest

    t = timed(spark, "temperature", [("G1", 81, 1.0)])
    h = timed(spark, "humidity", [("G1", 71, 1.0)])
    with pytest.raises(ValueError):
        pair_readings(t, h, tolerance_s=-1)


def test_pairs_of_tables_need_no_calendar_arithmetic(spark, capsys):
    """Adding an interval to a timestamp for every candidate pair costs more than the join."""
    pair_readings(timed(spark, "temperature", [("G1", 81, 1.0)]), timed(spark, "humidity", [("G1", 71, 1.0)])).explain()
    assert "INTERVAL" not in capsys.readouterr().out
