"""Landing checks against brute-force answers on hand-written records."""

from __future__ import annotations

import random
from collections import Counter

from sensorwatch.operators.landing import dedup_records, landed_edges, late_records, message_rate, offset_gaps, retry_duplicates, with_prior_max
from sensorwatch.specs import ENVELOPE_SCHEMA
from tests.helpers import at


def _records(spark, rows):
    """Envelopes from ``(topic, partition, offset, seconds, value)``."""
    data = [(None, v, t, p, o, at(s), 0) for t, p, o, s, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def _random_feed(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for topic in ("a", "b"):
        for part in (0, 1):
            clock = 0.0
            for off in range(100, 100 + n):
                if rnd.random() < 0.08:
                    continue  # a lost record
                clock += rnd.random()
                late = rnd.random() < 0.1
                sec = clock - (rnd.uniform(5, 60) if late else 0)
                row = (topic, part, off, round(sec, 3), b'{"x":%d}' % rnd.randint(0, 3))
                rows.append(row)
                if rnd.random() < 0.05:
                    rows.append(row)  # landed twice
    return rows


def test_dedup_keeps_each_record_once(spark):
    rows = _random_feed()
    got = dedup_records(_records(spark, rows)).count()
    assert got == len({(t, p, o) for t, p, o, _, _ in rows})


def test_offset_gaps_match_brute_force_across_chunks(spark):
    rows = _random_feed()
    want = Counter()
    by_part = {}
    for t, p, o, _, _ in rows:
        by_part.setdefault((t, p), set()).add(o)
    for (t, p), offs in by_part.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want[(t, p, a + 1, b - 1, b - a - 1)] += 1
    for chunk in (4, 7, 1 << 20):
        got = Counter(tuple(r) for r in offset_gaps(_records(spark, rows), chunk_offsets=chunk).collect())
        assert got == want, chunk


def test_late_records_match_brute_force_across_chunks(spark):
    rows = _random_feed()
    distinct = {(t, p, o): s for t, p, o, s, _ in rows}
    want = set()
    for (t, p, o), s in distinct.items():
        earlier = [s2 for (t2, p2, o2), s2 in distinct.items() if (t2, p2) == (t, p) and o2 < o]
        if earlier:
            lateness = round((at(max(earlier)) - at(s)).total_seconds() * 1_000_000)
            if lateness > 10_000_000:
                want.add((t, p, o, at(s), lateness))
    for chunk in (5, 64, 1 << 20):
        got = [tuple(r) for r in late_records(_records(spark, rows), chunk_offsets=chunk).collect()]
        assert len(got) == len(set(got)) and set(got) == want, chunk


def test_exactly_ten_seconds_is_not_late(spark):
    rows = [("a", 0, 1, 100.0, b"x"), ("a", 0, 2, 90.0, b"y"), ("a", 0, 3, 89.999999, b"z")]
    got = [r.offset for r in late_records(_records(spark, rows)).collect()]
    assert got == [3]


def test_every_landed_row_knows_the_latest_time_before_it(spark):
    rows = _random_feed()
    for chunk in (5, 1 << 20):
        got = with_prior_max(_records(spark, rows), chunk_offsets=chunk)
        want = Counter(
            (t, p, o, at(s), max((at(s2) for t2, p2, o2, s2, _ in rows if (t2, p2) == (t, p) and o2 < o), default=None)) for t, p, o, s, _ in rows
        )
        assert Counter(tuple(r) for r in got.select("topic", "partition", "offset", "timestamp", "prior_max").collect()) == want


def test_retry_duplicates(spark):
    rows = [
        ("a", 0, 1, 1.0, b"m"), ("a", 0, 1, 1.0, b"m"),  # one record landed twice
        ("a", 0, 2, 2.0, b"r"), ("a", 1, 9, 2.0, b"r"), ("a", 0, 5, 2.0, b"r"),  # sent three times
        ("a", 0, 6, 3.0, None), ("a", 0, 7, 3.0, None),  # null values are not retries
        ("a", 0, 8, 4.0, b"s"), ("a", 0, 10, 4.0, b"s "),  # different bytes
    ]
    got = [tuple(r) for r in retry_duplicates(_records(spark, rows)).collect()]
    assert got == [("a", bytearray(b"r"), at(2.0), 3, 2, 9)]


def test_message_rate_counts_distinct_records_per_minute(spark):
    rows = [
        ("a", 0, 1, 0.5, b"x"), ("a", 0, 1, 0.5, b"x"), ("a", 0, 2, 59.9, b"x"),
        ("a", 1, 2, 60.0, b"x"), ("b", 0, 1, 30.0, b"x"), ("a", 0, 3, 3000.0, b"x"),
    ]
    got = {(r.topic, r.minute): r.messages for r in message_rate(_records(spark, rows)).collect()}
    assert got == {("a", at(0)): 2, ("a", at(60)): 1, ("b", at(0)): 1, ("a", at(3000)): 1}


def test_gap_search_sorts_the_ends_of_runs_only(spark):
    rows = [("a", 0, o, 0, b"{}") for o in range(1000) if o != 500]
    edges = landed_edges(_records(spark, rows), 1 << 20)
    assert edges.count() <= 2 * (1000 / 64 + 2)
    assert [tuple(r)[2:] for r in offset_gaps(_records(spark, rows)).collect()] == [(500, 500, 1)]
