"""Bag comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import collections
import datetime
import json


def _norm_value(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalise(rows, json_columns=()):
    out = collections.Counter()
    for r in rows:
        vals = [_norm_value(v) for v in r]
        for i in json_columns:
            if vals[i] is not None:
                vals[i] = json.dumps(json.loads(vals[i].decode("utf-8")), sort_keys=True)
        out[tuple(vals)] += 1
    return out


def assert_same_bag(spark_df, duck_con, sql, json_columns=(), min_rows=1):
    got = normalise(spark_df.collect(), json_columns)
    want = normalise(duck_con.execute(sql).fetchall(), json_columns)
    assert sum(want.values()) >= min_rows, "SQL result is unexpectedly empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows: spark={sum(got.values())} sql={sum(want.values())}; "
        f"missing from spark {list(missing.items())[:3]}; extra in spark {list(extra.items())[:3]}"
    )
