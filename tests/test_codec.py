"""Payload decoding and encoding rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorwatch.functions import codec
from sensorwatch.functions.codec import is_unparseable
from sensorwatch.operators.decode import decode_readings, encode_readings, long_readings
from sensorwatch.specs import HUMIDITY, TEMPERATURE
from tests.helpers import envelopes

# Payloads made up for the test, one per decoding rule: (text, id, temperature).
CASES = [
    ('{"gudang_id":"G1","suhu":81}', "G1", 81),
    ('{"suhu":81,"gudang_id":"G1"}', "G1", 81),
    ('{"gudang_id":"G1","suhu":81,"seq":5,"fw":"1.0"}', "G1", 81),
    ('{"gudang_id":"G1"}', "G1", None),
    ('{"gudang_id":"G1","suhu":null}', "G1", None),
    ('{"gudang_id":"G1","Suhu":81}', "G1", None),
    ('{"gudang_id":"G1","suhu":"81"}', "G1", None),
    ('{"gudang_id":"G1","suhu":81.0}', "G1", None),
    ('{"gudang_id":"G1","suhu":81.5}', "G1", None),
    ('{"gudang_id":"G1","suhu":3000000000}', "G1", None),
    ('{"gudang_id":"G1","suhu":-40}', "G1", -40),
    ('{"suhu":81}', None, 81),
    ('{"gudang_id":7,"suhu":81}', "7", 81),
    ('{"gudang_id":" G1\\t","suhu":81}', " G1\t", 81),
    ('{"gudang_id":"\\uff271","suhu":81}', "Ｇ1", 81),
    ('{"gudang_id":"g1\\u200b","suhu":81}', "g1​", 81),
    ("{}", None, None),
    ("null", None, None),
    ("[1, 2, 3]", None, None),
    ("not json", None, None),
    ('{"gudang_id": "G1", ', None, None),
    ('{"gudang_id": "G', None, None),
    ('{"gudang_id": "G1" "suhu": 80}', None, None),
    ("", None, None),
    ("\x00\x00\x00", None, None),
    (None, None, None),
]

UNPARSEABLE = {"null", "[1, 2, 3]", "not json", '{"gudang_id": "G1", ', '{"gudang_id": "G',
               '{"gudang_id": "G1" "suhu": 80}', "", "\x00\x00\x00", None}


def _env(spark):
    rows = [(None if text is None else text.encode("utf-8"), i) for i, (text, _, _) in enumerate(CASES)]
    return envelopes(spark, TEMPERATURE.topic, rows)


def test_decoding_rules(spark):
    got = decode_readings(_env(spark), TEMPERATURE, carry=["offset"]).orderBy("offset").collect()
    assert len(got) == len(CASES)
    for row, (text, wh, temp) in zip(got, CASES):
        assert (row.warehouse_id, row.temperature) == (wh, temp), text


def test_unparseable_flag(spark):
    got = _env(spark).select("offset", is_unparseable("value").alias("bad")).orderBy("offset").collect()
    for row, (text, _, _) in zip(got, CASES):
        assert row.bad == (text in UNPARSEABLE), text


def test_misspelled_humidity_field_decodes_to_null(spark):
    # a sender spelling the field "kelembapan" keeps its id but has no humidity
    env = envelopes(spark, HUMIDITY.topic, [(b'{"gudang_id":"G3","kelembapan":75}', 0)])
    row = decode_readings(env, HUMIDITY).first()
    assert (row.warehouse_id, row.humidity) == ("G3", None)


ids = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("G1g ２Ｇ\t​\"\\é")), max_size=6))
readings = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["temperature", "humidity"]), ids, readings), min_size=1, max_size=8))
def test_encode_then_decode_is_identity(spark, rows):
    long = spark.createDataFrame(rows, "sensor string, warehouse_id string, reading int")
    encoded = encode_readings(long).collect()
    back = []
    for spec in (TEMPERATURE, HUMIDITY):
        values = [(r.value, i) for i, r in enumerate(encoded) if r.sensor == spec.sensor]
        if values:
            env = envelopes(spark, spec.topic, values)
            back += [
                (spec.sensor, r.warehouse_id, r.reading)
                for r in long_readings({spec: env}).collect()
            ]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def test_encoded_payload_has_both_fields_even_when_null(spark):
    long = spark.createDataFrame([("humidity", None, None)], "sensor string, warehouse_id string, reading int")
    value = bytes(encode_readings(long).first().value).decode("utf-8")
    assert value.replace(" ", "") == '{"gudang_id":null,"kelembaban":null}'


def _rule_decode(text):
    """The decoding rules restated with Python's json module."""
    import json

    if text is None:
        return (None, None)
    try:
        obj = json.loads(text)
    except ValueError:
        return (None, None)
    if not isinstance(obj, dict):
        return (None, None)
    raw_id = obj.get("gudang_id")
    if raw_id is None or isinstance(raw_id, str):
        warehouse = raw_id
    else:
        warehouse = json.dumps(raw_id, separators=(",", ":"), ensure_ascii=False)
    raw = obj.get("suhu")
    ok = type(raw) is int and -(2**31) <= raw < 2**31
    return (warehouse, raw if ok else None)


json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.text(alphabet=st.sampled_from(list("G1g ２Ｇ\t-x")), max_size=4),
)
json_values = st.recursive(json_scalars, lambda inner: st.lists(inner, max_size=2), max_leaves=3)
field_names = st.sampled_from(["gudang_id", "suhu", "Suhu", "seq", "fw"])


@st.composite
def payload_texts(draw):
    import json

    kind = draw(st.sampled_from(["object", "object", "object", "scalar", "broken"]))
    if kind == "object":
        # Member names are unique: JSON leaves repeated names undefined.
        fields = draw(st.lists(st.tuples(field_names, json_values), max_size=4, unique_by=lambda kv: kv[0]))
        body = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in fields)
        return "{" + body + "}"
    if kind == "scalar":
        return json.dumps(draw(json_values))
    text = draw(st.sampled_from(['{"gudang_id": "G1", "suhu": 8', '{"gudang_id" "G1"}', "nan", "", "{,}", "[{}"]))
    return text


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), payload_texts()), min_size=1, max_size=12))
def test_decoder_agrees_with_the_rules(spark, texts):
    rows = [(None if t is None else t.encode("utf-8"), i) for i, t in enumerate(texts)]
    got = decode_readings(envelopes(spark, TEMPERATURE.topic, rows), TEMPERATURE, carry=["offset"]).collect()
    got = {r.offset: (r.warehouse_id, r.temperature) for r in got}
    for i, text in enumerate(texts):
        assert got[i] == _rule_decode(text), text


def test_numeric_ids_keep_their_json_text(spark):
    """All payloads are made up; an id that is no number is decoded as before."""
    ids = {"7": "7", "7.10": "7.10", "1e2": "1e2", "-0": "-0", "123456789012345678901234567890": "123456789012345678901234567890", '"7.10"': "7.10", '"\\"gudang_id\\": 5"': '"gudang_id": 5', "null": None, "true": "true", "7.": None, "01": None, "1.2.3": None}
    rows = spark.createDataFrame([(k, bytearray(f'{{"suhu": 81, "gudang_id" : {k} }}'.encode())) for k in ids], "id string, value binary")
    assert {r.id: r.warehouse_id for r in decode_readings(rows, TEMPERATURE, carry=["id"]).collect()} == ids


def test_only_plain_payloads_skip_the_parser(spark):
    """The payloads are made up for the test."""
    plain = [b'{"gudang_id": "G1", "suhu": 84}', b'{"gudang_id":"a: {1}","suhu":-5}', b'{"gudang_id": "", "suhu": 0}']
    others = [
        b'{"gudang_id": "G1", "suhu": 84}\n', b'{"gudang_id": "G\\u0031", "suhu": 84}', b'{"gudang_id": "G1", "suhu": 084}', b'{"gudang_id": "G1", "suhu": 2147483648}',
        b'{"gudang_id": "G1", "suhu": 84.0}', b'{"gudang_id": "\xff", "suhu": 84}', b'{"gudang_id": "G1", "suhu": 84} x', b'{"gudang_id": "G1", "suhu": -0}',
    ]
    frame = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(plain + others)], "i int, value binary")
    cut = frame.where(F.col("value").cast("string").rlike(codec.plain_payload(TEMPERATURE)))
    assert {r.i for r in cut.collect()} == set(range(len(plain)))
    read = lambda decode: sorted(tuple(r) for r in frame.select("i", F.to_json(decode(TEMPERATURE))).collect())
    assert read(codec.decode_payload) == read(codec.parse_payload)
