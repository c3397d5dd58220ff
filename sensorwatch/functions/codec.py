"""JSON payload decoding and encoding as column expressions.

A payload is one UTF-8 JSON object such as ``{"gudang_id": "G1", "suhu": 84}``.
Decoding uses ``from_json`` with a fixed two-field schema, which gives exactly
the monitor's rules.  Spark ignores text after a complete value, so the payload
is parsed as the first element of an array that ends with a marker: anything but
one complete JSON value before it leaves the marker out of its place.

* text that is not one JSON object (invalid, truncated, an array, ``null``,
  empty bytes, a null value) decodes to null id and null reading;
* the id is the JSON string as decoded, or the JSON text of any other value
  (``7`` gives ``'7'``), and null when absent or null;
* the reading is a JSON integer in the 32-bit range, else null (quoted,
  fractional, out of range, missing, wrong-case field name);
* extra fields and field order are ignored, and a bad reading does not
  discard the id (partial results).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.specs import WAREHOUSE_WIRE_FIELD, SensorSpec


def payload_schema(spec: SensorSpec) -> T.StructType:
    """Wire schema of one sensor's payload: id string, reading int."""
    return T.StructType(
        [
            T.StructField(WAREHOUSE_WIRE_FIELD, T.StringType()),
            T.StructField(spec.wire_field, T.IntegerType()),
        ]
    )


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes read as UTF-8 text."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The marker element's warehouse id, which no payload can hold unescaped.
END = "\\u0000end"


def _only_value(value: Column | str, kind: T.DataType) -> Column:
    """The payload as one JSON value of ``kind``; null if it is anything else."""
    text = F.concat(F.lit("["), payload_text(value), F.lit(f',{{"{WAREHOUSE_WIRE_FIELD}": "{END}"}}]'))
    parsed = F.from_json(text, T.ArrayType(kind), STRICT)
    alone = lambda p: F.when((F.size(p) == 2) & (F.get(p, 1)[WAREHOUSE_WIRE_FIELD] == "\0end"), F.get(p, 0))
    return F.get(F.transform(F.array(parsed), alone), 0)  # a lambda, so that the text is parsed once


#: A warehouse id given as a JSON number.
NUMERIC_ID = rf'("{WAREHOUSE_WIRE_FIELD}"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'


def plain_payload(spec: SensorSpec) -> str:
    """Pattern of payloads as the producers write them: an ASCII id without escapes, then a whole number."""
    return rf'^\{{"{WAREHOUSE_WIRE_FIELD}": ?"[ !#-\[\]-~]*+", ?"{spec.wire_field}": ?(?:0|-?[1-9][0-9]{{0,8}}+)\}}\z'


def parse_payload(spec: SensorSpec, value: Column | str = "value") -> Column:
    """``decode_payload`` by the JSON parser.

    A numeric id is quoted first, as the parser would write ``7.10`` as ``7.1``.
    """
    return _only_value(F.regexp_replace(payload_text(value), NUMERIC_ID, '$1"$2"'), payload_schema(spec))


def decode_payload(spec: SensorSpec, value: Column | str = "value") -> Column:
    """Struct ``(gudang_id, <wire field>)`` from the payload bytes.

    Plain payloads are cut at their quotes and last colon, which costs a
    fraction of parsing them; all others go through the JSON parser.
    """
    text = payload_text(value)
    warehouse = F.substring_index(F.substring_index(text, '"', 4), '"', -1)
    reading = F.trim(F.rtrim(F.substring_index(text, ":", -1), F.lit("}"))).cast("int")
    cut = F.struct(warehouse.alias(WAREHOUSE_WIRE_FIELD), reading.alias(spec.wire_field))
    return F.when(text.rlike(plain_payload(spec)), cut).otherwise(parse_payload(spec, value))


def is_unparseable(value: Column | str = "value") -> Column:
    """True when the payload is null or not one JSON object.

    A map-typed parse accepts every well-formed object, whatever its field
    types, and yields null for anything else.
    """
    return _only_value(value, T.MapType(T.StringType(), T.StringType())).isNull()


def encode_payload(spec: SensorSpec, warehouse_id: Column, reading: Column) -> Column:
    """UTF-8 JSON bytes ``{"gudang_id": ..., "<wire field>": ...}``.

    Null id or reading is written as JSON null rather than left out, so a
    decode of the result gives back exactly the same two values.
    """
    body = F.struct(
        warehouse_id.cast("string").alias(WAREHOUSE_WIRE_FIELD),
        reading.cast("int").alias(spec.wire_field),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
