"""Repairs of ids and payloads that senders spell in their own way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.functions.codec import payload_text
from sensorwatch.specs import MISSPELT_FIELDS, SensorSpec

# Unicode's White_Space characters, and the zero-width ones.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
ZERO_WIDTH = "".join(map(chr, [0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]))
ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULLWIDTH = "".join(chr(ord(c) + 0xFEE0) for c in ASCII)
LOWER = "abcdefghijklmnopqrstuvwxyz"


def uniform_id(warehouse_id: Column) -> Column:
    """The id in ASCII forms and capitals, without white space or zero-width characters anywhere.

    ``' g1'`` and ``'Ｇ1'`` become ``'G1'``; ``'7'`` stays.
    """
    known = FULLWIDTH + LOWER
    return F.translate(warehouse_id, known + WHITE_SPACE + ZERO_WIDTH, (ASCII + LOWER).upper())


def numbers_as_text(payload: Column) -> Column:
    """A JSON text whose numbers are strings with the same characters, so that parsing keeps ``1e2`` and ``84.50``.

    Escaped quotes and backslashes are first written as code points; every
    second part between quotes is then the inside of a string.
    """
    plain = F.replace(F.replace(payload, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    quoted = lambda part: F.regexp_replace(part, r"(-?[0-9][0-9.eE+-]*)", '"$1"')
    return F.array_join(F.transform(F.split(plain, '"', -1), lambda part, i: F.when(i % 2 == 0, quoted(part)).otherwise(part)), '"')


def misfiled_reading(spec: SensorSpec, value: Column | str = "value") -> Column:
    """The reading of a payload that decoding finds none in; null if there is no clear one.

    The measurement counts under its field's name or a known misspelling, in any
    letter case, as a number or as text, if it is a whole number in the 32-bit
    range in plain digits: ``84``, ``84.0``, ``"84"`` and ``"84.0"`` are 84.
    Two fields with different readings give none.
    """
    names = "|".join((spec.wire_field, *MISSPELT_FIELDS.get(spec.sensor, ())))
    fields = F.map_entries(F.from_json(numbers_as_text(payload_text(value)), T.MapType(T.StringType(), T.StringType())))
    named = F.filter(fields, lambda f: f["key"].rlike(rf"(?i)\A(?:{names})\z") & f["value"].rlike(r"\A-?[0-9]+(?:\.0+)?\z"))
    whole = F.transform(named, lambda f: F.substring_index(f["value"], ".", 1).try_cast("int"))
    usable = F.array_distinct(F.filter(whole, lambda n: n.isNotNull()))
    only = F.transform(F.array(usable), lambda u: F.when(F.size(u) == 1, F.get(u, 0)))  # a lambda, so that the text is parsed once
    return F.get(only, 0)
