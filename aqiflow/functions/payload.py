"""Decoding broker message bodies against fixed payload schemas.

Bodies are UTF-8 JSON objects.  Parsing uses ``from_json`` with a fixed
schema (no inference), so it stays inside whole-stage code generation.
Keys match case-sensitively.  A body that is not valid UTF-8, not JSON, or
not a JSON object decodes to a struct whose fields are all null.  Quoted
numbers, ``"NaN"`` and other non-numbers in numeric fields decode to null
field by field, leaving the rest of the object intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# Station payload.  The device clock stays text here and is read by
# ``timecols.parse_device_time``, so an odd clock never affects other fields.
SENSOR_PAYLOAD_SCHEMA = StructType([
    StructField("TIMESTAMP", StringType()),
    StructField("deviceId", StringType()),
    StructField("CO", DoubleType()),
    StructField("SO2", DoubleType()),
    StructField("O3", DoubleType()),
    StructField("NO2", DoubleType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
])

# Wind-turbine payload.
TURBINE_PAYLOAD_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("deviceId", StringType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("windspeed", DoubleType()),
    StructField("winddirection", StringType()),
    StructField("rpm", DoubleType()),
    StructField("angle", DoubleType()),
])

# Only real JSON numbers count as numbers: "NaN" and "Infinity" in quotes
# are text and decode to null.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def body_text(body: Column) -> Column:
    """The message body as a string (bytes are taken as UTF-8)."""
    return body.cast("string")


def enclosed(text: Column) -> Column:
    """A JSON text as the value of ``b`` in an object that closes with ``end``.

    The parser stops after the first value; ``end`` is only reached if
    nothing else follows the text's own value.
    """
    return F.concat(F.lit('{"b":'), text, F.lit(',"end":1}'))


def is_one_object(text: Column) -> Column:
    """Whether an :func:`enclosed` text that parses up to ``end`` is a single object.

    Text such as ``{"a":1},"x":2`` is no JSON, yet turns into valid keys of the
    enclosing object.  That takes a second closing brace or text after the
    first, so only such texts need a look at the enclosing object's keys.
    """
    keys = F.json_object_keys(enclosed(text))
    nested = text.rlike(r"^\s*\{") & F.coalesce(keys == F.array(F.lit("b"), F.lit("end")), F.lit(False))
    return F.is_valid_utf8(text) & F.when(text.rlike(r"^\s*\{[^}]*+\}\s*$"), True).otherwise(nested)


def decode_body(body: Column, schema: StructType) -> Column:
    """Parse a binary body into ``schema``; anything but one JSON object in UTF-8 gives a null struct."""
    text = body_text(body)
    whole = StructType([StructField("b", schema), StructField("end", IntegerType())])
    parsed = F.from_json(enclosed(text), whole, JSON_OPTIONS)
    return F.when(is_one_object(text) & (parsed["end"] == 1), parsed["b"])


def json_number_or_null(value: Column) -> Column:
    """A decoded double, with NaN (never a JSON number) turned into null."""
    return F.when(~F.isnan(value), value)
