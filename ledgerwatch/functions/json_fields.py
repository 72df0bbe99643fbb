"""Decode transaction messages from JSON and encode rows as JSON messages.

Decoding uses ``from_json`` with a fixed schema and keeps the field rules of
the transaction topic: keys match case-sensitively, integer
fields take JSON integers only (``12.0`` and ``"12"`` give null), money
fields take any JSON number including a bare ``NaN``, a number in a text
field is kept as its text, and an unreadable or non-object message gives
all fields null while its row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.schemas import PREDICTION, TRANSACTION

# Options for from_json: keep bare NaN / Infinity tokens as numbers, take only double quotes.
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# A JSON number as the value of a key, up to the end of that value.
_NUMBER_VALUE = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
# The key that ends the text to parse.
_SEAL = "end of text"
# Quoted words that the parser would otherwise take for numbers.
_QUOTED_NON_FINITE = r'"[+-]?(?:NaN|INF|Infinity)"'

# Options for to_json: write nulls instead of dropping the key, and
# timestamps as ISO-8601 text to the microsecond.
_ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def message_text(value: Column) -> Column:
    """The UTF-8 text of a binary message payload (strings pass through)."""
    return value.cast("string")


def _key_pattern(names: list[str]) -> str:
    """Any of these keys and its colon.  Quotes inside a JSON string are escaped, so it matches keys alone."""
    return rf'("(?<!\\")(?:{"|".join(names)})"\s*:\s*)'


def _without_quoted_non_finite(text: Column, schema: T.StructType) -> Column:
    """Make quoted NaN or infinity of number fields null."""
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return text
    # The plain search spares nearly all messages the pattern.
    found = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    return F.when(found, F.regexp_replace(text, _key_pattern(doubles) + _QUOTED_NON_FINITE, "$1null")).otherwise(text)


def _as_written(value: Column, name: str, text: Column) -> Column:
    """A text field's value; if it was a bare number, exactly as the message has it.

    Only values that begin like a number cost a search of the message.
    """
    written = F.regexp_extract(text, _key_pattern([name]) + _NUMBER_VALUE, 2)
    like_number = (value >= "-") & (value < ":")  # signs and digits lie between these
    return F.when(like_number & (written != ""), written).otherwise(value)


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, name: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``name``: the one JSON object that ``text`` holds, else null.

    ``from_json`` alone stops reading after the first object.  Here the text is the
    first element of an array, and the second holds a hash of the text.  Whatever else
    the text holds, or closes, the array then has other elements or the wrong hash.
    """
    df = df.select(*keep, text.alias("_text"))
    text = F.col("_text")
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_SEAL, T.LongType())]))
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    parsed = df.select(*keep, F.xxhash64(text).alias("_hash"), F.from_json(sealed, elements, _DECODE_OPTIONS).alias("_json"))
    second = F.get("_json", F.lit(1))[_SEAL]
    single = (F.size("_json") == 2) & (second == F.col("_hash"))
    return parsed.select(*keep, F.when(single, F.get("_json", F.lit(0))).alias(name))


def with_message(messages: DataFrame, schema: T.StructType, name: str, keep: list[str],
                 value: str = "value") -> DataFrame:
    """``keep`` columns plus ``name``: the decoded message as one struct, null if it isn't a JSON object."""
    text = message_text(F.col(value))
    parsed = with_json_object(messages, _without_quoted_non_finite(text, schema), schema, "_object",
                              list(dict.fromkeys([*keep, value])))
    fields = [F.col(f"_object.{f.name}") for f in schema.fields]
    fields = [_as_written(c, f.name, text) if isinstance(f.dataType, T.StringType) else c for c, f in zip(fields, schema.fields)]
    whole = F.struct(*[c.alias(f.name) for c, f in zip(fields, schema.fields)])
    return parsed.select(*keep, F.when(F.col("_object").isNotNull(), whole).alias(name))


def decode_messages(messages: DataFrame, schema: T.StructType = TRANSACTION,
                    keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                    value: str = "value") -> DataFrame:
    """One row per message: the ``keep`` columns followed by the decoded fields."""
    parsed = with_message(messages, schema, "_msg", list(keep), value)
    return parsed.select(*keep, *[F.col(f"_msg.{f.name}").alias(f.name) for f in schema.fields])


def decode_predictions(messages: DataFrame,
                       keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Decode prediction messages into the 11 fields plus score and flag.

    ``anomaly_score`` takes a JSON number (NaN kept, a quoted number gives
    null) and ``is_fraud_prediction`` a JSON boolean; anything else is null.
    """
    return decode_messages(messages, PREDICTION, keep)


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become null; other values pass through."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values (infinities included) pass through."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def encode_json(df: DataFrame, columns: list[str]) -> Column:
    """One JSON object per row keyed by column name.

    Nulls are written as ``null`` rather than omitted, and non-finite
    doubles are written as ``null`` so every message is valid JSON.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields = []
    for name in columns:
        c = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), _ENCODE_OPTIONS)
