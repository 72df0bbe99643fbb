"""Feature selection and encoding for the detector.

The feature vector of a transaction is its five money fields followed by one
indicator per learned transaction type.  The type vocabulary is learned from
all historical rows (fraud and copies included), compared as exact text and
ordered by Unicode code point, so every type value becomes a column and none
is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.json_fields import message_text, with_json_object
from ledgerwatch.operators.network import TYPE_PREFIX, DetectorModel, feature_column
from ledgerwatch.schemas import MONEY_FIELDS, NUMBER_TEXT


MOST_TYPES = 1000


def select_features(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model inputs of each row: ``type`` and the five money fields.

    The list is explicit, so an extra input column never becomes a feature.
    """
    return df.select(*keep, "type", *MONEY_FIELDS)


def normal_rows(df: DataFrame) -> DataFrame:
    """Rows labelled normal (``isFraud == 0``); fraud and unlabelled rows are dropped."""
    return df.filter(F.col("isFraud") == F.lit(0))


def complete_money_rows(df: DataFrame) -> DataFrame:
    """Rows whose five money fields are all present and not NaN."""
    cond = F.lit(True)
    for name in MONEY_FIELDS:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    return df.filter(cond)


def type_counts(history: DataFrame) -> DataFrame:
    """Each distinct non-null type with its number of rows, in vocabulary order.

    A grouped count: partial counts are combined map-side, so only one row per
    type and partition crosses the shuffle.
    """
    return (history.filter(F.col("type").isNotNull())
            .groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("type"))


def type_vocabulary(history: DataFrame) -> list[str]:
    """The learned vocabulary: one entry per distinct type text, sorted.

    Its size is the number of distinct type spellings, which is what fixes
    the model's input width; it is collected to build the indicator columns.
    More than ``MOST_TYPES`` can only come from a broken column and fail the job.
    """
    found = [r["type"] for r in type_counts(history).select("type").limit(MOST_TYPES + 1).collect()]
    if len(found) > MOST_TYPES:
        raise ValueError(f"the history has over {MOST_TYPES} different types; check the column 'type'")
    return found


def vocabulary_table(history: DataFrame) -> DataFrame:
    """The vocabulary with row counts, feature name and 1-based feature index."""
    return (type_counts(history)
            .withColumn("feature_index",
                        (F.row_number().over(_code_point_order()) + F.lit(len(MONEY_FIELDS))).cast("int"))
            .select("type", "rows", F.concat(F.lit(TYPE_PREFIX), F.col("type")).alias("feature_name"),
                    "feature_index"))


def _code_point_order():
    from pyspark.sql import Window
    # The vocabulary has one row per distinct type, so a single ordered
    # window over it is small.
    return Window.orderBy("type")


def indicator_array(vocabulary: list[str], column: str = "type") -> Column:
    """An array with 1.0 where ``column`` equals each vocabulary value, else 0.0."""
    if not vocabulary:
        return F.array().cast("array<double>")
    return F.array(*[F.when(F.col(column) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                     for v in vocabulary])


def feature_names(vocabulary: list[str]) -> list[str]:
    return list(MONEY_FIELDS) + [TYPE_PREFIX + v for v in vocabulary]


def raw_feature_array(names: list[str]) -> Column:
    """Unscaled features in ``names`` order; money values as stored (NaN kept)."""
    cols = []
    for name in names:
        if name in MONEY_FIELDS:
            cols.append(F.col(name).cast("double"))
        else:
            cols.append(feature_column(name))
    return F.array(*cols) if cols else F.array().cast("array<double>")


def one_hot(df: DataFrame, vocabulary: list[str], keep: tuple[str, ...] = ("tx_id", "type")) -> DataFrame:
    """``keep`` columns plus ``indicators``: one element per vocabulary value."""
    return df.select(*keep, indicator_array(vocabulary).alias("indicators"))


def feature_matrix(df: DataFrame, vocabulary: list[str], keep: tuple[str, ...] = ("tx_id", "isFraud")) -> DataFrame:
    """``keep`` columns plus ``features``: money fields then type indicators."""
    return df.select(*keep, raw_feature_array(feature_names(vocabulary)).alias("features"))


def align_features(df: DataFrame, model: DetectorModel, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Features in the model's training order.

    Money values pass as parsed (null and NaN kept); each ``type_X`` is 1.0
    when ``type`` equals X exactly, so a null, unseen or mis-cased type gives
    all zeros and every row has the model's full width.
    """
    return df.select(*keep, raw_feature_array(list(model.feature_names)).alias("features"))


def cast_money_fields(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                      value: str = "value") -> DataFrame:
    """The five money fields of each raw message as doubles, as the trainer casts them.

    A JSON number gives its value (NaN kept); a string holding a number, with
    optional surrounding spaces, gives that number; null, a missing key or an
    unreadable message gives null.  A string that is not a number makes the
    job fail (ANSI cast), so bad input is never silently zeroed.
    """
    schema = T.StructType([T.StructField(m, T.VariantType()) for m in MONEY_FIELDS])
    parsed = with_json_object(messages, message_text(F.col(value)), schema, "_msg", list(keep))
    out = []
    for m in MONEY_FIELDS:
        text = F.trim(F.call_function("try_variant_get", F.col(f"_msg.{m}"), F.lit("$"), F.lit("string")))
        is_flag = F.to_json(F.col(f"_msg.{m}")).isin("true", "false")
        out.append(F.when(~is_flag, F.when(text.rlike(NUMBER_TEXT), text)
                          .otherwise(F.concat(F.lit("no number: "), text))).cast("double").alias(m))
    return parsed.select(*keep, *out)
