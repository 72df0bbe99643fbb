"""Record layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five money fields, in the order they enter the feature vector.
MONEY_FIELDS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# The fields a transaction message or ingest request carries, in order.
TRANSACTION_FIELDS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

TRANSACTION = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])

# A scored transaction as written to the prediction and alert topics.
PREDICTION = T.StructType(TRANSACTION.fields + [
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_fraud_prediction", T.BooleanType()),
])

# The historical archive: the transaction plus its archive id and record time.
PAYMENT_HISTORY = T.StructType(
    [T.StructField("tx_id", T.LongType())]
    + TRANSACTION.fields
    + [T.StructField("created_at", T.TimestampNTZType())]
)

# Landed messages of a topic: partition, offset, broker time and payload.
TOPIC_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

# What identifies a message of a topic.
MESSAGE_KEY_SCHEMA = T.StructType([T.StructField("msg_partition", T.IntegerType()),
                                   T.StructField("msg_offset", T.LongType())])

# Messages that the archive refuses, as they came.
REFUSED_MESSAGE = T.StructType(MESSAGE_KEY_SCHEMA.fields + [
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# What the sender of a message did in the last hour and day before it.
ACCOUNT_ACTIVITY = T.StructType(MESSAGE_KEY_SCHEMA.fields + [T.StructField("account", T.StringType())] + [
    T.StructField(f"{name}_{window}", kind) for window in ("1h", "24h")
    for name, kind in (("payments", T.LongType()), ("amount", T.DoubleType()), ("receivers", T.LongType()))])

ALERT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_predicted_fraud", T.BooleanType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
ALERT_LOG_COLUMNS = [f.name for f in ALERT_LOG.fields]

MODEL_VERSIONS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
    T.StructField("scaler_scale", T.ArrayType(T.DoubleType())),
])

MODEL_LAYERS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_in", T.IntegerType()),
    T.StructField("n_out", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("gamma", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("moving_mean", T.ArrayType(T.DoubleType())),
    T.StructField("moving_variance", T.ArrayType(T.DoubleType())),
    T.StructField("epsilon", T.DoubleType()),
])

API_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The transaction archive declared at start-up: an id, the message it came in, the
# transaction without the legacy rule flag, and the time it was recorded.
TRANSACTION_ARCHIVE = T.StructType(
    [T.StructField("transaction_id", T.LongType())]
    + MESSAGE_KEY_SCHEMA.fields
    + [f for f in TRANSACTION.fields if f.name != "isFlaggedFraud"]
    + [T.StructField("created_at", T.TimestampNTZType())]
)

# Text that counts as a number; casts alone would also take a Java suffix or hexadecimal digits.
NUMBER_TEXT = r"(?i)^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf(?:inity)?)$"

# Scores of a detector version, one row for each day (two for the day it was trained on).
SCORE_SKETCHES = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("is_recent", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("sketch", T.BinaryType()),
])
