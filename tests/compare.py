"""Compare a Spark result with DuckDB rows, order-insensitive, doubles to 9 significant digits."""

import math

import duckdb

TABLES = ["payment_history", "raw_messages", "api_requests", "prediction_feed", "fraud_log",
          "model_versions", "model_layers"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    left = rows_of(tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect())
    right = rows_of(duck_rows)
    assert len(left) == len(right)
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:3]
