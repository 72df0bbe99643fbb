"""Read historical payment files into typed transaction rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schemas import PAYMENT_HISTORY
from ledgerwatch.sources import files


def _format_of(path: str) -> str:
    lowered = path.lower().rstrip("/")
    for ext, fmt in ((".csv", "csv"), (".json", "json"), (".jsonl", "json"), (".parquet", "parquet")):
        if lowered.endswith(ext):
            return fmt
    return "parquet"


def find_files(spark: SparkSession, patterns: str | list[str], first_only: bool = False) -> list[str]:
    """Expand location patterns in priority order; fail when nothing matches."""
    if isinstance(patterns, str):
        patterns = [patterns]
    found: list[str] = []
    for pattern in patterns:
        for path in files.glob(spark, pattern):
            if path not in found:
                found.append(path)
    if not found:
        raise FileNotFoundError(f"no payment history matches {patterns}")
    return found[:1] if first_only else found


def bind_by_name(df: DataFrame, schema=PAYMENT_HISTORY) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Extra columns are dropped and a missing declared column is null.  Casts
    run in ANSI mode, so text that is not a number fails the job instead of
    becoming a silent null.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.option("header", "true").option("inferSchema", "false").csv(paths)


def load_payment_history(spark: SparkSession, patterns: str | list[str], first_only: bool = False,
                         fmt: str | None = None) -> DataFrame:
    """Typed history rows from every file matching ``patterns`` (CSV, JSON lines or Parquet).

    Formats may be mixed, columns may come in any order and files may lack some:
    files are read in groups of one format and, for CSV, one header, and every
    group is bound by name.
    """
    groups: dict[tuple, list[str]] = {}
    for path in find_files(spark, patterns, first_only):
        kind = fmt or _format_of(path)
        header = tuple(_csv(spark, [path]).columns) if kind == "csv" else ()
        groups.setdefault((kind, header), []).append(path)
    parts = []
    for (kind, _), paths in groups.items():
        if kind == "csv":
            raw = _csv(spark, paths)
        elif kind == "json":
            as_text = ", ".join(f"`{name}` STRING" for name in PAYMENT_HISTORY.fieldNames())
            raw = spark.read.schema(as_text).json(paths)
        else:
            raw = spark.read.option("mergeSchema", "true").parquet(*paths)
        parts.append(bind_by_name(raw))
    return reduce(DataFrame.unionByName, parts)
