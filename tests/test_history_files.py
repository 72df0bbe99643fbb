"""History files of several formats and layouts, with made-up payments."""

import pytest

from ledgerwatch.sources.history import load_payment_history


def test_files_bind_by_name(spark, workdir):
    row = spark.createDataFrame([(7, "PAYMENT", 2.5)], "step int, type string, amount double")
    row.write.option("header", True).csv(f"{workdir}/a.csv")
    row.select("amount", "step", "type").write.option("header", True).csv(f"{workdir}/b.csv")
    row.drop("type").write.parquet(f"{workdir}/a.parquet")
    row.write.parquet(f"{workdir}/b.parquet")
    row.write.json(f"{workdir}/a.json")
    found = load_payment_history(spark, [f"{workdir}/*.csv", f"{workdir}/*.parquet", f"{workdir}/*.json"])
    assert sorted((r["step"], r["amount"], r["type"] or "") for r in found.collect()) == [(7, 2.5, "")] + 4 * [(7, 2.5, "PAYMENT")]


def test_no_file_fails(spark, workdir):
    with pytest.raises(FileNotFoundError):
        load_payment_history(spark, f"{workdir}/*.csv")
