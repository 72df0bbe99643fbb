"""The alert log, consecutive numbering and the reports over it."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from ledgerwatch.schemas import ALERT_LOG
from ledgerwatch.session import checkpoint_dir
from ledgerwatch.sources import files
from ledgerwatch.sources.alert_log import (append_alert_log, compact_alert_log, create_alert_log, load_alert_log,
                                           load_logged_messages)
from ledgerwatch.sources.batches import replaced_folders

AT = dt.datetime(2024, 7, 1, 12, 0)


def log_rows(spark, ids):
    return spark.createDataFrame([(i, float(i), 0.5, True, "v1", AT) for i in ids], ALERT_LOG)


def batch(spark, n, flag_offset=0):
    rows = [(float(i), 0.9, True, "v1", AT, dt.datetime(2024, 6, 2, 0, 0, i), 0, i + flag_offset) for i in range(n)]
    return spark.createDataFrame(rows, "amount DOUBLE, anomaly_score DOUBLE, is_predicted_fraud BOOLEAN, "
                                       "model_version STRING, created_at TIMESTAMP_NTZ, msg_ts TIMESTAMP_NTZ, "
                                       "msg_partition INT, msg_offset BIGINT")


def test_create_then_append_is_idempotent(spark, workdir):
    location = f"{workdir}/log"
    assert create_alert_log(spark, location)
    log_rows(spark, [5, 7]).write.mode("append").parquet(location)
    assert not create_alert_log(spark, location)
    assert load_alert_log(spark, location).count() == 2
    assert append_alert_log(spark, location, batch(spark, 3), batch_id=4)
    assert not append_alert_log(spark, location, batch(spark, 3), batch_id=4)
    assert not append_alert_log(spark, location, batch(spark, 0), batch_id=5)
    ids = sorted(r["id"] for r in load_alert_log(spark, location).collect())
    assert ids == [5, 7, 8, 9, 10]
    amounts = {r["id"]: r["amount"] for r in load_alert_log(spark, location).filter(F.col("id") > 7).collect()}
    assert amounts == {8: 0.0, 9: 1.0, 10: 2.0}


def test_ids_never_repeat_when_rows_arrive_outside_a_batch(spark, workdir):
    location = f"{workdir}/log"
    create_alert_log(spark, location)
    append_alert_log(spark, location, batch(spark, 3), batch_id=1)
    log_rows(spark, [4, 5]).write.mode("append").parquet(location)
    before = set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))
    append_alert_log(spark, location, batch(spark, 2), batch_id=2)
    assert sorted(r["id"] for r in load_alert_log(spark, location).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert set(os.listdir(checkpoint_dir(spark).removeprefix("file:"))) == before


def test_appending_reads_one_note_however_many_batches(spark, workdir, monkeypatch):
    location = f"{workdir}/log"
    create_alert_log(spark, location)
    append_alert_log(spark, location, batch(spark, 3), batch_id=1)

    def fail(*_):
        raise AssertionError("the log was listed")

    for name in ("glob", "child_names", "changed_since"):
        monkeypatch.setattr(files, name, fail)
    for n in range(2, 6):
        assert append_alert_log(spark, location, batch(spark, 2), batch_id=n)
    monkeypatch.undo()
    assert sorted(r["id"] for r in load_alert_log(spark, location).collect()) == list(range(1, 12))


def test_compaction_keeps_rows_and_batch_ids(spark, workdir, monkeypatch):
    location = f"{workdir}/log"
    create_alert_log(spark, location)
    assert not compact_alert_log(spark, location)
    log_rows(spark, [1, 2]).write.mode("append").parquet(location)
    for n in range(4):
        append_alert_log(spark, location, batch(spark, 2), batch_id=n)
    log_rows(spark, [11]).write.mode("append").parquet(location)
    old = load_alert_log(spark, location)
    before = sorted(old.collect())
    write_text = files.write_text

    def fail(*_):
        raise OSError("disk full")

    def append_first(*args):
        append_alert_log(spark, location, batch(spark, 1), batch_id=4)
        write_text(*args)

    monkeypatch.setattr(files, "write_text", fail)
    with pytest.raises(OSError):
        compact_alert_log(spark, location)
    assert sorted(load_alert_log(spark, location).collect()) == before
    monkeypatch.setattr(files, "write_text", append_first)
    assert compact_alert_log(spark, location)
    monkeypatch.undo()

    after = load_alert_log(spark, location)
    assert sorted(after.where("id < 12").collect()) == before == sorted(old.collect())
    assert [r["id"] for r in after.where("id > 11").collect()] == [12]
    assert len(after.inputFiles()) < len(old.inputFiles())
    assert load_logged_messages(spark, location).count() == 9
    assert not append_alert_log(spark, location, batch(spark, 2), batch_id=1)
    assert compact_alert_log(spark, location) and not compact_alert_log(spark, location)
    assert len(load_alert_log(spark, location).inputFiles()) == 1
    append_alert_log(spark, location, batch(spark, 1), batch_id=5)
    assert sorted(r["id"] for r in load_alert_log(spark, location).collect()) == list(range(1, 14))


def test_small_files_are_merged_by_several_tasks(spark, workdir):
    location, context = f"{workdir}/log", spark.sparkContext
    create_alert_log(spark, location)
    log_rows(spark, range(8)).repartition(8).write.mode("append").parquet(location)
    context.setJobGroup(workdir, "merge")
    try:
        assert compact_alert_log(spark, location)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(workdir) for stage in tracker.getJobInfo(job).stageIds}
    found = [tracker.getStageInfo(stage) for stage in stages]
    # One such stage counts the rows, another one reads them for the merged files.
    assert sum(info is not None and info.numTasks > 1 for info in found) >= 2


def test_ids_continue_after_merged_files_are_deleted(spark, workdir):
    location = f"{workdir}/log"
    create_alert_log(spark, location)
    append_alert_log(spark, location, batch(spark, 2), batch_id=0)
    log_rows(spark, [50]).write.mode("append").parquet(location)
    compact_alert_log(spark, location)
    for path in replaced_folders(spark, location):
        path = path.removeprefix("file:")
        for name in [path] if path.endswith(".parquet") else glob.glob(f"{path}/*.parquet"):
            os.remove(name)
    append_alert_log(spark, location, batch(spark, 1), batch_id=1)
    assert sorted(r["id"] for r in load_alert_log(spark, location).collect()) == [1, 2, 50, 51]


def test_ensure_tables_creates_archive_once(spark, workdir):
    from ledgerwatch.sources.alert_log import ensure_tables
    first = ensure_tables(spark, f"{workdir}/log", f"{workdir}/archive")
    again = ensure_tables(spark, f"{workdir}/log", f"{workdir}/archive")
    assert first == {"alert_log": True, "transaction_archive": True}
    assert again == {"alert_log": False, "transaction_archive": False}
    assert "transaction_id" in spark.read.parquet(f"{workdir}/archive").columns
