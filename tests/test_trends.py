"""Reports over time and by account, on small rows against plain Python."""

import datetime as dt
import random

from ledgerwatch.operators.evaluation import score_drift
from ledgerwatch.operators.sketches import day_sketches, sketched_drift
from ledgerwatch.plans import  scoring
from ledgerwatch.schemas import SCORE_SKETCHES
from ledgerwatch.sources.batches import read_folder_table
from ledgerwatch.sources.tables import read_table

DAY = dt.datetime(2024, 6, 10)


def share(scores, x):
    return sum(s <= x for s in scores) / len(scores)


def test_drift_matches_plain_distributions(spark):
    # Made-up scores with many ties; day 2 has no usable score.
    draw = random.Random(7)
    rows = [(DAY + dt.timedelta(days=draw.choice([-3, -1, 0, 1])), float(draw.randrange(40))) for _ in range(3000)]
    rows += [(DAY + dt.timedelta(days=2), None), (DAY + dt.timedelta(days=2), float("nan")), (None, 1.0)]
    got = {r["day"]: r for r in score_drift(
        spark.createDataFrame(rows, "created_at TIMESTAMP_NTZ, anomaly_score DOUBLE"), "v", DAY).collect()}
    assert len(got) == 3
    base = [s for t, s in rows if t and t < DAY]
    for offset in (0, 1):
        scores = [s for t, s in rows if t == DAY + dt.timedelta(days=offset)]
        row = got[(DAY + dt.timedelta(days=offset)).date()]
        assert (row["baseline_rows"], row["day_rows"]) == (len(base), len(scores))
        assert abs(row["day_mean"] - sum(scores) / len(scores)) < 1e-9
        assert abs(row["ks"] - max(abs(share(base, x) - share(scores, x)) for x in range(40))) < 1e-12
    empty = got[(DAY + dt.timedelta(days=2)).date()]
    assert (empty["day_rows"], empty["day_mean"], empty["ks"]) == (0, None, None)


def test_drift_example_and_missing_sides(spark):
    old, new = DAY - dt.timedelta(days=1), DAY
    layout = "created_at TIMESTAMP_NTZ, anomaly_score DOUBLE"
    rows = [(old, 1.0), (old, 2.0), (old, 3.0), (old, 4.0), (new, 3.0), (new, 4.0)]
    assert score_drift(spark.createDataFrame(rows, layout), "v", DAY).first()["ks"] == 0.5
    alone = score_drift(spark.createDataFrame(rows[4:], layout), "v", DAY).first()
    assert (alone["baseline_rows"], alone["baseline_mean"], alone["day_rows"], alone["ks"]) == (0, None, 2, None)
    assert score_drift(spark.createDataFrame(rows[:4], layout), "v", DAY).isEmpty()


def test_drift_covers_the_history(spark, sf001):
    drift = scoring.score_drift(spark, sf001).collect()
    scored = scoring.scored_history(spark, sf001).where("anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)")
    assert drift[0]["baseline_rows"] + sum(r["day_rows"] for r in drift) == scored.count()
    assert all(0 <= r["ks"] <= 1 for r in drift)


def test_sketches_give_nearly_the_same_drift(spark):
    # Made-up scores, many of them equal, too many for a sketch to keep; day 2 has no usable score.
    draw = random.Random(5)
    score = lambda day: draw.choice([0.5, draw.gauss(0.3 * day, 1.0)])
    rows = [(DAY + dt.timedelta(days=day, hours=draw.randrange(24)), score(day))
            for day in (draw.choice([-3, -2, -1, 0, 1]) for _ in range(60_000))]
    rows += [(DAY + dt.timedelta(days=2), None), (DAY + dt.timedelta(days=2), float("nan")), (None, 1.0)]
    scored = spark.createDataFrame(rows, "created_at TIMESTAMP_NTZ, anomaly_score DOUBLE")
    trained_at = DAY + dt.timedelta(hours=9)
    exact = {r["day"]: r for r in score_drift(scored, "v", trained_at).collect()}
    found = {r["day"]: r for r in sketched_drift(day_sketches(scored, "v", trained_at), "v").collect()}
    assert exact.keys() == found.keys() and len(found) == 3
    for day, row in found.items():
        assert (row["baseline_rows"], row["day_rows"]) == (exact[day]["baseline_rows"], exact[day]["day_rows"])
        for name, error in (("baseline_mean", 1e-9), ("day_mean", 1e-9), ("ks", 0.01)):
            assert row[name] == exact[day][name] or abs(row[name] - exact[day][name]) < error
    alone = sketched_drift(day_sketches(scored.where(scored.created_at >= DAY), "v", DAY), "v").collect()
    assert {(r["baseline_rows"], r["baseline_mean"], r["ks"]) for r in alone} == {(0, None, None)}


def test_sketches_need_only_new_days(spark, sf001, workdir):
    for table in ("model_versions", "model_layers"):
        read_table(spark, sf001, table).write.parquet(f"{workdir}/{table}.parquet")
    history, middle = read_table(spark, sf001, "payment_history"), dt.date(2024, 6, 26)
    store = f"{workdir}/sketches"
    version = scoring.record_score_sketches(spark, sf001, store, until=middle)
    # What was sketched once is not there any more when the later days are added.
    history.where(history.created_at >= str(middle)).write.parquet(f"{workdir}/payment_history.parquet")
    found = {r["day"]: r["day_rows"] for r in scoring.sketched_score_drift(spark, workdir, version, store).collect()}
    assert found == {r["day"]: r["day_rows"] for r in scoring.score_drift(spark, sf001, version).collect()}
    days = read_folder_table(spark, store, SCORE_SKETCHES)
    before = days.count()
    scoring.record_score_sketches(spark, workdir, store)
    assert read_folder_table(spark, store, SCORE_SKETCHES).count() == before
