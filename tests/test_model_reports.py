"""Reports on stored versions: separation of fraud from normal rows, and what made a score high."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import isolation
from ledgerwatch.operators.evaluation import separation
from ledgerwatch.plans import inputs, scoring
from ledgerwatch.sources.tables import read_table

LAYOUT = "version STRING, isFraud INT, anomaly_score DOUBLE"


def test_separation_example_and_missing_sides(spark):
    rows = [("a", 1, 3.0), ("a", 1, 1.0), ("a", 0, 1.0), ("a", 0, 2.0), ("a", None, 9.0), ("a", 1, None),
            ("a", 0, float("nan")), ("b", 0, 1.0)]
    got = {r["version"]: (r["normal_rows"], r["fraud_rows"], r["auc"])
           for r in separation(spark.createDataFrame(rows, LAYOUT)).collect()}
    assert got == {"a": (2, 2, 0.625), "b": (1, 0, None)}


def test_separation_counts_all_pairs(spark):
    # Made-up scores with many ties, spread over several range partitions.
    draw = random.Random(3)
    rows = [("v", int(draw.random() < 0.2), float(draw.randrange(300))) for _ in range(2000)]
    fraud, normal = ([s for _, f, s in rows if f == kind] for kind in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in fraud for b in normal)
    got = separation(spark.createDataFrame(rows, LAYOUT)).first()
    assert got["auc"] == pytest.approx(won / len(fraud) / len(normal), rel=1e-12)


def test_separation_of_versions_with_scores_among_each_other(spark):
    # Made-up scores.
    draw = random.Random(5)
    rows = [(draw.choice("ab"), int(draw.random() < 0.3), float(draw.randrange(200))) for _ in range(2000)]
    found = separation(spark.createDataFrame(rows, LAYOUT))
    for r in found.collect():
        fraud, normal = ([s for v, f, s in rows if (v, f) == (r["version"], kind)] for kind in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in fraud for b in normal)
        assert r["auc"] == pytest.approx(won / len(fraud) / len(normal), rel=1e-12)
    # Sorting by version first makes each comparison several times as expensive.
    assert "Sort [anomaly_score" in found._jdf.queryExecution().executedPlan().toString()


def test_the_network_is_generated_in_methods_that_the_jvm_compiles(spark, sf001, capsys):
    scoring.scored_history(spark, sf001).select("isFraud", "anomaly_score").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert 0 < max(sizes) <= 8000  # larger ones are only interpreted by default


def test_an_isolation_tree_with_leaves_at_different_depths():
    # 0: first feature above 5? 1: leaf; 2: second feature above 1? 3 and 4: leaves.
    tree = isolation.Tree(*map(np.array, ([0, -1, 1, -1, -1], [5.0, 1.5, 1.0, 2.5, 3.5], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1])))
    forest = isolation.IsolationForest(("a", "b"), (tree,), 2)
    assert isolation.link(tree).splits == 2
    found = forest.scores(np.array([[5.0, 9.0], [6.0, 1.0], [6.0, 2.0]]))
    assert found.tolist() == [2.0 ** -path for path in (1.5, 2.5, 3.5)]


def test_compare_keeps_a_version_that_cannot_score(spark, sf001, workdir):
    for table in ("payment_history", "model_versions"):
        read_table(spark, sf001, table).write.parquet(f"{workdir}/{table}.parquet")
    versions = [r["version"] for r in read_table(spark, sf001, "model_versions").orderBy("version").collect()]
    layers = read_table(spark, sf001, "model_layers")
    # The first version loses a layer, the second one value of a bias.
    gap = F.when((F.col("version") == versions[1]) & (F.col("layer") == 0),
                 F.transform("bias", lambda x, i: F.when(i > 0, x))).otherwise(F.col("bias"))
    (layers.where((F.col("version") != versions[0]) | (F.col("layer") != 2)).withColumn("bias", gap)
     .write.parquet(f"{workdir}/model_layers.parquet"))
    got = {r["version"]: r for r in scoring.compare_versions(spark, workdir).collect()}
    assert sorted(got) == versions
    for broken in versions[:2]:
        assert (got[broken]["normal_rows"], got[broken]["fraud_rows"], got[broken]["auc"]) == (0, 0, None)
    scored = scoring.scored_history(spark, workdir, versions[2]).where("anomaly_score IS NOT NULL")
    assert got[versions[2]]["fraud_rows"] == scored.where("isFraud = 1").count()
    assert 0 <= got[versions[2]]["auc"] <= 1


def test_isolation_forest_beside_the_versions(spark, sf001):
    found = {r["detector"]: r for r in scoring.compare_detectors(spark, sf001).collect()}
    versions = {r["version"]: r for r in scoring.compare_versions(spark, sf001).collect()}
    forest = found.pop("isolation forest")
    assert {name: tuple(r)[1:] for name, r in found.items()} == {name: tuple(r)[2:] for name, r in versions.items()}
    assert forest["normal_rows"] == max(r["normal_rows"] for r in versions.values()) and 0 < forest["auc"] < 1


def test_contributions_add_up_to_the_score(spark, sf001):
    model = inputs.model(spark, sf001)
    flagged = {(r["msg_partition"], r["msg_offset"]): r["anomaly_score"]
               for r in scoring.score_transactions(spark, sf001).where("is_fraud_prediction").collect()}
    explained = scoring.explain_alerts(spark, sf001).collect()
    assert len(explained) == len(flagged) > 0
    for r in explained:
        parts = r["contributions"]
        assert len(parts) == model.width and min(parts) >= 0
        assert r["anomaly_score"] == flagged[r["msg_partition"], r["msg_offset"]] == pytest.approx(sum(parts))
        assert r["top_feature"] == model.feature_names[parts.index(max(parts))]
