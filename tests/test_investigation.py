"""Jobs for investigators against plain calculations, on payments made up for these tests."""

import hashlib
import math
import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import proximity
from ledgerwatch.operators.balances import balance_gaps
from ledgerwatch.operators.drift import feature_drift
from ledgerwatch.operators.isolation import fit_isolation_forest, isolation_scores, usual_path
from ledgerwatch.operators.probability import fraud_probability
from ledgerwatch.operators.proximity import fraud_proximity
from ledgerwatch.operators.rings import payment_rings
from ledgerwatch.operators.shifts import alert_rate_shifts, best_cut
from ledgerwatch.schemas import PAYMENT_HISTORY

NAN = float("nan")


def made_up_history(seed=6, rows=600):
    """Few accounts, one of them in a third of the payments; copies, nulls, NaN and empty names."""
    draw = random.Random(seed)
    accounts = ["hub", "", None, *[f"C{n}" for n in range(25)]]
    name = lambda: draw.choice(["hub", draw.choice(accounts), draw.choice(accounts)])
    amount = lambda: draw.choice([None, NAN, 0.0, *[round(draw.expovariate(0.01), 2) for _ in range(9)]])
    found = [(n * 3, draw.randrange(60), draw.choice(["TRANSFER", "PAYMENT", "transfer", None]), amount(), name(), amount(),
              amount(), name(), amount(), amount(), draw.choice([0, 0, 0, 0, None, 1]), 0, None) for n in range(rows)]
    return found + found[::17]


@pytest.fixture(scope="module")
def rows():
    return made_up_history()


@pytest.fixture(scope="module")
def history(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_HISTORY).repartition(5).cache()


def known(x):
    return x is not None and x == x


def test_balance_gaps(history, rows):
    last, expected = {}, {}
    for row in sorted({r[0]: r for r in rows}.values()):
        for side, name, old, new in (("sender", row[4], row[5], row[6]), ("receiver", row[7], row[8], row[9])):
            if name is not None:
                before = last.get(name)
                gap = old - before if known(old) and before is not None else None
                expected[row[0], side] = (name, str(old), before, gap)
                if known(new):
                    last[name] = new
    found = {(r["tx_id"], r["side"]): (r["account"], str(r["old_balance"]), r["last_balance"], r["gap"])
             for r in balance_gaps(history).collect()}
    assert found == expected


def rings_by_hand(payments, most_steps):
    found = {}
    for size in (2, 3, 4):
        for ring in permutations(payments, size):
            if (all(a[:2] < b[:2] and a[3] == b[2] for a, b in zip(ring, ring[1:])) and ring[-1][3] == ring[0][2]
                    and len({p[2] for p in ring}) == size and ring[-1][0] - ring[0][0] <= most_steps):
                amounts = [p[4] for p in ring if known(p[4])]
                found["-".join(str(p[1]) for p in ring)] = ([p[2] for p in ring], ring[0][0], ring[-1][0], min(amounts, default=None))
    return found


def test_payment_rings(spark):
    draw = random.Random(3)
    payments = []
    for n in range(34):
        sender, receiver = draw.choice(["hub", "a", "b"]), draw.choice(["hub", "c", "a", "d"])
        sender, receiver = draw.choice([(sender, receiver), (receiver, sender)])
        payments.append((draw.randrange(40), n, sender, receiver, draw.choice([None, NAN, float(n)])))
    expected = rings_by_hand([p for p in payments if p[2] != p[3]], 24)
    frame = spark.createDataFrame(payments + [(None, 99, "a", "b", 1.0)], "step int, tx_id long, sender string, receiver string, amount double")
    found = {row["ring"]: tuple(row)[1:] for row in payment_rings(frame).collect()}
    assert found == expected and {len(accounts) for accounts, *_ in found.values()} == {2, 3, 4}
    pair = [(1, 1, "A", "B", 5.0), (25, 2, "B", "A", 4.0), (26, 3, "B", "A", 4.0)]
    assert [row["ring"] for row in payment_rings(spark.createDataFrame(pair, frame.schema)).collect()] == ["1-2"]


def test_fraud_proximity(spark, history, rows):
    links = [(r[4], r[7], r[10]) for r in {r[0]: r for r in rows}.values() if r[4] is not None and r[7] is not None and r[4] != r[7]]
    links += [("far", "away", 0), ("away", "farther", 0)]
    more = [(10_000 + n, 1, "PAYMENT", 1.0, a, 1.0, 1.0, b, 1.0, 1.0, 0, 0, None) for n, (a, b, _) in enumerate(links[-2:])]
    names = sorted({name for link in links for name in link[:2]})
    place = {name: n for n, name in enumerate(names)}
    counts = np.zeros((len(names), len(names)))
    seeds = np.zeros(len(names))
    for a, b, fraud in links:
        counts[place[a], place[b]] += 1
        counts[place[b], place[a]] += 1
        if fraud == 1:
            seeds[[place[a], place[b]]] = 1
    step = (counts / counts.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, 0.15 * seeds / seeds.sum())
    found = fraud_proximity(history.unionByName(spark.createDataFrame(more, PAYMENT_HISTORY))).collect()
    assert {r["account"]: r["risk"] for r in found} == {n: pytest.approx(x, rel=1e-3) for n, x in zip(names, exact)}
    assert [r["risk"] for r in found if r["account"] in ("far", "away", "farther")] == [0.0] * 3
    assert {r["account"]: r["is_seed"] for r in found} == {n: bool(x) for n, x in zip(names, seeds)}


def test_busy_accounts_are_cut_and_blocks_exchange_sums(spark, monkeypatch):
    payments = [(n, 1, "PAYMENT", 1.0, f"a{n % 30}", 1.0, 1.0, "hub", 1.0, 1.0, int(n == 7), 0, None) for n in range(90)]
    frame = spark.createDataFrame(payments, PAYMENT_HISTORY)
    monkeypatch.setattr(proximity, "_LINKS_PER_SLICE", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a block for each partition
    try:
        found = {r["account"]: r["risk"] for r in fraud_proximity(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Half of what leaves the hub or a7 returns to either; the hub gets all that the others pass on.
    hub = (0.075 + 0.85) / 1.85
    assert found["hub"] == pytest.approx(hub, rel=1e-3)
    assert found["a7"] == pytest.approx(0.075 + 0.85 * hub / 30, rel=1e-3)
    assert found["a1"] == pytest.approx(0.85 * hub / 30, rel=1e-3)
    links = pa.table({"block": [0] * 4, "slice": [0] * 4, "source": [2, 1, 1, 1], "target": [5, 5, 5, 4]})
    packed = proximity._pack(links)
    assert len(packed) == 1 and np.frombuffer(packed["n"][0].as_py(), np.int32).tolist() == [1, 2, 1]


def test_no_fraud_no_risk(history):
    found = fraud_proximity(history.withColumn("isFraud", F.lit(0))).collect()
    assert found and {(r["is_seed"], r["risk"]) for r in found} == {(False, 0.0)}


def test_isolation_forest(spark, history):
    names = ["amount", "oldbalanceOrg", "type_PAYMENT"]
    train = history.where("amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)")
    odd = spark.createDataFrame([(9999, 1, "PAYMENT", 1e6, "a", 1e6, 0.0, "b", 0.0, 0.0, 0, 0, None)], PAYMENT_HISTORY)
    forest = fit_isolation_forest(train, names)
    found = isolation_scores(history.unionByName(odd), forest).collect()
    assert len(found) == history.count() + 1
    scores = {}
    for row in found:
        scores.setdefault(row["tx_id"], set()).add(row["isolation_score"])
    assert all(len(own) == 1 for own in scores.values())
    values = [next(iter(own)) for own in scores.values() if own != {None}]
    assert 0 < min(values) and scores[9999] == {max(values)} and max(values) < 1
    missing = {r["tx_id"] for r in history.collect() if not (known(r["amount"]) and known(r["oldbalanceOrg"]))}
    assert {tx_id for tx_id, own in scores.items() if own == {None}} == missing
    again = isolation_scores(history.repartition(3), fit_isolation_forest(train.repartition(2), names)).collect()
    assert all({row["isolation_score"]} == scores[row["tx_id"]] for row in again)
    assert usual_path(1) == 0 and usual_path(2) == 1 and usual_path(3) == pytest.approx(5 / 3)


def test_fraud_probability(spark):
    draw = random.Random(9)
    rows = [(round(draw.random() * 40) / 10, int(draw.random() < 0.2), draw.random() < 0.3) for _ in range(900)]
    rows = [(score, int(fraud or score > 3 and draw.random() < 0.5), out) for score, fraud, out in rows]
    odd = [(None, 1, False), (NAN, 1, False), (1.0, None, False), (-5.0, 1, True), (99.0, 0, True)]
    frame = spark.createDataFrame(rows + odd, "anomaly_score double, isFraud int, held_out boolean").repartition(6)
    fit = sorted(r for r in rows if not r[2])
    blocks = []  # plain pooling of single scores
    for score in sorted({r[0] for r in fit}):
        own = [r[1] for r in fit if r[0] == score]
        blocks.append([score, score, len(own), sum(own)])
        while len(blocks) > 1 and blocks[-2][3] / blocks[-2][2] >= blocks[-1][3] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0], last[1], blocks[-1][2] + last[2], blocks[-1][3] + last[3]]
    found = sorted(map(tuple, fraud_probability(frame).collect()))
    assert [row[1:5] for row in found] == [tuple(block) for block in blocks] and len(blocks) > 3
    held = [r for r in rows if r[2]] + [(-5.0, 1, True), (99.0, 0, True)]
    for n, row in enumerate(found):
        low, high = (row[1] if n else -math.inf), (found[n + 1][1] if n + 1 < len(found) else math.inf)
        inside = [r[1] for r in held if low <= r[0] < high]
        assert row[0] == n + 1 and row[5] == row[4] / row[3] and row[6:] == (len(inside), sum(inside))
    small = spark.createDataFrame([(1.0, 0, False), (2.0, 1, False), (3.0, 0, False), (4.0, 1, False)], frame.schema)
    assert [r["probability"] for r in fraud_probability(small).orderBy("block").collect()] == [0, 0.5, 1]


def test_feature_drift(spark, history, rows):
    live = [r for r in made_up_history(8, 200)]
    found = {r["feature_name"]: r for r in feature_drift(history, spark.createDataFrame(live, PAYMENT_HISTORY)).collect()}
    sides = {}
    for name, at in (("amount", 3), ("newbalanceDest", 9)):
        sides[name] = [[r[at] for r in side if known(r[at])] for side in (rows, live)]
    for kind in ("PAYMENT", "transfer"):
        sides[f"type_{kind}"] = [[float(r[2] == kind) for r in side if r[2] is not None] for side in (rows, live)]
    for name, (old, new) in sides.items():
        ks = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})
        row = found[name]
        assert (row["history_rows"], row["live_rows"]) == (len(old), len(new))
        assert [row["history_mean"], row["live_mean"], row["ks"]] == pytest.approx([sum(old) / len(old), sum(new) / len(new), ks])
    assert len(found) == 5 + 3
    nothing = feature_drift(history, history.limit(0)).collect()
    assert {(r["live_rows"], r["live_mean"], r["ks"]) for r in nothing} == {(0, None, None)}


def test_best_cut():
    draw = np.random.default_rng(2)
    messages = draw.integers(1, 60, 90)
    flagged = draw.binomial(messages, np.repeat([0.02, 0.3, 0.05], 30))

    def worth(first, last):
        k, n = flagged[first:last].sum(), messages[first:last].sum()
        return sum(x * math.log(x / n) for x in (k, n - k) if x) - 10

    best = [(0.0, [])]
    for end in range(1, 91):
        best.append(max((best[s][0] + worth(s, end), best[s][1] + [s]) for s in range(end)))
    assert best_cut(flagged, messages) == best[-1][1] and len(best[-1][1]) == 3


def test_alert_rate_shifts(spark):
    rows = [(kind, hour, n % 10 < (5 if kind == "A" and hour >= 30 else 1)) for kind in ("A", "B") for hour in range(60) if hour != 40 for n in range(20)]
    frame = spark.createDataFrame(rows + [(None, 1, True)], "type string, hour int, flagged boolean").select(
        "type", "flagged", F.expr("timestamp_ntz'2024-06-01 00:10:00' + make_dt_interval(0, hour)").alias("msg_ts"))
    found = sorted((r["type"], r["segment"], str(r["first_hour"]), str(r["last_hour"]), r["messages"], r["flagged"], r["alert_rate"])
                   for r in alert_rate_shifts(frame).collect())
    assert found == [("A", 1, "2024-06-01 00:00:00", "2024-06-02 05:00:00", 600, 60, 0.1),
                     ("A", 2, "2024-06-02 06:00:00", "2024-06-03 11:00:00", 580, 290, 0.5),
                     ("B", 1, "2024-06-01 00:00:00", "2024-06-03 11:00:00", 1180, 118, 0.1)]
