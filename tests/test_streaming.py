"""The scoring stream: equal to batch scoring, and exactly once across a replay."""

import json
import os

from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.plans import inputs, scoring
from ledgerwatch.sources.alert_log import create_alert_log, load_alert_log, load_logged_messages

FIELDS = {"step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
          "newbalanceDest", "isFraud", "isFlaggedFraud", "anomaly_score", "is_fraud_prediction"}


def land(spark, folder, target, files):
    (inputs.raw_messages(spark, folder).repartitionByRange(files, "msg_ts", "msg_partition", "msg_offset")
     .write.parquet(target))


def test_listed_routes_come_from_the_sinks(spark, sf001, workdir):
    routed = scoring.route_all_messages(spark, sf001, workdir=workdir)
    counts = {r["sink"]: r["count"] for r in routed.groupBy("sink").count().collect()}
    assert counts["alerts"] == counts["alert_log"] < counts["predictions"]
    # Take the rows of the log away: they must be missing from the result as well.
    os.rename(f"{workdir}/alert_log/batch_0", f"{workdir}/aside")
    assert load_logged_messages(spark, f"{workdir}/alert_log").isEmpty()
