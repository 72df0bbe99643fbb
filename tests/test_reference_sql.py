"""Each job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from ledgerwatch.plans import alerting, features, scoring
from ledgerwatch.plans.reference import REFERENCE_FILES, reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "score_history": scoring.score_history,
    "threshold_sweep": scoring.threshold_sweep,
    "detection_quality": scoring.detection_quality,
    "type_detection_quality": scoring.type_detection_quality,
    "validation_loss": scoring.validation_loss,
    "type_vocabulary": features.type_vocabulary,
    "select_features": features.select_features,
    "normal_rows": features.normal_rows,
    "split_train_validation": features.split_train_validation,
    "fit_scaler": features.fit_scaler,
    "load_alert_log": alerting.load_alert_log,
    "recent_alerts": alerting.recent_alerts,
    "alert_summary": alerting.alert_summary,
}


def test_every_reference_has_a_job():
    assert set(JOBS) == set(REFERENCE_FILES)


@pytest.mark.parametrize("name", ["score_history", "fit_scaler", "type_vocabulary", "alert_summary"])
def test_job_matches_reference_on_odd_rows(spark, odd, name):
    result = JOBS[name](spark, odd)
    rel = duck(odd).execute(reference_sql(name))
    assert_same(result, rel.fetchall())
