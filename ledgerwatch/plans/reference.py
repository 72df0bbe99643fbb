"""Reference SQL for the jobs whose result plain SQL can state.

Each file in ``sql/`` is named for what it computes and reads the tables as
views under their own names; it serves as an independent check of the
Spark job of the same result.  ``{scored_history}`` inside a file stands for
the scoring query, so evaluations reuse one statement of the network.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file computing the same result.
REFERENCE_FILES = {
    "score_history": "scored_history",
    "threshold_sweep": "threshold_sweep",
    "detection_quality": "detection_quality",
    "type_detection_quality": "type_detection_quality",
    "validation_loss": "validation_loss",
    "type_vocabulary": "type_vocabulary",
    "select_features": "select_features",
    "normal_rows": "normal_rows",
    "split_train_validation": "split_train_validation",
    "fit_scaler": "fit_scaler",
    "load_alert_log": "load_alert_log",
    "recent_alerts": "recent_alerts",
    "alert_summary": "alert_summary",
}


def _read(name: str) -> str:
    text = (_SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The reference statement for a job, with shared parts substituted."""
    text = _read(REFERENCE_FILES[name])
    if "{scored_history}" in text:
        text = text.replace("{scored_history}", _read("scored_history"))
    return text


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
