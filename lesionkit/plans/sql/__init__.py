"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes a job's result directly from the input tables,
registered as views under their own names; tests compare the Spark jobs with
it. Two shared sub-queries are written once and spliced in by name:
``VIEW_AVERAGE`` (view-averaged scores) and ``LATEST_MANIFEST`` (current sheet
rows).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = {
    "VIEW_AVERAGE": "view_average",
    "LATEST_MANIFEST": "latest_manifest",
    "RECALL_PICK": "recall_pick",
    "PAIR_AUC": "pair_auc",
    "EARLY_STOPPING": "early_stopping",
    "RESOLVED_PATHS": "resolve_candidate_paths",
    "FILE_CATALOG": "build_file_catalog",
    "RUN_PREDICTIONS": "predict_with_run_threshold",
}
_FRAGMENTS = {"recall_pick", "pair_auc"}


def _body(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared sub-queries spliced in."""
    text = _body(name)
    for _ in range(4):
        for token, source in _SHARED.items():
            if token in text and source != name:
                text = text.replace(token, _body(source))
    return text


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _FRAGMENTS and p.stem != "latest_manifest")
