"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over views named like the input
tables. A file whose first line is ``-- extends clean`` continues the common
``WITH`` clauses of ``_clean_cte.sql`` (the clean listings and their split);
``-- extends drift`` also adds ``_drift_cte.sql`` (baseline, manifest and
level counts of the drift tests).
The tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources

EXTENDS_CLEAN = "-- extends clean"
EXTENDS_DRIFT = "-- extends drift"


def _folder():
    return resources.files("pricewatch.plans") / "sql"


def oracle_queries() -> dict[str, str]:
    folder = _folder()
    cte = (folder / "_clean_cte.sql").read_text(encoding="utf-8").rstrip()
    drift = (folder / "_drift_cte.sql").read_text(encoding="utf-8").rstrip()
    out = {}
    for p in sorted(folder.iterdir(), key=lambda p: p.name):
        if not p.name.endswith(".sql") or p.name.startswith("_"):
            continue
        text = p.read_text(encoding="utf-8")
        if text.startswith(EXTENDS_CLEAN):
            text = cte + "\n" + text[len(EXTENDS_CLEAN):].lstrip("\n")
        elif text.startswith(EXTENDS_DRIFT):
            text = cte + "\n" + drift + "\n" + text[len(EXTENDS_DRIFT):].lstrip("\n")
        out[p.name[:-4]] = text
    return out
