"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file is the body of one query over the landed tables,
registered as views under their names. ``sql/staging.sql`` holds the shared
CTEs (typed rows, latest loads, enriched and sessionized plays) that a body
continues or selects from. Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "earmark.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(_PACKAGE).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "staging")


def with_staging(body: str) -> str:
    """``body`` (a SELECT, or CTEs starting with ',') after the shared staging CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH"):
        return body
    return _read("staging").rstrip() + "\n" + body


def reference_sql(name: str) -> str:
    """Full SQL text of the reference query for job ``name``."""
    return with_staging(_read(name))
