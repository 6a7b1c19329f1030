"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each ``sql/<query>.sql`` file reads the raw tables as views named after them.
``{clean_interactions}`` expands to the shared cleaning steps in
``sql/clean_interactions.sql``, and ``{labelled_features}`` to the feature
labelling steps.  Tests run both the Spark query and its SQL and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = ("clean_interactions", "labelled_features")


def _shared_parts() -> dict[str, str]:
    parts = {}
    for name in _SHARED:
        path = SQL_DIR / f"{name}.sql"
        parts[name] = path.read_text().strip() if path.exists() else ""
    return parts


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text for every query that has one."""
    shared = _shared_parts()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name in _SHARED:
            continue
        text = path.read_text()
        for key, value in shared.items():
            text = text.replace("{" + key + "}", value)
        out[name] = text
    return out
