"""DuckDB statements, one .sql file per query, named for what they compute."""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Map of query name to its statement, from the .sql files in this folder."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
