"""DuckDB SQL stating what some queries return, used to test them.

Each statement reads the source tables as views named after the tables.
"""

from __future__ import annotations

from cohortspark.plans.sql import load_sql


def oracle_queries() -> dict[str, str]:
    return load_sql()
