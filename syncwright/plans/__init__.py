"""Jobs and queries built from the operators, one module per data flow.

Each ``<query>.sql`` file beside these modules states in DuckDB SQL what the query
of the same name returns over the same tables (with the default run parameters of
``plans.context``); the tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement stating what query ``name`` returns, if there is one."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
