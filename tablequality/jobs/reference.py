"""Reference SQL: DuckDB statements stating what some jobs return.

Each ``sql/<name>.sql`` file computes, over the same tables registered as
views under their own names, the result of one job, written the plain
single-machine way.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
