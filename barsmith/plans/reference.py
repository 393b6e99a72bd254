"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each ``<name>.sql`` file beside this module computes the result of the query of the same name
directly over the stored tables, registered as views under their table names. Tests run the
library query on Spark and the SQL on DuckDB and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
