"""Reference statements (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file is an independent, plain-SQL statement of one
job's result over the same tables registered as views under their names.  The
test suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
