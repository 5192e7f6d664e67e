"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file states the result of the job of the same name over
the extracts registered as views under their table names.  The test-suite runs
them in DuckDB and compares with the Spark job."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
