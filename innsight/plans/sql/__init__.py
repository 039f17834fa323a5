"""Reference SQL of the relational jobs, one file per job, for DuckDB.

Each file states, over tables registered as views under their own names, what
the job of the same name returns with its default parameters. The tests run
both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
