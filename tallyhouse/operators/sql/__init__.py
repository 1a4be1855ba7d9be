"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file holds one SELECT over the shared definitions in
``base.sql`` (landed lines, cleaned and enriched sales and the four marts),
which in turn read the landed tables ``sales_raw``, ``sku_raw`` and
``landed_files``. Tests run these against DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "base.sql"
    )


def with_shared_definitions(body: str) -> str:
    """A complete DuckDB statement: the shared definitions, then ``body``."""
    base = "\n".join(
        line for line in _text("base").splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH {base}\nSELECT * FROM (\n{body.strip()}\n) AS result"


def reference_sql(name: str) -> str:
    """One complete DuckDB statement for query ``name``."""
    return with_shared_definitions(_text(name))
