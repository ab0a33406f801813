"""Reference SQL (DuckDB dialect) stating what some queries return, as tests of the Spark code.

``cleaned_tables.sql`` restates the cleaning and the sales-line enrichment as common table
expressions over the raw tables; each ``<query>.sql`` file is a query over those CTEs. The
tests run the composed SQL on DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "cleaned_tables.sql"


def sql_for(name: str) -> str:
    """The full SQL of one query: the shared CTEs, then the query body (a ``SELECT``, or more
    CTEs starting with a comma)."""
    prelude = (HERE / PRELUDE).read_text().rstrip()
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{prelude}\n{body}"


def oracle_queries() -> dict[str, str]:
    """SQL for every query that has a ``.sql`` file here."""
    return {p.stem: sql_for(p.stem) for p in sorted(HERE.glob("*.sql")) if p.name != PRELUDE}
