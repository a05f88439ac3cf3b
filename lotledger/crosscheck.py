"""DuckDB reference queries for validating job output against a second engine.

Each job's query is stored in ``sql/<job name>.sql`` next to its module. It reads the ledger tables through
views with the same names, and may use the shared CTEs in ``plans/sql/ledger_terms.sql``.
"""

from collections.abc import Callable
from importlib import resources


def crosscheck_sql(job: Callable) -> str | None:
    """Return the full reference query for a job with default arguments, or ``None`` for a non-deterministic job."""
    package = job.__module__.rpartition(".")[0]
    if (
        package
        and (
            sql_file := resources.files(package) / "sql" / f"{job.__name__}.sql"
        ).is_file()
    ):
        return with_ledger_ctes(sql_file.read_text("utf-8"))
    return None


def with_ledger_ctes(query: str) -> str:
    """Wrap the query in a single statement that defines the shared ledger CTEs."""
    ctes = (resources.files("lotledger.plans") / "sql" / "ledger_terms.sql").read_text(
        "utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query}\n) AS result"
