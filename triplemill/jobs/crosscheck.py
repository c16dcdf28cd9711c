"""Reference SQL for each job, used to cross-check its output against a second engine on sample data.

Queries use the DuckDB dialect and read views named after the tables in the data directory. A header line such as
``-- uses: triples, names`` includes those CTEs from ``sql/shared``, and
``patched_triples as triples`` substitutes one CTE for another.
"""

import re
from importlib.resources import files

_SQL_DIR = files("triplemill.jobs") / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def get_job_sql(job: str) -> str:
    """Return a self-contained SQL statement that computes a job's result."""
    return prepend_shared_ctes((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = re.match(r"\s*-- uses: (.*)", sql)
        for entry in header[1].split(", ") if header else ():
            source, name = entry.split()[0], entry.split()[-1]
            if name not in ctes:
                body = (_SQL_DIR / "shared" / f"{source}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
