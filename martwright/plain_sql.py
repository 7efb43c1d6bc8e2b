"""Reference SQL queries for the jobs.

Each job package has a ``sql`` directory with one DuckDB query per job, written against views named
after the raw tables. The queries are not designed to scale. They document each job's output and
provide independent expected results for the tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_CTES_PATH = Path(__file__).parent / "plans" / "sql" / "terms.sql"


def get_plain_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if the job has no SQL equivalent.

    The query is self-contained: it includes the shared and package-level CTEs, such as
    ``first_orders``, defined in the ``terms.sql`` files.
    """
    sql_dir = Path(inspect.getfile(job)).parent / "sql"
    path = sql_dir / f"{job.__name__}.sql"
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    for ctes_path in (sql_dir / "terms.sql", SHARED_CTES_PATH):
        if ctes_path.exists():
            query = with_ctes(ctes_path, query)
    return query


def with_ctes(ctes_path: Path, query: str) -> str:
    """Wrap ``query`` in a subquery and prepend the ``WITH`` clause read from ``ctes_path``."""
    return f"{ctes_path.read_text(encoding='utf-8')}SELECT * FROM (\n{query})\n"
