"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each job with an exact result has a query in ``<area>/<job>.sql`` over views named after the tables.
Tests compare the job's output with the query's. ``$name`` expands to the CTE in ``common/name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_definitions() -> dict[str, str]:
    """Return the reference queries keyed by job name, with shared CTEs expanded."""
    common_ctes = {path.stem: _read_sql(path) for path in _SQL_DIR.glob("common/*.sql")}
    return {
        path.stem: Template(_read_sql(path)).safe_substitute(common_ctes)
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
        if path.parent.name != "common"
    }


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
