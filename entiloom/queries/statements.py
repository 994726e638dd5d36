"""Reference SQL, in the DuckDB dialect, that specifies the output of the built-in jobs."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def read_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Read the SQL statements in a folder, keyed by job name.

    Each ``${name}`` placeholder expands to the statement of that name as a subquery. Fragments
    that are not specific to one job are stored in ``sql/shared``.
    """
    return {
        path.stem: _expand_subqueries(path) for path in sorted(folder.glob("*.sql"))
    }


def _expand_subqueries(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_subqueries(SQL_FOLDER / f'{match[1]}.sql')})"

    return re.sub(r"\$\{([\w/]+)\}", render_subquery, path.read_text(encoding="utf-8"))
