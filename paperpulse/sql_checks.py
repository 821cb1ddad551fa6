"""Reference SQL queries for validating job results.

Each ``sql/<job>.sql`` next to the jobs is a DuckDB query over views named after the input tables.
The queries favor clarity over performance and can use the definitions in ``shared.sql``.
"""

from importlib.resources import files

_SQL_FOLDERS = (
    files("paperpulse.plans") / "sql",
    files("paperpulse.streaming") / "sql",
)


def load_reference_queries() -> dict[str, str]:
    """Return a self-contained query for each job expressible in SQL, keyed by job name."""
    shared_sql = (files("paperpulse") / "shared.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for folder in _SQL_FOLDERS
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
    }
