"""Reference implementations in DuckDB SQL, used to validate query results.

``sql/NAME.sql`` implements the query of that name over views of the input tables. An optional
first line, ``-- uses: a, b``, includes ``sql/shared/a.sql`` and so on as CTEs. An entry ``a=c``
defines CTE ``a`` from ``c.sql`` instead, and the override applies to all subsequent shared CTEs.
"""

from importlib.resources import files

_SQL_FOLDER = files("postloom.queries") / "sql"
_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """List the names of queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def load_statement(name: str) -> str:
    """Return the complete SQL for a query, including its shared CTEs."""
    ctes: dict[str, str] = {}
    body = _read_sql(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)"


def _read_sql(name: str, ctes: dict[str, str]) -> str:
    """Read a SQL file and add the shared CTEs it needs to ``ctes`` in dependency order."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    if sql.startswith(_USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for entry in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            table, _, override = entry.partition("=")
            if table not in ctes:
                ctes[table] = _read_sql(f"shared/{override or table}", ctes)
    return sql
