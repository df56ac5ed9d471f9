"""Loader for the DuckDB statements in ``sql/``.

A statement may start with ``-- uses: a, b`` to declare dependencies on views in ``sql/views``. In this directive,
``a=c`` substitutes view ``c`` wherever ``a`` is referenced.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"
_SQL_FOLDER = files("tradelake.queries") / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_FOLDER.iterdir()
        if path.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a query's SQL with its views inlined as CTEs. Input tables are referenced by their original names."""
    views: dict[str, str] = {}
    body = _read_sql_file(f"{name}.sql", views)
    if not views:
        return body
    ctes = ",\n".join(f"{view} AS (\n{sql})" for view, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _read_sql_file(relative_path: str, views: dict[str, str]) -> str:
    """Return a file's SQL and recursively add the views it uses to ``views``, in dependency order."""
    sql = _SQL_FOLDER.joinpath(relative_path).read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in (
            header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            view, _, override = dependency.partition("=")
            if view not in views:
                views[view] = _read_sql_file(f"views/{override or view}.sql", views)
    return sql
