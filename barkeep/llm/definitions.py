"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to compute expected results."""

from importlib.resources import files


def read_sql_definition(query_name: str) -> str:
    """Return the contents of `sql/<query_name>.sql`."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
