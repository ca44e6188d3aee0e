"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

`sql/<query>.sql` defines a query over the input tables, and each `${part}` placeholder expands to the contents of
`sql/_<part>.sql`. The tests compare each query with its reference SQL; the library itself never runs it.
"""

import re
from importlib.resources import files


def get_sql_definitions() -> dict[str, str]:
    """Return the expanded reference SQL for each query that has one, keyed by query name."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files(__package__).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: expand_template(f"_{match[1]}"),
            templates[name],
        )

    return {
        name: expand_template(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }
