"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than performance.

The statements read the input tables by name, and the tests compare each query with its reference SQL.
`{{name}}` expands to the statement in `name.sql`. Files that start with an underscore are shared fragments.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and name[0] != "_"
    )


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
