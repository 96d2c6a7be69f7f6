"""DuckDB SQL reference implementations of the exact queries, written for clarity rather than performance."""

from importlib.resources import files


def statement(query_name: str) -> str:
    """Load the SQL statement for a query. The statement references its input tables by name."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
