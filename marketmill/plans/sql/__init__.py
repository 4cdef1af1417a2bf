"""Reference implementations of each query in plain DuckDB SQL, over views named `raw_<feed>`.

The statements share no code with the Spark operators, so the tests use them as a cross-check.
Inside a statement, `$name` is a placeholder for the result of `name.sql`.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Load the named SQL statement with all subquery placeholders expanded."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with the named statement as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{get_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
