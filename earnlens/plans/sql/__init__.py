"""Reference implementations of the named queries in plain DuckDB SQL.

The statements favour readability over performance, and the tests compare the Spark results
against them. They read the landed inputs as views, as of the default run, and include one
another through `{{name}}` placeholders.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Return the names of all statements, including helpers used only by other statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for `name`, with its includes recursively expanded as subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
