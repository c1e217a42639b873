"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each statement is a ``.sql`` file next to the code it describes. The SQL favours readability over
scalability, and can include another file as a subquery with a ``$name`` placeholder.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _SPEC_FILES


def render_spec_sql(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its placeholders recursively expanded into subqueries."""
    template = Template(_SPEC_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{render_spec_sql(ref)})" for ref in template.get_identifiers()}
    )
