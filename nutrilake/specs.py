"""Reference DuckDB SQL for validating query results on small datasets.

Each spec is stored in the ``sql`` folder of its query's package and may reference another as ``${name}``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SPEC_FILES


def load_spec_sql(name: str) -> str:
    """Load the SQL for spec ``name``, recursively expanding any specs it references."""
    return expand_specs(_SPEC_FILES[name].read_text(encoding="utf-8"))


def expand_specs(sql: str) -> str:
    """Replace each ``${name}`` placeholder with that spec's SQL as a parenthesized subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_spec_sql(name)})" for name in template.get_identifiers()}
    )
