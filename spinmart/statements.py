"""Reference SQL statements that define the expected query results, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They favor readability
over scalability, and the tests validate the Spark jobs against them. A ``${name}`` placeholder
expands to the statement of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, expanding its placeholders recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
