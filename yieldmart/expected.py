"""Reference DuckDB SQL that the tests use to compute each query's expected result.

Each statement lives in the ``sql`` directory next to its query's code and reads the tables through
views of the same name. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def expected_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
