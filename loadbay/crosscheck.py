"""Reference SQL queries for cross-checking job results against a second engine.

Each `.sql` file is stored next to its job and is written for DuckDB, over views named after the
staging tables. The queries favor clarity over performance and share the CTEs in `terms.sql`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_TERMS = _PACKAGE / "terms.sql"


def _prepend_ctes(statement: str, ctes: list[str]) -> str:
    """Prepend the CTEs that a statement references, directly or through later CTEs."""
    required_ctes = []
    for cte in reversed(ctes):
        name = re.search(r"^(\w+) AS ", cte, re.MULTILINE).group(1)
        if re.search(rf"\b{name}\b", "\n".join([*required_ctes, statement])):
            required_ctes.insert(0, cte)
    if not required_ctes:
        return statement
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Load every SQL statement with its required CTEs, keyed by file stem."""
    ctes = _TERMS.read_text("utf-8").strip().split("\n\n")
    return {
        path.stem: _prepend_ctes(path.read_text("utf-8"), ctes)
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _TERMS
    }
