"""Reference implementations of the predefined jobs in plain DuckDB SQL.

The statements are written for clarity rather than scale, and tests compare job output against them.
There is one directory per job module and one for shared statements. Each file is named after the
result it computes, and may reference the input tables and other statements by name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_FILES)


def load_statement(name: str) -> str:
    """Load a statement with its dependencies inlined, so it only requires the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql) if name in _FILES
    ]
    deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    )
    return list(dict.fromkeys(deps))
