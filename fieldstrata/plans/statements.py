"""DuckDB SQL equivalents of the queries, used as a reference specification and a cross-check.

A statement can reference any file in ``views`` by name. A ``{name}`` placeholder inlines the file's SQL
instead, so that it can reference the statement's own tables.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def _read_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: _read_sql(_VIEWS_DIR / f"{match[1]}.sql"), sql
    )


def load_statements() -> dict[str, str]:
    """Return each query's SQL by name, with the views it depends on prepended as CTEs."""
    views = {path.stem: _read_sql(path) for path in _VIEWS_DIR.glob("*.sql")}

    def resolve_dependencies(sql: str) -> dict[str, str]:
        dependencies = {}
        for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)):
            if name in views:
                dependencies |= resolve_dependencies(views[name]) | {name: views[name]}
        return dependencies

    def prepend_ctes(sql: str) -> str:
        ctes = [
            f"{name} AS MATERIALIZED (\n{view}\n)"
            for name, view in resolve_dependencies(sql).items()
        ]
        return (
            "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
        )

    return {
        path.stem: prepend_ctes(_read_sql(path))
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _VIEWS_DIR
    }
