"""Load the reference DuckDB SQL for each query, used to cross-check the Spark implementation.

Each statement is a ``sql/<name>.sql`` file next to the code it describes. It declares its dependencies
in a ``-- uses:`` line, and expects the input tables to be registered as views of the same name.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _resolve_dependencies(sql: str) -> list[str]:
    directives = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    direct_deps = [
        name.strip() for directive in directives for name in directive.split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as a single statement with all its dependencies inlined as common table expressions."""
    ctes = {name: _read_sql(name) for name in _resolve_dependencies(sql)} | {
        "result": sql
    }
    cte_sql = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def load_statement(name: str) -> str:
    """Load the named statement as runnable SQL, with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
