"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file is one SELECT, named for what it computes. Tests compare each query with its reference.
Files declare dependencies through two header directives:

    -- uses: a, b             the results of `a.sql` and `b.sql` can be read as tables
    -- given: manager = c     `c.sql` overrides `manager` in this file and all its dependencies
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named query as a self-contained SELECT over the landed and stored tables."""
    return prepend_definitions(_read_sql_file(name))


def prepend_definitions(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    overrides = _parse_header(query, "given")
    ctes = {f"given_{name}": load_statement(name) for name in overrides[1::2]}
    ctes |= {
        table: f"FROM given_{name}"
        for table, name in zip(overrides[::2], overrides[1::2])
    }

    def add_dependencies(names: list[str]) -> None:
        for name in names:
            sql = _read_sql_file(name)
            if _parse_header(sql, "given"):
                ctes[name] = load_statement(name)
            elif name not in ctes:
                add_dependencies(_parse_header(sql, "uses"))
                ctes[name] = sql

    add_dependencies(_parse_header(query, "uses"))
    ctes["result"] = query
    cte_clauses = (f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes.items())
    return "WITH " + ",\n".join(cte_clauses) + "\nSELECT * FROM result"


def _parse_header(sql: str, directive: str) -> list[str]:
    return re.findall(
        r"\w+", " ".join(re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE))
    )


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
