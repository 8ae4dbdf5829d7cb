"""Reference DuckDB SQL queries that define each job's expected output. The tests compare the jobs against them.

The queries favour simplicity over scalability, such as comparing all pairs of houses to find nearest neighbours.
A file may reference another file as a table. The directive `-- reading a as b` substitutes table `a` for `b` in
that file and its dependencies.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE = re.compile(r"(?<=FROM |JOIN )\w+")
_TABLE_OVERRIDE = re.compile(r"^-- reading (\w+) as (\w+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return each file's SQL statement by name, with its dependencies inlined as CTEs."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
    return {
        name: _inline_dependencies(name, sql_by_name) for name in sorted(sql_by_name)
    }


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    alias_by_sql: dict[str, str] = {}

    def resolve_table(table: str, overrides: dict[str, str]) -> str:
        if table in overrides or table not in sql_by_name:
            return overrides.get(table, table)
        merged_overrides = overrides | {
            original: resolve_table(replacement, overrides)
            for replacement, original in _TABLE_OVERRIDE.findall(sql_by_name[table])
        }
        sql = _TABLE_REFERENCE.sub(
            lambda match: resolve_table(match[0], merged_overrides), sql_by_name[table]
        )
        return alias_by_sql.setdefault(sql, f"{table}_{len(alias_by_sql)}")

    root_alias = resolve_table(name, {})
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for sql, alias in alias_by_sql.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {root_alias}"
