"""Reference implementations of the jobs in DuckDB SQL, which tests run on the same tables to verify results.

The statements are written for clarity and share no code with the jobs. Any query in `shared` that a
statement references is prepended as a common table expression (CTE). These CTEs read from `snapshot_files`,
unless the statement's first line specifies another table.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_FOLDER = files(__name__)


def statement_names() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def plain_sql(job: str) -> str:
    """Return the complete reference SQL for a job run with its default options."""
    return prepend_shared_ctes((_FOLDER / f"{job}.sql").read_text("utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    shared_ctes = {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in (_FOLDER / "shared").iterdir()
    }
    if table_override := re.match(r"-- The shared expressions read (\w+)", statement):
        shared_ctes["snapshot_files"] = f"SELECT * FROM {table_override[1]}\n"

    def find_referenced_ctes(sql: str) -> list[str]:
        return sorted(
            shared_ctes.keys() & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
        )

    deps = {}
    pending = find_referenced_ctes(statement)
    while pending:
        name = pending.pop()
        deps[name] = find_referenced_ctes(shared_ctes[name])
        pending += [dep for dep in deps[name] if dep not in deps]
    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if deps else statement
