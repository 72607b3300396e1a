"""Helpers for quoting and building SQL expression strings."""

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal. `$` is escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def constant_sql(value: object, data_type: str) -> str:
    """Convert a nested Python list or dict to a constant expression of the given Spark type."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def struct_sql(column_names: Iterable[str]) -> str:
    """Combine the given columns into a struct."""
    return f"struct({', '.join(map(quoted, column_names))})"


def row_digest_sql(exprs: Iterable[str]) -> str:
    """Sum the 64-bit row hashes into a checksum that is order-independent and additive across partitions."""
    hash_inputs = ", ".join(f"{expr} IS NULL, {expr}" for expr in exprs)
    return f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28,0)))"


def pushdown_barrier_sql(*aliased_exprs: str) -> str:
    """Return a select expression that adds `aliased_exprs` as columns and blocks predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per
    reference. It cannot push a filter on a generator's output below that generator.
    """
    return f"inline_outer(array(struct({', '.join(aliased_exprs)})))"


def any_sql(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"
