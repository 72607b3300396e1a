"""Database-style column defaults and identity values for inserted rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelbook.catalog import RUN_TIME, TableSpec
from keelbook.functions.sql import literal
from keelbook.operators.ordered import number_rows


def default_values(spec: TableSpec, run_time: datetime) -> dict[str, str]:
    """Return the declared defaults as strings, keyed by column name."""
    return {
        column.name: (
            run_time.isoformat() if column.default == RUN_TIME else column.default
        )
        for column in spec.columns
        if column.default is not None
    }


def apply_defaults(rows: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Add the declared columns missing from `rows`, set to their default or null. Explicit nulls are preserved."""
    defaults = {
        name: literal(value) for name, value in default_values(spec, run_time).items()
    }
    missing_columns = [
        column for column in spec.columns if column.name not in rows.columns
    ]
    default_exprs = {
        column.name: expr(defaults.get(column.name, "NULL")).cast(column.type)
        for column in missing_columns
    }
    return spec.select(rows.withColumns(default_exprs))


def assign_identity(
    incoming: DataFrame,
    existing: DataFrame | None,
    column: str,
    order_by: Sequence[str],
    last_id: int | None = None,
) -> DataFrame:
    """Assign consecutive ids to `incoming` rows with a null id, starting after the highest id in use.

    A stored sequence's `last_id` also covers the ids of deleted rows. When it is given, `existing` can be None.
    """
    ids = (
        incoming.select(column)
        if existing is None
        else existing.select(column).union(incoming.select(column))
    )
    max_ids = [
        value
        for value in (ids.agg(F.max(column)).first()[0], last_id)
        if value is not None
    ]
    next_id = max(max_ids, default=0) + 1
    numbered = number_rows(
        incoming.where(col(column).isNull()), order_by, column, next_id
    )
    numbered = numbered.withColumn(
        column, col(column).cast(incoming.schema[column].dataType)
    )
    return incoming.where(col(column).isNotNull()).unionByName(numbered)
