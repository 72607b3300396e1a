"""Build nested JSON documents with ordered child arrays, starting from the innermost level."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, to_json, when

from keelbook.functions.sql import literal, quoted
from keelbook.operators.ordered import MergeableAggregate, ordered_concat
from keelbook.operators.relational import lookup


def json_object(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize the given columns to a JSON object in `json_text`, omitting null fields."""
    return rows.withColumn(
        "json_text", to_json(struct(*fields), {"ignoreNullFields": "true"})
    )


def nest_json(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    name: str,
    order_by: Sequence[str],
    totals: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Nest the children's `json_text` in each parent's JSON as the array `name`, and aggregate `totals` over them.

    The array is omitted for parents without children. The result can be nested again.
    """
    keyed_children = children.dropna(subset=list(on)).withColumnRenamed(
        "json_text", "_items"
    )
    child_arrays = ordered_concat(keyed_children, on, "_items", order_by, ",", totals)
    nested_json_sql = f"concat({_open_array_sql(name)}, _items, ']}}')"
    joined = parents.join(child_arrays, list(on), "left")
    return joined.withColumn(
        "json_text", expr(f"coalesce({nested_json_sql}, json_text)")
    ).drop("_items")


def json_sections(
    parents: DataFrame, children: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Return each parent's JSON prefix (`section` 0) and suffix (`section` 1) around the items of the array `name`.

    A parent without children has its entire `json_text` in section 0.
    """
    has_children = (
        children.select(*on).distinct().withColumn("_has_children", lit(True))
    )
    sections_sql = f"posexplode(if(_has_children, array({_open_array_sql(name)}, ']}}'), array(json_text)))"
    other_columns = map(quoted, parents.drop("json_text").columns)
    return lookup(parents, has_children, on).selectExpr(
        *other_columns, f"{sections_sql} AS (section, json_text)"
    )


def json_items(
    children: DataFrame, on: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Format children as array items by prefixing `json_text` with a comma, except for each parent's first child."""
    sort_key = struct(*order_by)
    joined = lookup(
        children,
        children.groupBy(*on).agg(F.min(sort_key).alias("_first")),
        on,
        "inner",
    )
    separator = when(sort_key == col("_first"), "").otherwise(",")
    return joined.withColumn("json_text", concat(separator, "json_text")).drop("_first")


def _open_array_sql(name: str) -> str:
    """Build SQL that reopens the object in `json_text` and appends the array field `name` up to its opening bracket."""
    object_prefix = "concat(left(json_text, length(json_text) - 1), if(json_text IN ('{}', ',{}'), '', ','))"
    return f"concat({object_prefix}, {literal(json.dumps(name) + ':[')})"
