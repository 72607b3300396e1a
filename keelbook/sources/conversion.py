"""Enforce a table's declared schema on the JSON records in its snapshot files, without schema inference.

Each entry gets a validation status: `broken` (malformed file), `empty` (empty array), `bad` (failed type
conversion), `incomplete` (null in a required column) or `accepted`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from keelbook.catalog import ColumnSpec, TableSpec
from keelbook.functions.json_values import is_number_sql, read_value_sql
from keelbook.functions.sql import any_sql, pushdown_barrier_sql, literal, quoted
from keelbook.sources.snapshot_files import BROKEN_TEXT, FIELDS, FILE_PATH, POSITION

VIOLATIONS = "_faults"
VALIDATION_STATUS = "_verdict"
REJECTION_REASON = "_reason"
RAW_TEXT = "_raw_text"

IS_REJECTED = f"{VALIDATION_STATUS} NOT IN ('accepted', 'empty')"

_VALIDATION_STATUS_SQL = f"""CASE
    WHEN {BROKEN_TEXT} IS NOT NULL THEN 'broken'
    WHEN {POSITION} IS NULL THEN 'empty'
    WHEN arrays_overlap({VIOLATIONS}.rule, array('type', 'precision')) THEN 'bad'
    WHEN array_contains({VIOLATIONS}.rule, 'not_null') THEN 'incomplete'
    ELSE 'accepted'
END"""
_REJECTION_REASON_SQL = f"""if(
    {BROKEN_TEXT} IS NOT NULL,
    'the file is not one JSON array of objects',
    array_join(transform({VIOLATIONS}, fault -> concat(fault.column_name, ' breaks the ', fault.rule, ' rule')), ', ')
)"""


def convert_entries(
    entries: DataFrame,
    spec: TableSpec,
    defaults: Mapping[str, str] | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """Parse the JSON fields of `SnapshotFiles.entries` into typed columns with `VIOLATIONS` and `VALIDATION_STATUS`.

    Each violation identifies a column and the failed rule: `not_null`, `length`, `precision` (decimal
    overflow) or `type`. Field names are case-sensitive and unknown fields are ignored.
    `defaults` supplies the text for missing fields; explicit nulls are preserved. `RAW_TEXT` is retained
    for rejected entries, or for all entries if `keep_text` is set.
    """
    extract_exprs, cast_exprs, rules = [], [], {}
    for index, column in enumerate(spec.columns):
        variant_col = f"_field_{index}"
        text_col = f"_text_{index}"
        field_expr = f"{FIELDS}[{literal(column.name)}]"
        if defaults and column.name in defaults:
            field_expr = f"coalesce({field_expr}, CAST({literal(defaults[column.name])} AS variant))"
        extract_exprs += [
            f"{field_expr} AS {variant_col}",
            f"CAST({variant_col} AS string) AS {text_col}",
        ]
        cast_exprs.append(
            f"{read_value_sql(variant_col, text_col, column.type)} AS {quoted(column.name)}"
        )
        rules[column.name] = _violated_rule_sql(column, variant_col, text_col)

    has_violations = f"{POSITION} IS NOT NULL AND {any_sql(f'{rule} IS NOT NULL' for rule in rules.values())}"
    check_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {rule} AS rule)"
        for name, rule in rules.items()
    )
    violations_expr = f"if({has_violations}, filter(array({check_exprs}), finding -> finding.rule IS NOT NULL), NULL)"
    raw_text_expr = f"if({keep_text} OR {IS_REJECTED}, coalesce({BROKEN_TEXT}, to_json({FIELDS})), NULL)"
    validated_df = (
        entries.selectExpr("*", *extract_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{violations_expr} AS {VIOLATIONS}")
        .selectExpr(
            "*",
            pushdown_barrier_sql(
                f"{_VALIDATION_STATUS_SQL} AS {VALIDATION_STATUS}",
                f"{_REJECTION_REASON_SQL} AS {REJECTION_REASON}",
                f"{VIOLATIONS} AS _found",
            ),
        )
    )
    metadata_columns = (
        quoted(name) for name in entries.columns if name not in (FIELDS, BROKEN_TEXT)
    )
    return spec.select(
        validated_df,
        *metadata_columns,
        f"_found AS {VIOLATIONS}",
        VALIDATION_STATUS,
        REJECTION_REASON,
        f"{raw_text_expr} AS {RAW_TEXT}",
    )


def fail_on_bad_input(snapshot_df: DataFrame) -> DataFrame:
    """Fail the read on a malformed file or type conversion error, reporting the file path and record position."""
    message_expr = f"concat_ws(' ', {FILE_PATH}, concat('object ', {POSITION}), '-', {REJECTION_REASON})"
    return snapshot_df.where(
        f"if({VALIDATION_STATUS} IN ('broken', 'bad'), raise_error({message_expr}), true)"
    )


def _violated_rule_sql(column: ColumnSpec, variant_col: str, text_col: str) -> str:
    is_overflow = (
        is_number_sql(variant_col, text_col)
        if column.type.startswith("decimal")
        else "false"
    )
    exceeds_max_length = (
        "false"
        if column.max_length is None
        else f"length({text_col}) > {column.max_length}"
    )
    return f"""CASE
        WHEN {text_col} IS NULL THEN if({column.required}, 'not_null', NULL)
        WHEN {quoted(column.name)} IS NULL THEN if({is_overflow}, 'precision', 'type')
        WHEN {exceeds_max_length} THEN 'length'
    END"""
