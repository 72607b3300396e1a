"""Parsing and serialization of JSON values in snapshot files.

Fields are read as variants, which preserve decimal precision and distinguish a JSON null from a missing
field. Spark's casts are lenient (`' 7'` casts to an integer, `'2020'` to a date), so the format is validated first.
"""

import re
from collections.abc import Iterable

from keelbook.errors import DeclarationError
from keelbook.functions.numbers import finite_sql
from keelbook.functions.sql import literal
from keelbook.functions.text import timestamp_text_sql

INTEGER_PATTERN = r"-?\d+"
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
ZONED_TIMESTAMP_PATTERN = TIMESTAMP_PATTERN + r"(?:Z|[+-]\d\d:\d\d)"
BASE64_PATTERN = r"[A-Za-z0-9+/]*={0,2}"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
DATETIME_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
    "timestamp": ZONED_TIMESTAMP_PATTERN,
}

# Above this scale, Java formats near-zero decimals in scientific notation.
MAX_PLAIN_SCALE = 6


def full_match_sql(text: str, pattern: str) -> str:
    """Return a predicate that is true if the entire string matches the regex `pattern`."""
    anchored_pattern = r"\A" + pattern + r"\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def is_number_sql(field: str, text: str) -> str:
    """Return a predicate that is true for a quoted or unquoted number of any magnitude."""
    return f"({full_match_sql(text, NUMBER_PATTERN)} OR schema_of_variant({field}) = 'DOUBLE')"


def numeric_fields_pattern(field_names: Iterable[str]) -> str:
    """Build a regex matching numeric values of the given fields, with capture groups for the key and the number.

    Variants do not preserve number formatting. Quoting a number first lets a string column keep `1.50` or `1e3`.
    """
    names_pattern = "|".join(map(re.escape, field_names))
    return rf'("(?:{names_pattern})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'


def read_value_sql(field: str, text: str, data_type: str) -> str:
    """Parse a JSON field as `data_type`, returning null if it cannot be converted.

    `field` is the variant and `text` is its cast to string, which callers compute once.
    """
    variant_type = f"schema_of_variant({field})"
    value = f"try_cast({text} AS {data_type})"
    if data_type == "string":
        looks_nested = f"startswith({text}, '[') OR startswith({text}, '{{')"
        is_valid = f"NOT ({looks_nested}) OR {variant_type} = 'STRING'"
        value = text
    elif data_type in INTEGER_TYPES:
        # Check the variant type too: 7.0 casts to the string '7' and would otherwise pass as an integer.
        is_valid = f"{variant_type} = 'BIGINT' OR {variant_type} = 'STRING' AND {full_match_sql(text, INTEGER_PATTERN)}"
    elif data_type.startswith("decimal"):
        is_valid = full_match_sql(text, NUMBER_PATTERN)
    elif data_type in ("float", "double"):
        is_valid = full_match_sql(text, NUMBER_PATTERN)
        value = finite_sql(value)
    elif data_type in DATETIME_PATTERNS:
        is_valid = f"{full_match_sql(text, DATETIME_PATTERNS[data_type])} AND NOT startswith({text}, '0000')"
    elif data_type == "boolean":
        is_valid = f"{variant_type} = 'BOOLEAN'"
    elif data_type == "binary":
        is_valid = f"{full_match_sql(text, BASE64_PATTERN)} AND length({text}) % 4 = 0 AND {variant_type} = 'STRING'"
        value = f"try_to_binary({text}, 'base64')"
    else:
        raise DeclarationError(
            f"snapshot files have no form for values of type {data_type}"
        )
    return f"CASE WHEN {is_valid} THEN {value} END"


def write_value_sql(value: str, data_type: str) -> str:
    """Prepare a value for `to_json` so that it round-trips through `read_value_sql`."""
    if data_type == "timestamp_ntz":
        return timestamp_text_sql(value)
    if data_type == "timestamp":
        timestamp_format = literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return f"date_format({value}, {timestamp_format})"
    if (
        data_type.startswith("decimal")
        and int(data_type.rstrip(")").split(",")[1]) > MAX_PLAIN_SCALE
    ):
        return f"CAST({value} AS variant)"
    return value
