"""Loose string comparison: case and trailing spaces are ignored; accents and leading spaces are significant."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelbook.functions.sql import quoted


def normalize_text_sql(text: str) -> str:
    """Normalize a string for loose comparison by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({text}))"


def normalize_text(column_name: str) -> Column:
    """Apply `normalize_text_sql` to the named column."""
    return expr(normalize_text_sql(quoted(column_name)))


def timestamp_text_sql(timestamp: str) -> str:
    """Format as `yyyy-MM-ddTHH:mm:ss[.fraction]`. Unlike `date_format`, the cast ignores the session time zone."""
    return f"replace(CAST({timestamp} AS string), ' ', 'T')"
