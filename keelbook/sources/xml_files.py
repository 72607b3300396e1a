"""XML file I/O for flat tables with one element per row, and for pre-rendered documents."""

from pyspark.sql import DataFrame

from keelbook.catalog import TableSpec
from keelbook.functions.json_values import write_value_sql
from keelbook.functions.sql import quoted
from keelbook.functions.xml_text import strip_invalid_chars_sql
from keelbook.sources.location import Location
from keelbook.sources.text_files import ROWS_PER_FILE, Framing

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def write_xml(
    df: DataFrame, spec: TableSpec, target: Location, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write one element per row, named after the table, with an attribute per non-null stored column.

    Spark reads an XML file in a single task, so the number of rows per file is capped.
    """
    attributes = [
        f"{_attribute_sql(quoted(c.name), c.type)} AS {_attribute_column_name(c.name)}"
        for c in spec.columns
    ]
    writer = df.selectExpr(*attributes).write.option("maxRecordsPerFile", rows_per_file)
    writer.xml(target.path, rowTag=spec.own_name, rootTag="rows")


def read_xml(dataset: Location, spec: TableSpec) -> DataFrame:
    """Read the output of `write_xml` with the declared schema. Malformed XML fails the read."""
    string_schema = ", ".join(
        f"{_attribute_column_name(name)} string" for name in spec.column_names
    )
    reader = dataset.spark.read.schema(string_schema).option(
        "ignoreSurroundingSpaces", "false"
    )
    raw_df = reader.xml(dataset.pattern, rowTag=spec.own_name, mode="FAILFAST")
    return raw_df.selectExpr(
        *(
            f"{_value_sql(_attribute_column_name(c.name), c.type)} AS {quoted(c.name)}"
            for c in spec.columns
        )
    )


def build_root_framing(root_tag: str) -> Framing:
    """Build the framing that wraps pre-rendered elements in an XML declaration and a root element."""
    return Framing(f"{XML_DECLARATION}\n<{root_tag}>\n", "", f"</{root_tag}>")


def _attribute_column_name(name: str) -> str:
    """Add the underscore prefix that marks a column as an attribute in Spark's XML source."""
    return quoted(f"_{name}")


def _attribute_sql(value: str, data_type: str) -> str:
    if data_type == "string":
        return strip_invalid_chars_sql(value)
    if data_type == "binary":
        return f"replace(base64({value}), '\\r\\n', '')"
    return f"CAST({write_value_sql(value, data_type)} AS string)"


def _value_sql(text: str, data_type: str) -> str:
    return (
        f"unbase64({text})" if data_type == "binary" else f"CAST({text} AS {data_type})"
    )
