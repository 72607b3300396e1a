"""Render nested XML and JSON documents.

Each job writes files and returns one row per document. If all documents are small, they are rendered once and
reused for both. If any is large, the files are written from parts of bounded length instead, and full documents
are assembled lazily, only when the returned DataFrame is evaluated. In both cases the output directory contains
a single dataset with the same documents; intermediate tables are not published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelbook.plans import documents
from keelbook.plans.fleet import filter_master_list
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.scratch import materialize
from keelbook.sources.tables import read_tables
from keelbook.sources.text_files import (
    write_framed,
    write_framed_parts,
    write_parts_as_lines,
)
from keelbook.sources.xml_files import build_root_framing

MAX_WHOLE_BYTES = 4 << 20
CUSTOMER_TABLES = ("customer_master", "invoices", "invoice_lines")


def invoice_xml(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    invoice_ids: Sequence[int] | None = None,
    places: int = 0,
) -> DataFrame:
    """Render all invoices, or the chosen ones, as XML documents in `<out>/invoices.xml`.

    For chosen invoices, every table is read through a filter on its keys that Parquet can skip by. In tables
    that `compact_database` or a merge wrote, the rows read then do not grow with the table.
    """
    output = open_output(spark, out, "invoice_xml", source, invoice_ids, places)
    tables = _read_invoice_tables(spark, source, invoice_ids)
    if documents.estimate_max_invoice_bytes(tables) <= MAX_WHOLE_BYTES:
        return _publish_whole_xml(
            documents.invoice_xml(tables, places, all_small=True), output, "invoices"
        )
    _publish_xml_parts(documents.invoice_xml_parts(tables, places), output, "invoices")
    return documents.invoice_xml(tables, places)


def fleet_xml(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Render each driver's cars with their fuel and service history as XML in `<out>/drivers.xml`."""
    output = open_output(spark, out, "fleet_xml", source)
    tables = _read_fleet_tables(spark, source)
    if documents.estimate_max_fleet_bytes(tables) <= MAX_WHOLE_BYTES:
        return _publish_whole_xml(
            documents.fleet_xml(tables, all_small=True), output, "drivers"
        )
    _publish_xml_parts(documents.fleet_xml_parts(tables), output, "drivers")
    return documents.fleet_xml(tables)


def nested_json(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Write a JSON document per customer, with its invoices and their lines, to `<out>/customers.json`.

    There is one document per line. Read in the order of their names, the files rise by customer id.
    """
    output = open_output(spark, out, "nested_json", source)
    _, invoices, lines = tables = read_tables(spark, source, *CUSTOMER_TABLES)
    rendered = documents.customer_json(*tables)
    if documents.estimate_max_customer_bytes(invoices, lines) <= MAX_WHOLE_BYTES:
        rendered = materialize(rendered, long_texts=True)
        sorted_json = rendered.orderBy("customer_id").select("json_text")
        output.publish(
            "customers.json", lambda target: sorted_json.write.text(target.path)
        )
    else:
        _publish_json_parts(documents.customer_json_parts(*tables), output)
    return rendered


def invoice_xml_parts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    invoice_ids: Sequence[int] | None = None,
    places: int = 0,
    elements_per_part: int = documents.ELEMENTS_PER_PART,
) -> DataFrame:
    """Write the same files as `invoice_xml`, but return the documents as numbered parts of bounded length."""
    output = open_output(
        spark, out, "invoice_xml_parts", source, invoice_ids, places, elements_per_part
    )
    parts = documents.invoice_xml_parts(
        _read_invoice_tables(spark, source, invoice_ids), places, elements_per_part
    )
    return _publish_xml_parts(parts, output, "invoices")


def fleet_xml_parts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    elements_per_part: int = documents.ELEMENTS_PER_PART,
) -> DataFrame:
    """Write the same files as `fleet_xml`, but return the documents as numbered parts of bounded length."""
    output = open_output(spark, out, "fleet_xml_parts", source, elements_per_part)
    parts = documents.fleet_xml_parts(
        _read_fleet_tables(spark, source), elements_per_part
    )
    return _publish_xml_parts(parts, output, "drivers")


def nested_json_parts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    elements_per_part: int = documents.ELEMENTS_PER_PART,
) -> DataFrame:
    """Write the same files as `nested_json`, but return the documents as numbered parts of bounded length."""
    output = open_output(spark, out, "nested_json_parts", source, elements_per_part)
    tables = read_tables(spark, source, *CUSTOMER_TABLES)
    return _publish_json_parts(
        documents.customer_json_parts(*tables, elements_per_part), output
    )


def _publish_json_parts(parts: DataFrame, output: OutputFolder) -> DataFrame:
    materialized = materialize(parts, long_texts=True)
    output.publish(
        "customers.json", lambda target: write_parts_as_lines(materialized, target)
    )
    return materialized


def _publish_whole_xml(
    rendered: DataFrame, output: OutputFolder, root: str
) -> DataFrame:
    materialized = materialize(rendered, long_texts=True)
    output.publish(
        f"{root}.xml",
        lambda target: write_framed(
            materialized.select("xml_text"), target, build_root_framing(root)
        ),
    )
    return materialized


def _publish_xml_parts(parts: DataFrame, output: OutputFolder, root: str) -> DataFrame:
    materialized = materialize(parts, long_texts=True)
    output.publish(
        f"{root}.xml",
        lambda target: write_framed_parts(
            materialized, target, build_root_framing(root)
        ),
    )
    return materialized


def _read_invoice_tables(
    spark: SparkSession, source: str, invoice_ids: Sequence[int] | None
) -> documents.InvoiceTables:
    table_names = (
        "invoices",
        "invoice_lines",
        "time_logs",
        "projects",
        "customer_master",
        "master_lists",
    )
    *other_tables, master_lists = read_tables(spark, source, *table_names)
    tables = documents.InvoiceTables(
        *other_tables, filter_master_list(master_lists, "Terms")
    )
    return tables if invoice_ids is None else tables.only(invoice_ids)


def _read_fleet_tables(spark: SparkSession, source: str) -> documents.FleetTables:
    master_lists, *other_tables = read_tables(
        spark, source, "master_lists", "cars", "fill_ups", "car_records"
    )
    return documents.FleetTables(
        filter_master_list(master_lists, "Drivers"), *other_tables
    )
