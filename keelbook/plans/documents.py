"""Builds nested XML and JSON documents.

Each row is serialized where it is read. The fragments are then concatenated per parent with
`ordered_concat`, one nesting level at a time, which avoids join fan-out between different child types.

A complete document is a single value and must fit in one task. The `_parts` functions instead return the
same text as numbered parts of bounded length, so they scale to documents of any size.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from keelbook.catalog.business import FILL_UPS, INVOICE_LINES
from keelbook.functions.numbers import round_double_sql
from keelbook.functions.xml_text import (
    PLACEHOLDER_SQL,
    element,
    element_sql,
    escape_sql,
    sections_sql,
)
from keelbook.operators.nesting import json_items, json_object, json_sections, nest_json
from keelbook.operators.ordered import (
    MergeableAggregate,
    concat_in_parts,
    concat_small_groups,
    ordered_concat,
)
from keelbook.operators.relational import lookup, filter_by_values, union_all
from keelbook.plans import document_formats as formats
from keelbook.plans.billing import LINE_AMOUNTS, priced_time, with_totals
from keelbook.plans.fleet import SERVICE_SOURCES, filter_car_records
from keelbook.session import run_concurrently

ELEMENTS_PER_PART = 200

# Approximate size of an element, excluding its free-text fields.
BYTES_PER_ELEMENT = 200

CUSTOMER_FIELDS = ("customer_id", "company_name", "last_name")
INVOICE_FIELDS = ("invoice_id", "invoice_date", "status_code")
LINE_FIELDS = ("line_id", "description", "quantity", "unit_price", "tax_rate")
INVOICE_ORDER = ("invoice_date", "invoice_id")


class InvoiceTables(NamedTuple):
    invoices: DataFrame
    invoice_lines: DataFrame
    time_logs: DataFrame
    projects: DataFrame
    customers: DataFrame
    terms: DataFrame

    def only(self, invoice_ids: Sequence[int]) -> "InvoiceTables":
        """Filter to the given invoices, their lines and logs, and the projects, customers and terms they reference."""
        invoices, lines, logs = (
            df.where(col("invoice_id").isin(list(invoice_ids))) for df in self[:3]
        )
        parent_filters = [
            (self.projects, "project_id", logs.select("project_id")),
            (self.customers, "customer_id", invoices.select("customer_id")),
            (self.terms, "entry_id", invoices.select("terms_id")),
        ]
        filtered_parents = run_concurrently(
            invoices.sparkSession, lambda args: filter_by_values(*args), parent_filters
        )
        return InvoiceTables(invoices, lines, logs, *filtered_parents)


class FleetTables(NamedTuple):
    drivers: DataFrame
    cars: DataFrame
    fill_ups: DataFrame
    car_records: DataFrame


def invoice_xml(
    tables: InvoiceTables, places: int = 0, all_small: bool = False
) -> DataFrame:
    """Render each invoice as XML with its customer, terms, lines, tracked time, and line and time totals.

    Quantities, rates and amounts are rounded to `places` decimal places; totals are summed before rounding.
    Set `all_small` to skip skew detection when all documents are known to be small.
    """
    count_agg = MergeableAggregate(F.sum, lit(1))
    concat = concat_small_groups if all_small else ordered_concat
    lines_per_invoice = concat(
        _line_item_elements(tables, places),
        ["invoice_id"],
        "lines_xml",
        ["line_id"],
        totals={
            "line_count": count_agg,
            **{name: MergeableAggregate(F.sum, name) for name in LINE_AMOUNTS},
        },
    )
    time_per_invoice = concat(
        _tracked_time_elements(tables, places),
        ["invoice_id"],
        "time_xml",
        ["time_log_id"],
        totals={
            "log_count": count_agg,
            "hours": MergeableAggregate(F.sum, "hours"),
            "time_cost": MergeableAggregate(F.sum, "cost"),
        },
    )
    invoices = (
        _with_customer_and_terms(tables.invoices, tables)
        .join(lines_per_invoice, "invoice_id", "left")
        .join(time_per_invoice, "invoice_id", "left")
    )
    return invoices.selectExpr(
        "invoice_id",
        f"{_invoice_sql('lines_xml', 'time_xml', places)} AS xml_text",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(log_count, 0) AS log_count",
        f"try_cast({round_double_sql('total_amount', 0)} AS bigint) AS line_total",
        f"try_cast({round_double_sql('time_cost', 0)} AS bigint) AS time_cost",
    )


def invoice_xml_parts(
    tables: InvoiceTables, places: int = 0, max_elements: int = ELEMENTS_PER_PART
) -> DataFrame:
    """Return the text of `invoice_xml` split into parts of at most `max_elements` elements."""
    invoices_with_totals = with_totals(
        tables.invoices, tables.invoice_lines, tables.time_logs, tables.projects
    )
    invoice_sections = _with_customer_and_terms(
        invoices_with_totals, tables
    ).selectExpr(
        "invoice_id",
        sections_sql(_invoice_sql(PLACEHOLDER_SQL, PLACEHOLDER_SQL, places)),
    )
    line_elements = _line_item_elements(tables, places).selectExpr(
        "invoice_id", "0 AS section", "line_id AS id", "lines_xml AS xml_text"
    )
    time_elements = _tracked_time_elements(tables, places).selectExpr(
        "invoice_id", "1", "time_log_id", "time_xml"
    )
    child_fragments = lookup(
        line_elements.union(time_elements),
        tables.invoices.select("invoice_id"),
        ["invoice_id"],
        "left_semi",
    )
    # Invoice sections have a null id, so each sorts before the child elements with the same section number.
    fragments = invoice_sections.unionByName(child_fragments, allowMissingColumns=True)
    return concat_in_parts(
        fragments, ["invoice_id"], "xml_text", ["section", "id"], max_elements
    )


def fleet_xml(tables: FleetTables, all_small: bool = False) -> DataFrame:
    """Render each driver as XML with their cars and each car's fuel and service history, excluding costs."""
    concat = concat_small_groups if all_small else ordered_concat
    count_aggs = {
        count_col: MergeableAggregate(F.sum, F.expr(f"int(kind = {kind})"))
        for kind, (_, _, count_col) in enumerate(formats.CAR_HISTORY)
    }
    histories = concat(
        _car_event_elements(tables),
        ["car_id"],
        "xml_text",
        ["kind", "row_id"],
        totals=count_aggs,
    )
    cars_per_driver = concat(
        tables.cars.join(histories, "car_id", "left").withColumn(
            "cars_xml", element("car", formats.CAR_ATTRIBUTES, "xml_text")
        ),
        ["driver_id"],
        "cars_xml",
        ["car_id"],
        totals={
            "car_count": MergeableAggregate(F.sum, lit(1)),
            **{name: MergeableAggregate(F.sum, name) for name in count_aggs},
        },
    )
    drivers = tables.drivers.withColumnRenamed("entry_id", "driver_id")
    return drivers.join(cars_per_driver, "driver_id", "left").selectExpr(
        "driver_id",
        f"{element_sql('driver', formats.DRIVER_ATTRIBUTES, 'cars_xml')} AS xml_text",
        *(f"coalesce({name}, 0) AS {name}" for name in ("car_count", *count_aggs)),
    )


def fleet_xml_parts(
    tables: FleetTables, max_elements: int = ELEMENTS_PER_PART
) -> DataFrame:
    """Return the text of `fleet_xml` split into parts of at most `max_elements` elements."""
    drivers = tables.drivers.withColumnRenamed("entry_id", "driver_id")
    cars = lookup(tables.cars, drivers.select("driver_id"), ["driver_id"], "left_semi")
    car_sections = cars.selectExpr(
        "driver_id",
        "car_id",
        sections_sql(element_sql("car", formats.CAR_ATTRIBUTES, PLACEHOLDER_SQL)),
    )
    events = lookup(
        _car_event_elements(tables),
        cars.selectExpr("driver_id", "car_id", "0 AS section"),
        ["car_id"],
        "inner",
    )
    child_fragments = car_sections.unionByName(
        events, allowMissingColumns=True
    ).selectExpr(
        "driver_id",
        "0 AS section",
        "car_id",
        "section AS car_section",
        "kind",
        "row_id",
        "xml_text",
    )
    driver_sections = drivers.selectExpr(
        "driver_id",
        sections_sql(element_sql("driver", formats.DRIVER_ATTRIBUTES, PLACEHOLDER_SQL)),
    )
    fragments = driver_sections.unionByName(child_fragments, allowMissingColumns=True)
    order_by = ["section", "car_id", "car_section", "kind", "row_id"]
    return concat_in_parts(fragments, ["driver_id"], "xml_text", order_by, max_elements)


def customer_json(
    customers: DataFrame, invoices: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Render each customer as JSON with its invoices ordered by date and each invoice's lines nested inside."""
    line_objects = json_object(invoice_lines, LINE_FIELDS)
    invoice_objects = nest_json(
        json_object(invoices, INVOICE_FIELDS),
        line_objects,
        on=["invoice_id"],
        name="lines",
        order_by=["line_id"],
        totals={"line_count": MergeableAggregate(F.sum, lit(1))},
    )
    sort_key = struct(*INVOICE_ORDER)
    documents = nest_json(
        json_object(customers, CUSTOMER_FIELDS),
        invoice_objects,
        on=["customer_id"],
        name="invoices",
        order_by=INVOICE_ORDER,
        totals={
            "invoice_count": MergeableAggregate(F.sum, lit(1)),
            "line_count": MergeableAggregate(F.sum, "line_count"),
            "earliest": MergeableAggregate(F.min, sort_key),
            "latest": MergeableAggregate(F.max, sort_key),
        },
    )
    return documents.selectExpr(
        "customer_id",
        "json_text",
        "coalesce(invoice_count, 0) AS invoice_count",
        "coalesce(line_count, 0) AS line_count",
        "earliest.invoice_id AS first_invoice_id",
        "latest.invoice_id AS last_invoice_id",
    )


def customer_json_parts(
    customers: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    max_elements: int = ELEMENTS_PER_PART,
) -> DataFrame:
    """Return the text of `customer_json` split into parts of at most `max_elements` elements."""
    invoices = lookup(
        invoices, customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    invoice_items = json_items(
        json_object(invoices, INVOICE_FIELDS), ["customer_id"], INVOICE_ORDER
    )
    line_items = json_items(
        json_object(invoice_lines, LINE_FIELDS), ["invoice_id"], ["line_id"]
    )
    line_items = lookup(
        line_items,
        invoices.selectExpr("customer_id", *INVOICE_ORDER, "0 AS section"),
        ["invoice_id"],
        "inner",
    )
    child_fragments = (
        json_sections(invoice_items, invoice_lines, ["invoice_id"], "lines")
        .unionByName(line_items, allowMissingColumns=True)
        .selectExpr(
            "customer_id",
            "0 AS section",
            *INVOICE_ORDER,
            "section AS bill_section",
            "line_id",
            "json_text",
        )
    )
    customer_sections = json_sections(
        json_object(customers, CUSTOMER_FIELDS), invoices, ["customer_id"], "invoices"
    )
    fragments = customer_sections.select(
        "customer_id", "section", "json_text"
    ).unionByName(child_fragments, allowMissingColumns=True)
    order_by = ["section", *INVOICE_ORDER, "bill_section", "line_id"]
    return concat_in_parts(
        fragments, ["customer_id"], "json_text", order_by, max_elements
    )


def estimate_max_invoice_bytes(tables: InvoiceTables) -> int:
    """Estimate the size in bytes of the child elements of the largest `invoice_xml` document."""
    lines = tables.invoice_lines.select("invoice_id", "description")
    logs = tables.time_logs.select("invoice_id")
    return _max_bytes(_estimate_bytes_per_parent(lines, logs))


def estimate_max_fleet_bytes(tables: FleetTables) -> int:
    """Estimate the size in bytes of the child elements of the largest `fleet_xml` document."""
    fill_ups = tables.fill_ups.select("car_id", "station", "notes")
    bytes_per_car = _estimate_bytes_per_parent(
        fill_ups, tables.car_records.select("car_id", "work_item", "notes")
    )
    return _max_bytes(
        _estimate_bytes_per_parent(
            tables.cars.join(bytes_per_car, "car_id", "left").select(
                "driver_id", "notes", "bytes"
            )
        )
    )


def estimate_max_customer_bytes(invoices: DataFrame, invoice_lines: DataFrame) -> int:
    """Estimate the size in bytes of the child elements of the largest `customer_json` document."""
    bytes_per_invoice = _estimate_bytes_per_parent(
        invoice_lines.select("invoice_id", "description")
    )
    return _max_bytes(
        _estimate_bytes_per_parent(
            invoices.join(bytes_per_invoice, "invoice_id", "left").select(
                "customer_id", "bytes"
            )
        )
    )


def _estimate_bytes_per_parent(*child_dfs: DataFrame) -> DataFrame:
    """Estimate the total `bytes` of each parent's children.

    Each input has the parent key first, followed by any free-text columns and byte counts of nested children.
    """
    parent_key, size_dfs = child_dfs[0].columns[0], []
    for df in child_dfs:
        size_exprs = (
            f"octet_length({name})" if dtype == "string" else name
            for name, dtype in df.dtypes[1:]
        )
        extra_bytes_sql = "".join(f" + coalesce({expr}, 0)" for expr in size_exprs)
        size_dfs.append(
            df.selectExpr(parent_key, f"{BYTES_PER_ELEMENT}L{extra_bytes_sql} AS bytes")
        )
    return (
        union_all(size_dfs)
        .dropna()
        .groupBy(parent_key)
        .agg(F.sum("bytes").alias("bytes"))
    )


def _max_bytes(sizes: DataFrame) -> int:
    return sizes.agg(F.max("bytes")).first()[0] or 0


def _round_attributes(attributes: Mapping[str, str], places: int) -> dict[str, str]:
    return {name: round_double_sql(value, places) for name, value in attributes.items()}


def _line_item_elements(tables: InvoiceTables, places: int) -> DataFrame:
    attributes = {
        **formats.LINE_ATTRIBUTES,
        **_round_attributes(
            {**formats.LINE_PRICE_ATTRIBUTES, **formats.LINE_TOTAL_ATTRIBUTES}, places
        ),
    }
    lines = INVOICE_LINES.derive(tables.invoice_lines.where("invoice_id IS NOT NULL"))
    return lines.withColumn("lines_xml", element("line-item", attributes))


def _tracked_time_elements(tables: InvoiceTables, places: int) -> DataFrame:
    attributes = {
        "id": "time_log_id",
        "date": "work_date",
        "hours": round_double_sql("hours", places),
        "project": escape_sql("project_name"),
        "project-rate": round_double_sql("hourly_rate", places),
        "cost": round_double_sql("cost", places),
    }
    return priced_time(tables.time_logs, tables.projects).withColumn(
        "time_xml", element("tracked-time", attributes)
    )


def _with_customer_and_terms(invoices: DataFrame, tables: InvoiceTables) -> DataFrame:
    customers = tables.customers.select(
        "customer_id",
        element("customer", formats.CUSTOMER_ATTRIBUTES).alias("customer_xml"),
    )
    terms = tables.terms.selectExpr(
        "entry_id AS terms_id",
        f"{element_sql('terms', formats.TERMS_ATTRIBUTES)} AS terms_xml",
    )
    return lookup(lookup(invoices, customers, ["customer_id"]), terms, ["terms_id"])


def _invoice_sql(lines_sql: str, time_sql: str, places: int) -> str:
    line_total_sql = element_sql(
        "line-item-total", _round_attributes(formats.LINE_TOTAL_ATTRIBUTES, places)
    )
    time_total_sql = element_sql(
        "tracked-time-total", _round_attributes(formats.TIME_TOTAL_ATTRIBUTES, places)
    )
    return element_sql(
        "invoice",
        formats.INVOICE_ATTRIBUTES,
        "customer_xml",
        "terms_xml",
        lines_sql,
        line_total_sql,
        time_sql,
        time_total_sql,
    )


def _car_event_elements(tables: FleetTables) -> DataFrame:
    """Render each fill-up and service as an XML element; `kind` orders the event types within a car."""
    event_dfs = []
    for kind, (source, xml_sql, _) in enumerate(formats.CAR_HISTORY):
        if source in SERVICE_SOURCES:
            df = filter_car_records(tables.car_records, source)
        else:
            df = FILL_UPS.derive(tables.fill_ups, "fill_up_id AS row_id")
        event_dfs.append(
            df.selectExpr(
                "car_id", f"{kind} AS kind", "row_id", f"{xml_sql} AS xml_text"
            )
        )
    return union_all(event_dfs)
