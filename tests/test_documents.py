"""Tests that parse nested XML and JSON documents and compare them with a row-by-row Python reference."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from keelbook.catalog import BUSINESS
from keelbook.jobs import documents, upkeep
from keelbook.jobs.sql import plain_sql, prepend_shared_ctes
from keelbook.operators import relational
from keelbook.plans import documents as plans
from keelbook.sources import file_tables
from tests.support import (
    create_table_df,
    sum_plan_metric,
    collect_sorted_rows,
    run_sql,
    write_database,
)

INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Attribute mappings per XML element, as `attribute=column`; a bare name refers to both the attribute and its column.
FORMATS = {
    "invoice": "id=invoice_id notes date-invoice=invoice_date date-due=due_date "
    "terms-conditions=terms_and_conditions invoice-number",
    "customer": "id=customer_id name-company=company_name name-first=first_name name-last=last_name address1 address2 "
    "city state=state_name postal=postal_code country email-accounting=accounting_email email=contract_email phone "
    "note=notes",
    "terms": "id=entry_id name=entry_name details",
    "line-item": "id=line_id description quantity unit-price tax-rate extended-amount tax-amount "
    "line-total=total_amount",
    "line-item-total": "extended-amount tax-amount line-total=total_amount",
    "tracked-time": "id=time_log_id date=work_date hours project=project_name project-rate=hourly_rate cost",
    "tracked-time-total": "hours cost=time_cost",
    "driver": "id=entry_id name=entry_name",
    "car": "id=car_id make model=model_name sub-model starting-miles notes purchase-date=purchased_at",
    "fill-up": "id=fill_up_id date=filled_at gallons octane tank-miles total-miles station notes miles-per-gallon",
    "oil-changes": "id=row_id date=recorded_at change-miles=miles oil-brand filter-brand location=shop notes",
    "other-services": "id=row_id date=recorded_at miles item=work_item location=shop note=notes",
    "tires": "id=row_id date=recorded_at miles make=tire_make model=tire_model quantity warranty-months "
    "warranty-miles note=notes expire-date expire-miles",
}


def select(source: str, relation: str) -> list[dict]:
    columns, rows = run_sql(
        prepend_shared_ctes(f"SELECT * FROM {relation} ORDER BY 1"), source
    )
    return [dict(zip(columns, row)) for row in rows]


def filter_rows(rows: list[dict], **filters) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]


def round_half_up(number: float | None) -> int | None:
    return (
        None
        if number is None
        else int(Decimal(f"{number:.6f}").to_integral_value(ROUND_HALF_UP))
    )


def assert_element(
    element: ElementTree.Element, tag: str, row: dict, children: list[tuple] = ()
) -> None:
    mappings = (token.partition("=") for token in FORMATS[tag].split())
    values = {
        name: row[column or name.replace("-", "_")] for name, _, column in mappings
    }
    assert (element.tag, list(element.attrib)) == (
        tag,
        [name for name, value in values.items() if value is not None],
    )
    for name, text in element.attrib.items():
        value = values[name]
        if isinstance(value, (date, datetime)):
            assert type(value).fromisoformat(text) == value and " " not in text
        elif isinstance(value, str):
            assert text == INVALID_XML_CHARS.sub("", value)
        else:
            assert Decimal(text) == (
                round_half_up(value) if isinstance(value, float) else value
            )
    for child, expected in zip(element, children, strict=True):
        assert_element(child, *expected)


def test_invoice_documents(spark, any_source):
    relations = (
        "totalled_invoices",
        "customer_master",
        "master_lists",
        "priced_lines",
        f"({plain_sql('tracked_time')})",
    )
    invoices, customers, master_lists, all_lines, all_logs = (
        select(any_source, relation) for relation in relations
    )
    for (invoice_id, text, *metrics), invoice in zip(
        collect_sorted_rows(documents.invoice_xml(spark, any_source)),
        invoices,
        strict=True,
    ):
        lines, logs = filter_rows(all_lines, invoice_id=invoice_id), filter_rows(
            all_logs, invoice_id=invoice_id
        )
        children = [
            *(
                ("customer", row)
                for row in filter_rows(customers, customer_id=invoice["customer_id"])
            ),
            *(
                ("terms", row)
                for row in filter_rows(
                    master_lists, entry_id=invoice["terms_id"], list_name="Terms"
                )
            ),
            *(("line-item", row) for row in lines),
            ("line-item-total", invoice),
            *(("tracked-time", row) for row in logs),
            ("tracked-time-total", invoice),
        ]
        assert_element(ElementTree.fromstring(text), "invoice", invoice, children)
        assert metrics == [
            len(lines),
            len(logs),
            round_half_up(invoice["total_amount"]),
            round_half_up(invoice["time_cost"]),
        ]


def test_selected_invoice_totals_are_summed_before_rounding(spark, tmp_path):
    lines = [
        {"invoice_id": 2, "quantity": 2.5, "unit_price": 10.25, "tax_rate": 0.07},
        {"invoice_id": 2, "unit_price": 4.75},
    ]
    source = write_database(tmp_path, invoices=[{}, {}], invoice_lines=lines)
    for places, expected in {
        0: ["26", "5", "30", None],
        2: ["25.63", "4.75", "30.38", None],
    }.items():
        ((text,),) = collect_sorted_rows(
            documents.invoice_xml(spark, source, invoice_ids=[2], places=places),
            "xml_text",
        )
        assert [
            child.get("extended-amount") for child in ElementTree.fromstring(text)
        ] == expected


@pytest.mark.parametrize("name", ["invoice_xml", "fleet_xml", "nested_json"])
def test_parts_respect_element_limit_and_concatenate_to_full_document(
    spark, any_source, name
):
    parts_by_key = {}
    for key, part_no, text in collect_sorted_rows(
        getattr(documents, f"{name}_parts")(spark, any_source, elements_per_part=5)
    ):
        parts_by_key.setdefault(key, []).append(text)
        assert (
            part_no == len(parts_by_key[key])
            and len(re.findall("<(?:fill-up|line-item|tracked-time) ", text)) <= 5
        )
    full_documents = {
        key: text
        for key, text, *_ in collect_sorted_rows(
            getattr(documents, name)(spark, any_source)
        )
    }
    assert {
        key: "".join(parts) for key, parts in parts_by_key.items()
    } == full_documents


def test_customer_documents(spark, any_source, out):
    customers, invoices, lines = (
        select(any_source, table)
        for table in ("customer_master", "invoices", "invoice_lines")
    )
    invoices.sort(key=lambda row: row["invoice_date"] or date.min)

    def build_object(row: dict, fields: str, **arrays: list) -> dict:
        values = {name: row[name] for name in fields.split() if row[name] is not None}
        return values | {name: items for name, items in arrays.items() if items}

    def build_invoice(invoice: dict) -> dict:
        invoice_lines = filter_rows(lines, invoice_id=invoice["invoice_id"])
        items = [
            build_object(line, "line_id description quantity unit_price tax_rate")
            for line in invoice_lines
        ]
        formatted_invoice = {
            **invoice,
            "invoice_date": invoice["invoice_date"]
            and invoice["invoice_date"].isoformat(),
        }
        return build_object(
            formatted_invoice, "invoice_id invoice_date status_code", lines=items
        )

    result = collect_sorted_rows(documents.nested_json(spark, any_source, out))
    for (customer_id, text, *metrics), customer in zip(result, customers, strict=True):
        expected_invoices = [
            build_invoice(invoice)
            for invoice in filter_rows(invoices, customer_id=customer_id)
        ]
        assert json.loads(text) == build_object(
            customer, "customer_id company_name last_name", invoices=expected_invoices
        )
        ids = [item["invoice_id"] for item in expected_invoices] or [None]
        assert metrics == [
            len(expected_invoices),
            sum(len(item.get("lines", ())) for item in expected_invoices),
            ids[0],
            ids[-1],
        ]

    written_bytes = b"".join(
        part.read_bytes() for part in sorted(Path(out, "customers.json").glob("part-*"))
    )
    assert written_bytes.splitlines() == [text.encode() for _, text, *_ in result]


def test_document_size_estimate_accounts_for_long_strings(spark):
    cars_df = create_table_df(spark, "cars", [{}, {}])
    fill_ups_df = create_table_df(spark, "fill_ups", [{"notes": "x" * 1_500_000}] * 3)
    fleet = plans.FleetTables(
        create_table_df(spark, "master_lists"),
        cars_df,
        fill_ups_df,
        create_table_df(spark, "car_records"),
    )
    assert plans.estimate_max_fleet_bytes(fleet) > documents.MAX_WHOLE_BYTES


def test_rows_scanned_for_one_invoice_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tables, "ROWS_PER_GROUP", 500)

    def count_scanned_rows(size: int) -> list[int]:
        permuted_keys = [i * 7919 % size + 1 for i in range(size)]
        tables = {
            "invoices": [
                {"customer_id": key, "terms_id": key} for key in permuted_keys
            ],
            "invoice_lines": [{"invoice_id": key} for key in permuted_keys],
            "time_logs": [
                {"invoice_id": key, "project_id": key} for key in permuted_keys
            ],
            "projects": [{}] * size,
            "customer_master": [{}] * size,
            "master_lists": [{"list_name": "Terms"}] * size,
        }
        source = write_database(tmp_path / f"plain-{size}", **tables)
        compacted_db = str(tmp_path / f"compact-{size}")
        upkeep.compact_database(
            spark, source, compacted_db, catalog=BUSINESS.only(*tables)
        )
        filtered_dfs = documents._read_invoice_tables(spark, compacted_db, [1234])
        assert [df.count() for df in filtered_dfs] == [1] * 6
        return [
            sum_plan_metric(df, "Scan parquet", "numOutputRows") for df in filtered_dfs
        ]

    counts = count_scanned_rows(2000) + count_scanned_rows(20_000)
    assert all(1 <= count <= 500 for count in counts), counts


@pytest.mark.parametrize("max_pushed_values", [0, 1000])
def test_selected_invoices_match_full_run(
    spark, odd_source, monkeypatch, max_pushed_values
):
    monkeypatch.setattr(relational, "MAX_PUSHED_VALUES", max_pushed_values)
    expected_df = documents.invoice_xml(spark, odd_source).where(
        "invoice_id IN (1, 2, 5)"
    )
    assert collect_sorted_rows(
        documents.invoice_xml(spark, odd_source, invoice_ids=[1, 2, 5, 10**9])
    ) == collect_sorted_rows(expected_df)


def test_invoice_xml_write_does_not_duplicate_document_text(
    spark, tmp_path, out, python_bytes
):
    notes = [f"{i:04000}" for i in range(4000)]
    documents.invoice_xml(
        spark,
        write_database(tmp_path / "db", invoices=[{"notes": text} for text in notes]),
        out,
    )
    roots = [
        ElementTree.parse(part).getroot()
        for part in Path(out, "invoices.xml").glob("part-*")
    ]
    assert sorted(invoice.get("notes") for root in roots for invoice in root) == notes
    assert 0 < python_bytes.value < 4 << 20


def test_large_fleet_documents_are_not_sent_to_python_in_one_batch(
    spark, tmp_path, out, python_bytes
):
    source = write_database(
        tmp_path / "db",
        master_lists=[{"list_name": "Drivers"}] * 40,
        cars=[{"driver_id": driver_id} for driver_id in range(1, 41)],
        fill_ups=[
            {"car_id": car_id, "notes": "é" * 2000}
            for car_id in range(1, 41)
            for _ in range(100)
        ],
    )
    documents.fleet_xml(spark, source, out)
    roots = [
        ElementTree.parse(part).getroot()
        for part in Path(out, "drivers.xml").glob("part-*")
    ]
    notes = [
        [fill_up.get("notes") for fill_up in driver.iter("fill-up")]
        for root in roots
        for driver in root
    ]
    assert notes == [["é" * 2000] * 100] * 40
    assert 0 < python_bytes.value < 4 << 20
