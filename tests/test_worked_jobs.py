"""End-to-end job tests on small datasets with hand-calculated results. Names and contact details are synthetic."""

from datetime import date, datetime

import pytest

from keelbook.jobs import (
    billing,
    customers,
    fleet,
    history,
    hours,
    intake,
    integrity,
    loans,
    profiles,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    make_snapshot_file,
    write_database,
)

NEAR_MAX_DOUBLE = 1.5e308


def make_time_log(duration_hours: int, **columns: object) -> dict:
    return {
        "start_time": "08:00:00",
        "end_time": f"{8 + duration_hours:02d}:00:00",
        **columns,
    }


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, *columns, **tables: collect_sorted_rows(
        job(spark, write_database(tmp_path, **tables)), *columns
    )


def test_check_unique_detects_normalized_and_null_duplicates_per_snapshot(result_of):
    roles = [
        {"role_id": "R1", "role_name": "x"},
        {"role_id": "r2"},
        {"role_id": "r1", "role_name": []},
    ]
    files = [
        make_snapshot_file(1, "roles", roles),
        make_snapshot_file(1, "roles", [{"role_id": "r1 "}], "b"),
    ]
    files += [
        make_snapshot_file(2, "roles", roles[:1]),
        make_snapshot_file(0, "roles", roles[:1] * 2),
    ]
    assert result_of(intake.check_unique, snapshot_files=files) == [
        (1, "roles", "primary", "r1", 2, "1/a/[dbo].[roles].json", 0),
        (1, "roles", "unique", "NULL", 2, "1/a/[dbo].[roles].json", 1),
    ]


def test_field_drift_classifies_fields_and_skips_malformed_files(result_of):
    objects = [
        {"gallons": None, "Gallons": 1, "extended_cost": 2},
        {"gallons": "bad", "pump": {"gallons": None}},
    ]
    files = [
        make_snapshot_file(0, "fill_ups", objects),
        make_snapshot_file(0, "fill_ups", '[{"octane": 1}', "b"),
    ]
    assert [
        row[2:] for row in result_of(intake.snapshot_field_drift, snapshot_files=files)
    ] == [
        ("Gallons", "miscased", 1, 0),
        ("extended_cost", "computed", 1, 0),
        ("gallons", "declared", 2, 1),
        ("pump", "unknown", 1, 0),
    ]


def test_snapshot_diff_skips_unreadable_snapshot(result_of):
    old_rows = [{"customer_id": 1, "city": "Oslo", "phone": None}, {"customer_id": 2}]
    new_rows = [
        {"customer_id": 1, "city": "Rome"},
        {"customer_id": 1, "city": "oslo", "notes": ""},
        {"customer_id": 3},
    ]
    files = [
        make_snapshot_file(snapshot_no, "customer_master", content)
        for snapshot_no, content in enumerate([old_rows, "[{", new_rows], start=1)
    ]
    assert result_of(history.snapshot_diff, snapshot_files=files) == [
        (3, 1, "changed", "city", "Oslo", "oslo"),
        (3, 1, "changed", "notes", None, ""),
        (3, 2, "removed", "*", None, None),
        (3, 3, "added", "*", None, None),
    ]


def test_foreign_key_check_allows_nulls_self_references_and_normalized_matches(
    result_of,
):
    assert result_of(
        integrity.check_dangling_links,
        master_lists=[
            {"list_name": "Stations", "entry_name": "North"},
            {"list_name": "Terms", "entry_name": ""},
        ],
        fill_ups=[{"station": "NORTH "}, {"station": " North"}, {"station": ""}],
        time_logs=[{}, {"invoice_id": 8}],
        loan_transactions=[{"related_id": 1}, {"related_id": 9}],
    ) == [
        ("fill_ups", "station", 2, " North"),
        ("fill_ups", "station", 3, ""),
        ("loan_transactions", "related_id", 2, "9"),
        ("time_logs", "invoice_id", 2, "8"),
    ]


def test_odometer_audit_compares_with_previous_reading_even_if_flagged(result_of):
    readings = [
        {"filled_at": f"2020-01-0{day}", "total_miles": miles}
        for day, miles in [(1, 100), (2, 5100), (4, 90)]
    ]
    service = {"row_source": "Tires", "recorded_at": "2020-01-03", "miles": 10101}
    assert result_of(
        fleet.odometer_audit, fill_ups=[*readings, readings[-1]], car_records=[service]
    ) == [
        (
            "FillUps",
            3,
            1,
            datetime(2020, 1, 4),
            90,
            datetime(2020, 1, 3),
            10101,
            "backwards",
        ),
        (
            "Tires",
            1,
            1,
            datetime(2020, 1, 3),
            10101,
            datetime(2020, 1, 2),
            5100,
            "leap",
        ),
    ]


def test_maintenance_forecast_requires_readings_on_two_distinct_dates(result_of):
    readings = [
        (1, "01", 1000),
        (1, "11", 1500),
        (1, "21", 0),
        (2, "01", 10),
        (2, "01T09:00", 90),
    ]
    fill_ups = [
        {"car_id": car_id, "filled_at": f"2020-01-{day}", "total_miles": miles}
        for car_id, day, miles in readings
    ]
    due_mileages = [(1, 2500), (1, 1400), (2, 500), (3, 500)]
    schedules = [
        {"row_source": "MaintenanceSchedules", "car_id": car_id, "miles": miles}
        for car_id, miles in due_mileages
    ]
    assert_same_rows(
        result_of(fleet.maintenance_forecast, fill_ups=fill_ups, car_records=schedules),
        [
            (1, 1, 2, 50.0, 1500, 20.0),
            (2, 1, 2, 50.0, 1500, -2.0),
            (3, 2, 2, None, 90, None),
            (4, 3, 0, *[None] * 3),
        ],
    )


def test_weekly_totals_split_at_month_boundary_and_shift_saturday_to_previous_week(
    result_of,
):
    rows = [
        (2, "2020-03-30", 5.0),
        (2, "2020-03-31", None),
        (2, "2020-04-01", None),
        (1, "2020-04-04", 1.0),
    ]
    logs = [
        make_time_log(2, project_id=project_id, work_date=day, miles=miles)
        for project_id, day, miles in rows
    ]
    assert result_of(hours.weekly_totals, time_logs=logs) == [
        (1, 2, 2020, 3, 14, 2.0, 5.0, 4.0),
        (2, 2, 2020, 3, 14, 2.0, 5.0, 4.0),
        (3, 2, 2020, 4, 14, 2.0, None, 2.0),
        (4, 1, 2020, 4, 13, 2.0, 1.0, 2.0),
    ]


def test_invoice_totals_aggregate_lines_and_time_separately_and_are_null_on_overflow(
    result_of,
):
    lines = [
        {"invoice_id": 1, "quantity": 2, "unit_price": 10, "tax_rate": 0.25},
        {"invoice_id": 1, "unit_price": 5},
    ]
    assert result_of(
        billing.invoice_totals,
        invoices=[{}, {}, {}],
        invoice_lines=[*lines, *[{"invoice_id": 3, "unit_price": NEAR_MAX_DOUBLE}] * 2],
        projects=[{"hourly_rate": 50}, {}, {"hourly_rate": NEAR_MAX_DOUBLE}],
        time_logs=[
            make_time_log(2, invoice_id=1),
            make_time_log(3, invoice_id=1, project_id=2),
            make_time_log(2, invoice_id=3, project_id=3),
        ],
    ) == [
        (1, 1, 25.0, 5.0, 30.0, 5.0, 100.0),
        (2, 1, *[None] * 5),
        (3, 1, None, None, None, 2.0, None),
    ]


def test_unbilled_time_includes_logs_with_null_or_unmatched_invoice_id(result_of):
    logs = [
        make_time_log(2),
        make_time_log(1, invoice_id=9, work_date="2020-02-01"),
        make_time_log(4, invoice_id=1),
    ]
    default_date = date(2020, 1, 1)
    assert result_of(
        billing.unbilled_time,
        invoices=[{"status_code": "Void"}],
        projects=[
            {"hourly_rate": 10, "customer_id": 7},
            {"hourly_rate": NEAR_MAX_DOUBLE},
        ],
        time_logs=[
            *logs,
            make_time_log(2, project_id=2),
            make_time_log(1, project_id=3),
        ],
    ) == [
        (1, 7, 2, 1, 3.0, 30.0, default_date, date(2020, 2, 1)),
        (2, 1, 1, 0, 2.0, None, default_date, default_date),
        (3, None, 1, 0, 1.0, None, default_date, default_date),
    ]


def test_aging_bucket_upper_bounds_are_inclusive(result_of):
    due_dates = ["2022-12-31", "2022-12-01", "2022-12-30", "2022-11-30", None]
    invoices = [
        {"invoice_date": "2022-01-01", "due_date": due_date, "paid_at": "2023-01-01"}
        for due_date in due_dates
    ]
    invoices += [
        {**invoices[0], "status_code": "VOID "},
        {**invoices[0], "paid_at": "2022-12-31T23:00"},
        {},
    ]
    lines = [
        {"invoice_id": invoice_id, "unit_price": price}
        for invoice_id, price in [(1, 8), (2, NEAR_MAX_DOUBLE), (3, NEAR_MAX_DOUBLE)]
    ]
    assert result_of(
        billing.receivables_aging, invoices=invoices, invoice_lines=lines
    ) == [
        (1, "1_30", 2, None, None, date(2022, 12, 1)),
        (1, "31_60", 1, None, None, date(2022, 11, 30)),
        (1, "current", 1, 8.0, None, date(2022, 12, 31)),
        (1, "no_due_date", 1, None, None, None),
    ]


def test_project_margin_uses_cost_per_mile_by_car_and_year(result_of):
    assert result_of(
        billing.project_margin,
        fill_ups=[
            {"gallons": 100, "total_miles": 1000},
            {"gallons": 100, "total_miles": 1100},
        ],
        projects=[{"hourly_rate": 20}, {"hourly_rate": NEAR_MAX_DOUBLE}],
        time_logs=[
            make_time_log(2, car_id=1, miles=10),
            make_time_log(1, miles=4),
            make_time_log(2, project_id=2, car_id=1, miles=NEAR_MAX_DOUBLE),
        ],
    ) == [(1, 2020, 3.0, 60.0, 20.0, 4.0, 40.0), (2, 2020, 2.0, None, None, 0.0, None)]


def test_loan_statements_carry_balance_forward_through_months_without_transactions(
    result_of,
):
    postings = [
        {
            "posted_at": "2020-12-31T23:59",
            "credit": 100,
            "debit": 10,
            "currency": "USD",
        },
        {"posted_at": "2021-02-01", "debit": 40, "currency": "usd "},
        {"posted_at": "2021-02-02", "currency": "usd"},
    ]
    assert result_of(loans.loan_statements, loan_transactions=postings) == [
        (1, "usd", date(2020, 12, 1), 1, 0, 100, 10, 90),
        (1, "usd", date(2021, 1, 1), 0, 90, 0, 0, 90),
        (1, "usd", date(2021, 2, 1), 2, 90, 0, 40, 50),
    ]


def test_customers_with_shared_contacts_merge_transitively_into_lowest_id(result_of):
    records = [
        {"accounting_email": "a@x.example", "notes": ""},
        {
            "accounting_email": "A@x.example ",
            "phone": "999-000-1",
            "city": "Oslo",
            "notes": "second",
        },
        {"phone": "(999) 0001", "city": "Rome"},
        *[{"accounting_email": "none", "phone": "123456"}] * 2,
    ]
    columns = (
        "customer_id",
        "city",
        "notes",
        "members",
        "moved_projects",
        "moved_invoices",
    )
    projects = [{"customer_id": customer_id} for customer_id in (1, 2, 3, 9)]
    assert result_of(
        customers.consolidate_customers,
        *columns,
        customer_master=records,
        projects=projects,
    ) == [
        (1, "Oslo", "", 3, 2, 0),
        (4, None, None, 1, 0, 0),
        (5, None, None, 1, 0, 0),
    ]


def test_hot_keys_reports_values_in_at_least_one_percent_of_rows(result_of):
    stations = ["North", "NORTH ", "north", *[""] * 5, *map(str, range(292))]
    actual = result_of(
        profiles.hot_keys, fill_ups=[{"station": station} for station in stations]
    )
    assert actual == [("fill_ups", "", 5), ("fill_ups", "north", 3)]
