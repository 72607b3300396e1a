"""Test reports against hand-calculated values to catch bugs shared with the reference SQL."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from keelbook.catalog.business import FILL_UPS
from keelbook.functions.weeks import WorkWeek
from keelbook.functions.worktime import register_worked_hours
from keelbook.plans import fleet, hours, loans
from tests.support import assert_same_rows, create_table_df, collect_sorted_rows

FILL_UP_ROWS = [
    {
        "filled_at": "2015-03-16",
        "gallons": 10,
        "cost_per_gallon": "2.5",
        "tank_miles": 250,
        "total_miles": 10000,
    },
    {
        "filled_at": "2015-03-16 08:00",
        "gallons": "12.345",
        "cost_per_gallon": "2.499",
        "tank_miles": 300,
        "total_miles": 10300,
    },
    {
        "filled_at": "2017-01-05",
        "gallons": 0,
        "cost_per_gallon": 3,
        "total_miles": 20000,
    },
]


def make_car_record(row_source: str, recorded_at: str | None, **values) -> dict:
    return {
        "row_source": row_source,
        "recorded_at": recorded_at,
        "tax_rate": "0.07",
        **values,
    }


RECORD_ROWS = [
    make_car_record(
        "Tires",
        "2015-01-31 10:00",
        quantity=4,
        unit_cost=100,
        miles=9500,
        warranty_months=1,
        warranty_miles=40000,
    ),
    make_car_record(
        "OilChanges", "2015-06-01", oil_cost=20, filter_cost=5, miles=12000
    ),
    make_car_record("OtherServices", "2015-06-15", unit_cost=100, miles=12300),
    make_car_record("Payments", "2017-02-01", amount=300),
    make_car_record("InsurancePayments", "2015-05-01", car_id=2, amount=80),
    make_car_record("InsurancePayments", "2016-05-01", car_id=2, amount=90),
    *(
        make_car_record("MaintenanceSchedules", None, car_id=car_id, miles=15000)
        for car_id in (1, 2, 3)
    ),
]


@pytest.fixture
def records(spark):
    return create_table_df(spark, "car_records", RECORD_ROWS)


@pytest.fixture
def entries(spark, records):
    return fleet.ledger(create_table_df(spark, "fill_ups", FILL_UP_ROWS), records)


@pytest.fixture
def cars(spark):
    return create_table_df(
        spark, "cars", [{"starting_miles": miles} for miles in (9000, 500, 100)]
    )


@pytest.fixture
def logs(spark):
    end_time_by_date = {
        "2016-03-04": "17:00:00",
        "2016-03-07": "15:00:00",
        "2016-03-12": "13:00:00",
    }
    rows = [
        {
            "project_id": project_id,
            "work_date": work_date,
            "start_time": "09:00:00",
            "end_time": end_time,
        }
        for project_id in (1, 2)
        for work_date, end_time in end_time_by_date.items()
    ]
    return create_table_df(spark, "time_logs", rows)


def test_fuel_cost_is_rounded_once_and_zero_gallons_yield_zero_mpg(spark):
    derived_df = FILL_UPS.derive(create_table_df(spark, "fill_ups", FILL_UP_ROWS))
    assert collect_sorted_rows(derived_df, "extended_cost", "miles_per_gallon") == [
        (0, 0),
        (25, 25),
        (D("30.8502"), D("24.3013")),
    ]


def test_warranty_expiry_is_clamped_to_month_end(records):
    tires_df = fleet.filter_car_records(records, "Tires")
    assert collect_sorted_rows(
        tires_df, "expire_date", "expire_miles", "extended_cost"
    ) == [(datetime(2015, 2, 28, 10), 49500, 428)]


def test_total_miles_is_null_for_car_with_only_payments(entries):
    assert collect_sorted_rows(fleet.total_miles(entries)) == [(1, 20000), (2, None)]


def test_cost_rollup_has_subtotals_but_no_grand_total(entries):
    rollup = collect_sorted_rows(fleet.cost_rollup(entries))
    assert len(rollup) == 13
    assert {
        (1, 2015, 3, D("55.8502")),
        (1, 2015, None, D("617.6002")),
        (1, None, None, D("917.6002")),
    } <= set(rollup)


def test_costs_per_car(entries):
    assert collect_sorted_rows(fleet.costs_per_car(entries)) == [
        (1, D("55.85"), 0, 300, D("26.75"), 107, 428, D("917.60")),
        (2, 0, 170, 0, 0, 0, 0, 170),
    ]


def test_yearly_mileage_uses_starting_miles_after_gap_year(entries, cars):
    expected = [
        (1, 2015, D("617.6002"), 12300, 3300, D("617.6002"), 617.6002 / 12300),
        (1, 2017, 300, 20000, 11000, 300, 0.015),
        (2, 2015, 80, None, None, 80, None),
        (2, 2016, 90, None, None, 10, None),
    ]
    assert_same_rows(collect_sorted_rows(fleet.yearly_costs(entries, cars)), expected)


def test_business_use_cutoff_applies_to_costs_but_not_logged_miles(spark, entries):
    trips = [
        {"car_id": 1, "work_date": "2015-02-01", "miles": 100},
        {"car_id": 1, "work_date": "2015-07-01", "miles": 400},
    ]
    business_use_df = fleet.business_use(
        create_table_df(spark, "time_logs", trips), entries
    )
    assert_same_rows(
        collect_sorted_rows(business_use_df),
        [(1, 2015, D("164.6002"), 500.0, 2000, "25%", 41.15005)],
    )


def test_maintenance_due_falls_back_to_starting_miles(spark, records, entries, cars):
    due_df = fleet.maintenance_due(
        records, entries, cars, create_table_df(spark, "master_lists", [{}])
    )
    assert collect_sorted_rows(due_df, "car_id", "due_in") == [
        (1, -5000),
        (2, 14500),
        (3, 14900),
    ]


def test_matched_station_uses_name_from_lookup_table(spark, cars):
    fill_ups_df = create_table_df(
        spark, "fill_ups", [{"station": "NORTH "}, {"station": "South"}]
    )
    locations_df = fleet.fillup_locations(
        fill_ups_df,
        cars,
        create_table_df(spark, "master_lists", [{"entry_name": "North"}]),
    )
    assert collect_sorted_rows(
        locations_df, "order_number", "station", "station_id"
    ) == [(1, "North", 1), (2, "South", None)]


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        (("09:00:00", "12:00:00", "12:30:00", "17:00:00"), 7.5),
        (("09:00:00", None, None, "17:00:00"), 8),
        (("09:00:00", None, None, None), -9),
        (("09:00:00", "12:00:00", None, "17:00:00"), 20),
        (("22:00:00", None, None, "06:00:00"), -16),
        (("09:00:59", None, None, "09:01:00"), 1 / 60),
        (("nine", None, None, "17:00:00"), None),
    ],
)
def test_worked_hours_from_sql(spark, times, expected):
    register_worked_hours(spark)
    arguments = ", ".join(f"'{time}'" if time else "NULL" for time in times)
    assert spark.sql(f"SELECT worked_hours({arguments})").first()[0] == expected


def test_week_one_contains_january_first(spark):
    project_dates = [
        (2, "2016-01-01"),
        (2, "2016-01-03"),
        (2, "2000-12-31"),
        (2, "2022-01-01"),
        (1, "2022-01-01"),
    ]
    weeks_df = hours.compare_week_rules(
        create_table_df(
            spark,
            "time_logs",
            [{"project_id": p, "work_date": day} for p, day in project_dates],
        )
    )
    assert [
        week for _, week in collect_sorted_rows(weeks_df, "time_log_id", "week")
    ] == [1, 2, 54, 1, 0]


def test_shifted_saturday_gets_separate_timesheet_row(logs):
    columns = (
        "row_order",
        "project_id",
        "week",
        "first_of_week",
        "total_hours",
        "friday",
        "saturday",
        "monday",
    )
    assert collect_sorted_rows(hours.time_sheets(logs), *columns) == [
        (1, 1, 10, date(2016, 2, 27), 12, 8, None, None),
        (2, 1, 10, date(2016, 3, 5), 12, None, 4, None),
        (3, 2, 10, date(2016, 2, 28), 8, 8, None, None),
        (4, 1, 11, date(2016, 3, 5), 6, None, None, 6),
        (5, 2, 11, date(2016, 3, 6), 10, None, 4, 6),
    ]


@pytest.mark.parametrize(
    ("aligned", "period_count", "saturday_week"), [(False, 4, 11), (True, 5, 12)]
)
def test_all_time_logs_link_to_periods_under_both_week_rules(
    spark, logs, aligned, period_count, saturday_week
):
    work_week = WorkWeek(aligned=aligned)
    periods_df = hours.register_periods(
        logs, create_table_df(spark, "reported_periods"), work_week
    )
    linked_df = hours.link_time_logs(logs, periods_df, work_week).join(
        periods_df, "period_id"
    )
    assert collect_sorted_rows(periods_df, "period_id") == [
        (period_id,) for period_id in range(1, period_count + 1)
    ]
    assert [
        week for _, week in collect_sorted_rows(linked_df, "time_log_id", "period_week")
    ] == [10, 11, saturday_week, 10, 11, 11]


def test_running_balance_breaks_ties_by_id_and_ignores_currency_case(spark):
    rows = [
        (1, "USD", 100, None),
        (2, "USD", None, 30),
        (2, "USD", 5, 10),
        (3, "EUR", None, 20),
        (4, "usd", None, None),
    ]
    transactions = [
        {
            "posted_at": f"2020-01-0{day}",
            "currency": currency,
            "credit": credit,
            "debit": debit,
        }
        for day, currency, credit, debit in rows
    ]
    balances_df = loans.running_balance(
        create_table_df(spark, "loan_transactions", transactions)
    )
    assert [
        balance
        for _, balance in collect_sorted_rows(balances_df, "transaction_id", "balance")
    ] == [100, 70, 65, -20, 65]
