"""Car cost, mileage and maintenance reports. Most are derived from `ledger`, which contains every expense."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, year

from keelbook.catalog.business import CAR_RECORDS, FILL_UPS, MILES_TYPE
from keelbook.functions.numbers import MONEY_TOTAL_TYPE, percent_text_sql
from keelbook.functions.text import normalize_text
from keelbook.operators.ordered import (
    MergeableAggregate,
    number_rows,
    with_running_totals,
)
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

PAYMENT_SOURCES = ("Payments", "InsurancePayments")
SERVICE_SOURCES = ("OilChanges", "OtherServices", "Tires")
SCHEDULES = "MaintenanceSchedules"

# Maps each ledger source to its report column.
COST_COLUMNS = {
    "FillUps": "fill_ups",
    "InsurancePayments": "insurance_payments",
    "Payments": "payments",
    "OilChanges": "oil_changes",
    "OtherServices": "other_services",
    "Tires": "tires",
}

# Only costs after this cutoff can be claimed as business expenses.
CLAIMABLE_AFTER = datetime(2015, 3, 16)
ODOMETER_LEAP_MILES = 5_000
MIN_MILES_PER_DAY = 0.01


def filter_master_list(master_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of one master list: `Drivers`, `Stations` or `Terms`."""
    return master_lists.where(col("list_name") == list_name)


def filter_car_records(car_records: DataFrame, *sources: str) -> DataFrame:
    """Filter car records to the given sources and add their computed columns."""
    return CAR_RECORDS.derive(car_records.where(col("row_source").isin(*sources)))


def open_schedules(car_records: DataFrame) -> DataFrame:
    """Return the `schedule_id`, `car_id` and `scheduled_miles` of maintenance items not yet completed."""
    schedules = car_records.where(
        (col("row_source") == SCHEDULES) & col("completed_on").isNull()
    )
    return schedules.selectExpr(
        "row_id AS schedule_id", "car_id", "miles AS scheduled_miles"
    )


def fuel_ledger(fill_ups: DataFrame) -> DataFrame:
    """Convert fill-ups to ledger entries."""
    return FILL_UPS.derive(fill_ups).selectExpr(
        "fill_up_id AS row_id",
        "'FillUps' AS row_source",
        "car_id",
        "filled_at AS spent_at",
        "extended_cost AS amount",
        "total_miles",
    )


def ledger(fill_ups: DataFrame, car_records: DataFrame) -> DataFrame:
    """Return one entry per fill-up and per dated payment or service. Payments have no odometer reading."""
    is_payment = col("row_source").isin(*PAYMENT_SOURCES)
    records = filter_car_records(car_records, *PAYMENT_SOURCES, *SERVICE_SOURCES).where(
        "recorded_at IS NOT NULL"
    )
    entries = records.select(
        "row_id",
        "row_source",
        "car_id",
        col("recorded_at").alias("spent_at"),
        when(is_payment, col("amount")).otherwise(col("extended_cost")).alias("amount"),
        when(~is_payment, col("miles")).alias("total_miles"),
    )
    return fuel_ledger(fill_ups).unionByName(entries)


def with_month(entries: DataFrame) -> DataFrame:
    """Add `year` and `month` columns derived from `spent_at` to ledger entries."""
    return entries.selectExpr("*", "year(spent_at) AS year", "month(spent_at) AS month")


def total_miles(entries: DataFrame) -> DataFrame:
    """Return each car's highest odometer reading, or null for a car that has only payments."""
    return entries.groupBy("car_id").agg(F.max("total_miles").alias("total_miles"))


def cost_rollup(entries: DataFrame) -> DataFrame:
    """Roll up costs per car and month, with subtotals per year and per car but no grand total."""
    monthly_costs = (
        with_month(entries)
        .groupBy("car_id", "year", "month")
        .agg(F.sum("amount").alias("amount"))
    )
    grouping_sets = [["car_id", "year", "month"], ["car_id", "year"], ["car_id"]]
    return monthly_costs.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount")
    )


def costs_by_source(entries: DataFrame) -> DataFrame:
    """Pivot each car's unrounded lifetime costs by source, defaulting to 0, and add `total_cost`."""
    amount_exprs = {
        name: f"if(row_source = '{source}', amount, NULL)"
        for source, name in COST_COLUMNS.items()
    }
    sum_exprs = [
        expr(f"coalesce(sum({amount}), 0) AS {name}")
        for name, amount in {**amount_exprs, "total_cost": "amount"}.items()
    ]
    return entries.groupBy("car_id").agg(*sum_exprs)


def costs_per_car(entries: DataFrame) -> DataFrame:
    """Return `costs_by_source` rounded to two decimal places.

    The total is rounded independently, so it can differ from the sum of the rounded columns.
    """
    rounded_exprs = (
        f"try_cast({name} AS decimal(12,2)) AS {name}"
        for name in (*COST_COLUMNS.values(), "total_cost")
    )
    return costs_by_source(entries).selectExpr("car_id", *rounded_exprs)


def yearly_costs(entries: DataFrame, cars: DataFrame) -> DataFrame:
    """Return each car's cost and odometer reading per calendar year, with year-over-year differences.

    If the previous year has no reading, mileage is measured from the odometer at purchase. Cost per mile
    divides by the lifetime odometer reading, not by the miles driven that year.
    """
    previous_year_window = (
        Window.partitionBy("car_id").orderBy("year").rangeBetween(-1, -1)
    )
    yearly_totals = (
        with_month(entries)
        .groupBy("car_id", "year")
        .agg(F.sum("amount").alias("cost"), F.max("total_miles").alias("total_miles"))
        .withColumns(
            {
                "last_cost": F.max("cost").over(previous_year_window),
                "last_miles": F.max("total_miles").over(previous_year_window),
            }
        )
    )
    return yearly_totals.join(
        cars.select("car_id", "starting_miles"), "car_id", "left"
    ).selectExpr(
        "car_id",
        "year",
        f"CAST(cost AS {MONEY_TOTAL_TYPE}) AS yearly_cost",
        "total_miles",
        "total_miles - coalesce(last_miles, starting_miles) AS miles_this_year",
        f"CAST(cost - coalesce(last_cost, 0) AS {MONEY_TOTAL_TYPE}) AS cost_difference_year",
        "try_divide(double(cost), double(total_miles)) AS cost_per_mile",
    )


def claimable_costs(
    entries: DataFrame, cutoff: datetime = CLAIMABLE_AFTER
) -> DataFrame:
    """Return the `cost` and odometer range (`total_miles`) per car and year for entries strictly after `cutoff`."""
    claimable = entries.where(f"spent_at > TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'")
    miles_driven = F.max("total_miles") - F.min("total_miles")
    cost = F.sum("amount").cast(MONEY_TOTAL_TYPE)
    return (
        with_month(claimable)
        .groupBy("car_id", "year")
        .agg(cost.alias("cost"), miles_driven.alias("total_miles"))
    )


def business_use(
    time_logs: DataFrame, entries: DataFrame, cutoff: datetime = CLAIMABLE_AFTER
) -> DataFrame:
    """Compute the percentage of each car's yearly mileage logged for work, and prorate its costs accordingly.

    The cutoff does not apply to the time logs, so the percentage can exceed 100%.
    """
    logged_miles = (
        time_logs.where("car_id IS NOT NULL AND miles IS NOT NULL")
        .groupBy("car_id", year("work_date").alias("year"))
        .agg(F.sum("miles").alias("logged_miles"))
    )
    return logged_miles.join(
        claimable_costs(entries, cutoff), ["car_id", "year"]
    ).selectExpr(
        "car_id",
        "year",
        "cost",
        "logged_miles",
        "total_miles",
        f"{percent_text_sql('try_divide(100 * logged_miles, total_miles)')} AS percent_business",
        "try_divide(cost * logged_miles, total_miles) AS expense",
    )


def maintenance_due(
    car_records: DataFrame, entries: DataFrame, cars: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return each maintenance item with its car, driver and miles until due (negative if overdue)."""
    cars_with_drivers = lookup(
        cars.drop("notes").join(total_miles(entries), "car_id", "left"),
        drivers.selectExpr("entry_id AS driver_id", "entry_name AS driver"),
        ["driver_id"],
        "inner",
    )
    return lookup(
        filter_car_records(car_records, SCHEDULES),
        cars_with_drivers,
        ["car_id"],
        "inner",
    ).selectExpr(
        "driver_id",
        "car_id",
        "row_id AS schedule_id",
        "driver",
        "make",
        "model_name",
        "sub_model",
        f"CAST(coalesce(total_miles, starting_miles) AS {MILES_TYPE}) AS total_miles",
        "miles AS scheduled_miles",
        "if(is_complete, NULL, miles - coalesce(total_miles, starting_miles)) AS due_in",
        "work_item",
        "completed_on",
        "is_complete",
    )


def maintenance_forecast(fill_ups: DataFrame, car_records: DataFrame) -> DataFrame:
    """Forecast the days from each car's latest reading until its open maintenance items are due.

    Daily mileage is estimated by least-squares regression on the odometer readings.
    """
    mileage_trends = (
        fill_ups.where("total_miles > 0")
        .withColumn("day", expr("unix_date(date(filled_at))"))
        .groupBy("car_id")
        .agg(
            count("*").alias("readings"),
            # For single-day data, merging partial aggregates can leave a tiny variance and so a spurious slope.
            expr(
                "if(min(day) < max(day), regr_slope(total_miles, day), NULL) AS miles_per_day"
            ),
            expr("max_by(total_miles, struct(filled_at, fill_up_id)) AS last_miles"),
        )
    )
    days_until_due_sql = "(scheduled_miles - last_miles) / miles_per_day"
    return lookup(open_schedules(car_records), mileage_trends, ["car_id"]).selectExpr(
        "schedule_id",
        "car_id",
        "coalesce(readings, 0) AS readings",
        "miles_per_day",
        "last_miles",
        f"if(miles_per_day >= {MIN_MILES_PER_DAY}D, {days_until_due_sql}, NULL) AS days_until_due",
    )


def find_first_due_fill_ups(schedules: DataFrame, fill_ups: DataFrame) -> DataFrame:
    """Find the earliest fill-up at or above the scheduled mileage for each row of `open_schedules`.

    Joining schedules to fill-ups would produce a Cartesian product per car. Instead, both are unioned and
    sorted by descending mileage, so the qualifying fill-ups are exactly those preceding each schedule.
    """
    readings = fill_ups.selectExpr(
        "car_id",
        "-total_miles AS falling_miles",
        "0 AS kind",
        "fill_up_id AS id",
        "struct(filled_at, fill_up_id, total_miles) AS fill_up",
    )
    thresholds = schedules.where("scheduled_miles IS NOT NULL").selectExpr(
        "car_id", "-scheduled_miles AS falling_miles", "1 AS kind", "schedule_id AS id"
    )
    combined = readings.unionByName(thresholds, allowMissingColumns=True)
    with_earliest = with_running_totals(
        combined,
        ["car_id"],
        ["falling_miles", "kind", "id"],
        {"earliest": MergeableAggregate(F.min, "fill_up")},
    )
    return with_earliest.where("kind = 1 AND earliest IS NOT NULL").selectExpr(
        "id AS schedule_id",
        "car_id",
        "-falling_miles AS scheduled_miles",
        "earliest.fill_up_id",
        "earliest.filled_at",
        "earliest.total_miles",
    )


def fillup_locations(
    fill_ups: DataFrame, cars: DataFrame, stations: DataFrame
) -> DataFrame:
    """Enrich fill-ups with car and station details and number the rows chronologically.

    A fill-up appears once per station with a matching name, or once with a null address if none matches.
    """
    addresses = stations.select(
        normalize_text("entry_name").alias("station_key"),
        "entry_id",
        "entry_name",
        "address1",
        "city",
        "state_name",
        "zip_code",
    )
    with_cars = fill_ups.join(cars.drop("notes"), "car_id").withColumn(
        "station_key", normalize_text("station")
    )
    with_locations = with_cars.join(addresses, "station_key", "left").selectExpr(
        "entry_id AS station_id",
        "fill_up_id",
        "car_id",
        "driver_id",
        "coalesce(entry_name, station) AS station",
        "address1",
        "city",
        "state_name",
        "zip_code",
        "tank_miles",
        "filled_at",
        "model_year",
        "make",
        "model_name",
    )
    return number_rows(
        materialize(with_locations),
        ["filled_at", "fill_up_id", "station_id"],
        "order_number",
    )


def odometer_audit(
    entries: DataFrame, max_increase_miles: int = ODOMETER_LEAP_MILES
) -> DataFrame:
    """Return anomalous odometer readings.

    A reading is flagged `backwards` if it is below the car's previous reading, or `leap` if it exceeds
    that reading by more than `max_increase_miles`.
    """
    readings = entries.where("total_miles IS NOT NULL").selectExpr(
        "row_source",
        "row_id",
        "car_id",
        "spent_at AS read_at",
        "total_miles AS odometer",
    )
    # The sort key starts with these two columns, so their max over the preceding rows is the previous reading.
    previous_reading_agg = {
        "previous": MergeableAggregate(F.max, struct("read_at", "odometer"))
    }
    order_by = ["read_at", "odometer", "row_source", "row_id"]
    return (
        with_running_totals(
            readings, ["car_id"], order_by, previous_reading_agg, include_current=False
        )
        .select(
            *readings.columns,
            col("previous.read_at").alias("previous_at"),
            col("previous.odometer").alias("previous_odometer"),
            _odometer_issue(
                col("odometer") - col("previous.odometer"), max_increase_miles
            ).alias("issue"),
        )
        .where("issue IS NOT NULL")
    )


def _odometer_issue(delta_miles: Column, max_increase_miles: int) -> Column:
    return when(delta_miles < 0, "backwards").when(
        delta_miles > max_increase_miles, "leap"
    )
