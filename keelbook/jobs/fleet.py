"""Reports on car costs, mileage and maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog.business import CAR_RECORDS, FILL_UPS
from keelbook.plans import fleet, stations
from keelbook.sources.tables import read_table, read_tables


def fuel_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cost and fuel economy of each fill-up."""
    fill_ups = FILL_UPS.derive(read_table(spark, source, FILL_UPS))
    return fill_ups.select(
        "fill_up_id",
        "car_id",
        "filled_at",
        "gallons",
        "extended_cost",
        "miles_per_gallon",
    )


def oil_change_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cost of each oil change including tax, treating missing cost components as zero."""
    oil_changes = fleet.filter_car_records(
        read_table(spark, source, CAR_RECORDS), "OilChanges"
    )
    return oil_changes.selectExpr(
        "row_id AS oil_change_id", "car_id", "recorded_at", "shop", "extended_cost"
    )


def service_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cost of each `OtherServices` record including tax."""
    services = fleet.filter_car_records(
        read_table(spark, source, CAR_RECORDS), "OtherServices"
    )
    return services.selectExpr(
        "row_id AS service_id", "car_id", "recorded_at", "work_item", "extended_cost"
    )


def tire_warranty(spark: SparkSession, source: str) -> DataFrame:
    """Compute each tire purchase's cost, and the date and odometer reading at which its warranty expires."""
    tires = fleet.filter_car_records(read_table(spark, source, CAR_RECORDS), "Tires")
    return tires.selectExpr(
        "row_id AS tire_id",
        "car_id",
        "recorded_at",
        "expire_date",
        "expire_miles",
        "extended_cost",
    )


def combined_costs(spark: SparkSession, source: str) -> DataFrame:
    """Combine fuel, services, tires, payments and insurance into one cost ledger."""
    return fleet.ledger(*read_tables(spark, source, "fill_ups", "car_records"))


def total_miles(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum recorded odometer reading for each car."""
    return fleet.total_miles(combined_costs(spark, source))


def cost_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each car's costs by month, with subtotals per year and per car."""
    return fleet.cost_rollup(combined_costs(spark, source))


def costs_per_car(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each car's lifetime costs into one column per cost type, plus a total."""
    return fleet.costs_per_car(combined_costs(spark, source))


def yearly_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute cost, odometer reading, miles driven, change in cost and cost per mile for each car and year."""
    fill_ups, records, cars = read_tables(
        spark, source, "fill_ups", "car_records", "cars"
    )
    return fleet.yearly_costs(fleet.ledger(fill_ups, records), cars)


def business_use(
    spark: SparkSession, source: str, *, after: datetime = fleet.CLAIMABLE_AFTER
) -> DataFrame:
    """Compute each car's yearly share of business miles and the corresponding claimable cost."""
    fill_ups, records, logs = read_tables(
        spark, source, "fill_ups", "car_records", "time_logs"
    )
    return fleet.business_use(logs, fleet.ledger(fill_ups, records), after)


def maintenance_due(spark: SparkSession, source: str) -> DataFrame:
    """List each maintenance item with its driver, car and remaining miles until it is due."""
    fill_ups, records, cars, master_lists = read_tables(
        spark, source, "fill_ups", "car_records", "cars", "master_lists"
    )
    return fleet.maintenance_due(
        records,
        fleet.ledger(fill_ups, records),
        cars,
        fleet.filter_master_list(master_lists, "Drivers"),
    )


def maintenance_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the days until each open maintenance item is due, based on the car's typical mileage."""
    return fleet.maintenance_forecast(
        *read_tables(spark, source, "fill_ups", "car_records")
    )


def fillup_locations(spark: SparkSession, source: str) -> DataFrame:
    """List each fill-up with its car and station address, numbered chronologically."""
    fill_ups, cars, master_lists = read_tables(
        spark, source, "fill_ups", "cars", "master_lists"
    )
    return fleet.fillup_locations(
        fill_ups, cars, fleet.filter_master_list(master_lists, "Stations")
    )


def match_station_names(spark: SparkSession, source: str) -> DataFrame:
    """Suggest known stations for manually entered station names that have no match."""
    fill_ups, master_lists = read_tables(spark, source, "fill_ups", "master_lists")
    return stations.match_station_names(
        fill_ups, fleet.filter_master_list(master_lists, "Stations")
    )


def odometer_audit(
    spark: SparkSession, source: str, *, leap_miles: int = fleet.ODOMETER_LEAP_MILES
) -> DataFrame:
    """Find odometer readings that decrease or jump abnormally, which distorts the mileage reports."""
    return fleet.odometer_audit(combined_costs(spark, source), leap_miles)
