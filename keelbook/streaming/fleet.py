"""Streaming jobs over fill-ups and car records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from keelbook.catalog.business import FILL_UPS, MILES_TYPE
from keelbook.functions.numbers import MONEY_TOTAL_TYPE
from keelbook.plans.fleet import (
    find_first_due_fill_ups,
    ledger,
    open_schedules,
    with_month,
)
from keelbook.plans.monthly_costs import MONTH_KEY
from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder
from keelbook.streaming.keys import cluster_by_key, make_batch_key_filter
from keelbook.streaming.sinks import (
    BATCH_ID,
    BatchTable,
    MaintainedTable,
    maintain_aggregate,
    keep_latest_by,
)

# Deduplication key: fill-ups that match on these columns are the same purchase.
PURCHASE_KEY = ("car_id", "filled_at", "cost_per_gallon", "gallons", "total_miles")

ALERT_SCHEMA = (
    f"schedule_id bigint, car_id bigint, scheduled_miles {MILES_TYPE}, "
    f"fill_up_id bigint, filled_at timestamp_ntz, total_miles {MILES_TYPE}"
)


def maintain_monthly_costs(
    fill_ups: DataFrame, car_records: DataFrame, output: OutputFolder
) -> MaintainedTable:
    """Maintain each car's monthly cost and odometer reading from both input streams."""
    totals = (
        with_month(ledger(fill_ups, car_records))
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("entries"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            expr("sum(if(row_source = 'FillUps', amount, NULL))")
            .cast(MONEY_TOTAL_TYPE)
            .alias("fuel_amount"),
            F.max("total_miles").alias("total_miles"),
        )
    )
    return maintain_aggregate(totals, MONTH_KEY, output, "monthly_costs")


def deduplicate_fill_ups(fill_ups: DataFrame, output: OutputFolder) -> MaintainedTable:
    """Keep the row with the lowest id for each purchase, with the purchase's row count in `copies`.

    `dropDuplicates` would keep whichever duplicate arrives first; an aggregate lets a lower id replace it.
    """
    purchases = fill_ups.groupBy(*PURCHASE_KEY).agg(
        min_by(struct(*fill_ups.drop(*PURCHASE_KEY).columns), "fill_up_id").alias(
            "first"
        ),
        count("*").alias("copies"),
    )
    deduplicated_df = FILL_UPS.derive(
        purchases.select(*PURCHASE_KEY, "first.*", "copies"), "copies"
    ).drop("miles_per_gallon")
    return maintain_aggregate(deduplicated_df, PURCHASE_KEY, output, "fill_ups")


def generate_maintenance_alerts(
    fill_ups: DataFrame, car_records: DataFrame, output: OutputFolder
) -> MaintainedTable:
    """Emit one alert per open schedule in the static `car_records`, with the earliest fill-up that reaches its mileage.

    Each batch reads only the schedules and alerts of its cars, and writes the alerts that are new or moved earlier.
    """
    schedules = output.publish_table(
        "open_items", cluster_by_key(open_schedules(car_records), "car_id")
    )
    alerts = BatchTable(
        output / "alerts",
        ALERT_SCHEMA,
        keep_latest_by("schedule_id"),
        lookup_key="car_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.select("fill_up_id", "car_id", "filled_at", "total_miles")
        ) as readings:
            filter_to_batch_cars = make_batch_key_filter(readings, "car_id")
            new_alerts = find_first_due_fill_ups(
                filter_to_batch_cars(schedules), readings
            )
            candidates = filter_to_batch_cars(alerts.versions(batch_id)).unionByName(
                new_alerts, allowMissingColumns=True
            )
            sort_key = struct("filled_at", "fill_up_id", col(BATCH_ID).isNull())
            earliest_alerts = candidates.groupBy("schedule_id").agg(
                min_by(struct("*"), sort_key).alias("alert")
            )
            alerts.add(
                batch_id,
                earliest_alerts.select("alert.*").where(col(BATCH_ID).isNull()),
            )

    return MaintainedTable(fill_ups, process_batch, alerts, output)
