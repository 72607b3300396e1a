"""Detect changes between snapshots and incrementally update stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook.catalog import BUSINESS, Catalog
from keelbook.catalog.business import FILL_UPS
from keelbook.operators import history
from keelbook.operators.relational import override_union
from keelbook.plans import monthly_costs
from keelbook.plans.fleet import fuel_ledger, ledger
from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder, VersionedOutput, open_output
from keelbook.sources.scratch import ScratchFolder, materialize
from keelbook.sources.snapshot_files import INBOX_SNAPSHOT, open_snapshots
from keelbook.sources.snapshot_rows import (
    list_readable_snapshots,
    get_source_rows,
    get_source_rows_by_snapshot,
    read_typed_objects,
)
from keelbook.sources.tables import read_tables


def snapshot_diff(
    spark: SparkSession,
    source: str,
    *,
    table: str = "customer_master",
    catalog: Catalog = BUSINESS
) -> DataFrame:
    """List every row added or removed and every value changed between successive snapshots of a table."""
    spec = catalog[table]
    files = open_snapshots(spark, source, catalog=catalog).without_inbox()
    objects = materialize(read_typed_objects(files, spec))
    return history.snapshot_diff(
        get_source_rows_by_snapshot(objects, spec),
        spec,
        list_readable_snapshots(objects),
    )


def customer_history(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with validity ranges from successive customer snapshots.

    The first run builds the history in one pass. Later runs with the same `out` read only the newer
    snapshots and apply them one at a time.
    """
    spec = BUSINESS["customer_master"]
    versions = VersionedOutput(
        open_output(spark, out, "customer_history", source) / "versions"
    )
    files = open_snapshots(spark, source).after(
        versions.latest_number(default=INBOX_SNAPSHOT)
    )

    def publish_history(snapshot: int, rows: DataFrame) -> None:
        versions.publish(
            snapshot, lambda version: version.publish_table("history", rows)
        )

    with cached(read_typed_objects(files, spec)) as objects:
        snapshots = list_readable_snapshots(objects)
        rows = get_source_rows_by_snapshot(objects, spec)
        if not versions.numbers():
            publish_history(
                max(snapshots, default=INBOX_SNAPSHOT),
                history.build_history(rows, spec, snapshots),
            )
        else:
            for snapshot in snapshots:
                snapshot_rows = rows.where(col("snapshot_no") == snapshot)
                publish_history(
                    snapshot,
                    history.extend_history(
                        versions.latest().table("history"),
                        snapshot_rows,
                        spec,
                        snapshot,
                    ),
                )
    return versions.latest().table("history")


def refresh_monthly_costs(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Store monthly car costs, apply fill-up corrections from the inbox, and compare the initial and latest totals.

    Only the first run aggregates the full ledger. Each version records the corrections it includes, so later
    runs with the same `out` apply only new corrections and write nothing if there are none.
    """
    versions = VersionedOutput(
        open_output(spark, out, "refresh_monthly_costs", source) / "versions"
    )
    fill_ups, records = read_tables(spark, source, "fill_ups", "car_records")
    initial_totals = monthly_costs.monthly_totals(ledger(fill_ups, records))
    versions.publish(0, lambda version: version.publish_table("totals", initial_totals))
    current = versions.latest()
    version_number = versions.latest_number()

    files = open_snapshots(spark, source, snapshot=INBOX_SNAPSHOT)
    applied = (
        current.table("corrections")
        if version_number
        else fuel_ledger(fill_ups).limit(0)
    )
    with ScratchFolder(spark) as scratch:
        pending = scratch.save(
            fuel_ledger(
                get_source_rows(read_typed_objects(files, FILL_UPS), FILL_UPS)
            ).subtract(applied)
        )

        def write_version(version: OutputFolder) -> None:
            replaced = _apply_corrections(fuel_ledger(fill_ups), applied).join(
                pending, "row_id", "left_semi"
            )
            version.publish_table(
                "totals",
                monthly_costs.update_monthly_totals(
                    current.table("totals"), replaced, pending
                ),
            )
            version.publish_table("corrections", _apply_corrections(applied, pending))

        if not pending.isEmpty():
            versions.publish(version_number + 1, write_version)
    return monthly_costs.compare_totals(
        versions[0].table("totals"), versions.latest().table("totals")
    )


def _apply_corrections(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    return override_union(entries, corrections, ["row_id"]).drop("origin")
