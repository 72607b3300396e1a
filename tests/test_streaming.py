"""Streams that are stopped at the worst moment, and streams whose input keeps arriving."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keelbook.catalog import BUSINESS
from keelbook.catalog.business import LOAN_TRANSACTIONS
from keelbook.jobs import streams
from keelbook.jobs.sql import plain_sql
from keelbook.sources.location import Location
from keelbook.sources.outputs import open_output
from keelbook.streaming import feeds, sinks
from keelbook.streaming.feeds import read_folder_stream
from keelbook.streaming.fleet import generate_maintenance_alerts
from keelbook.streaming.hours import invoiced_time
from keelbook.streaming.keys import make_batch_key_filter
from keelbook.streaming.loans import maintain_running_balances
from keelbook.streaming.sinks import BatchTable, keep_latest_by
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_table_df,
    collect_sorted_rows,
    create_df_from_tuples,
)


def test_a_back_dated_row_rewrites_only_the_balances_after_it(spark, tmp_path, out):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = read_folder_stream(Location(spark, str(inbox)), LOAN_TRANSACTIONS)
    balances = maintain_running_balances(stream, open_output(spark, out, "balances"))

    def deliver(*days: int) -> list[tuple]:
        rows = [
            {"transaction_id": day, "posted_at": f"2020-01-0{day}", "credit": 10**day}
            for day in days
        ]
        pq.write_table(
            create_arrow_table(LOAN_TRANSACTIONS, rows), inbox / f"{days[0]}.parquet"
        )
        return collect_sorted_rows(balances.catch_up(), "entry_no", "balance")

    assert deliver(1, 3) == [(1, 10), (2, 1010)]
    assert deliver(2) == [(1, 10), (2, 110), (3, 1110)]
    assert collect_sorted_rows(
        balances.table.versions().where("_batch = 1"), "transaction_id"
    ) == [(2,), (3,)]
    assert deliver(4)[-1] == (4, 11110)


def test_an_aggregate_keeps_its_state_on_disk_and_across_full_copies(
    spark, odd_source, out, monkeypatch
):
    monkeypatch.setattr(sinks, "BatchTable", partial(BatchTable, changes_per_copy=1))
    weekly = streams.stream_weekly_hours(spark, odd_source, out, batches=4)
    assert_matches_sql(weekly, plain_sql("stream_weekly_hours"), odd_source)
    assert all("-full.parquet" in path for path in weekly.inputFiles())
    assert list(Path(out, "progress", "state").rglob("*.changelog"))
    assert not any(spark.conf.get(name, None) for name in sinks.STATE_SETTINGS)


def test_readers_start_at_the_newest_full_copy(spark, out):
    table = BatchTable(
        open_output(spark, out, "table"),
        "key int, value int",
        keep_latest_by("key"),
        changes_per_copy=2,
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.add(
            batch_id,
            create_df_from_tuples(
                spark, [(9, batch_id), (batch_id, 0)], "key int, value int"
            ),
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (2, 0), (3, 0), (9, 3)]
    assert collect_sorted_rows(table.read(before_batch=2)) == [(0, 0), (1, 0), (9, 1)]
    assert collect_sorted_rows(table.versions().where("key = 9"), "value") == [
        (2,),
        (3,),
    ]


class Inbox:
    """A folder in which rows of one table arrive."""

    def __init__(self, spark, parent: Path, table: str) -> None:
        self._folder = parent / table
        self._spec = BUSINESS[table]
        self._folder.mkdir()
        self.stream = read_folder_stream(Location(spark, str(self._folder)), self._spec)

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            create_arrow_table(self._spec, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


def count_rows_written(out: str, batch_id: int) -> dict[str, int]:
    return {
        part.parent.name: pq.read_table(part).num_rows
        for part in Path(out).glob(f"*/{batch_id:010d}-*")
    }


def test_a_small_batch_of_logs_or_invoices_writes_only_the_rows_that_it_affects(
    spark, tmp_path, out
):
    logs = Inbox(spark, tmp_path, "time_logs")
    invoices = Inbox(spark, tmp_path, "invoices")
    billed = invoiced_time(
        logs.stream,
        invoices.stream,
        create_table_df(spark, "projects"),
        open_output(spark, out, "billed"),
    )
    logs.deliver([{"invoice_id": number // 2 + 1} for number in range(1000)])
    invoices.deliver([{}] * 300)
    assert billed.catch_up().count() == 600
    invoices.deliver([{"invoice_id": 400}])
    assert billed.catch_up().count() == 602
    logs.deliver(
        [
            {"time_log_id": 2000, "invoice_id": 400},
            {"time_log_id": 2001, "invoice_id": 401},
        ]
    )
    assert billed.catch_up().count() == 603
    assert [count_rows_written(out, batch_id) for batch_id in (1, 2)] == [
        {"known_invoices": 1, "invoiced_time": 2, "waiting_logs": 0},
        {"known_invoices": 0, "invoiced_time": 1, "waiting_logs": 1},
    ]


def test_a_small_batch_of_fill_ups_writes_only_the_alerts_that_it_moves(
    spark, tmp_path, out
):
    fill_ups = Inbox(spark, tmp_path, "fill_ups")
    items = [
        {"row_source": "MaintenanceSchedules", "car_id": car, "miles": 1}
        for car in range(1, 501)
    ]
    alerts = generate_maintenance_alerts(
        fill_ups.stream,
        create_table_df(spark, "car_records", items),
        open_output(spark, out, "alerts"),
    )
    fill_ups.deliver([{"car_id": car} for car in range(1, 501)])
    alerts.catch_up()
    earlier = {"car_id": 7, "filled_at": "2019-01-01"}
    later = {"car_id": 8, "filled_at": "2021-01-01"}
    fill_ups.deliver([{**earlier, "fill_up_id": 900}, {**later, "fill_up_id": 901}])
    assert collect_sorted_rows(
        alerts.catch_up().where("car_id IN (7, 8)"), "car_id", "fill_up_id"
    ) == [(7, 900), (8, 8)]
    assert [count_rows_written(out, batch_id) for batch_id in (0, 1)] == [
        {"alerts": 500},
        {"alerts": 1},
    ]


def test_the_keys_of_a_batch_reach_the_scan_as_narrow_ranges(spark, tmp_path, capsys):
    spark.range(10_000).write.parquet(str(tmp_path / "table"))
    batch = create_df_from_tuples(
        spark, [(None,), (3,), (9_990,), (9_995,)], "id bigint"
    )
    touched = make_batch_key_filter(batch, "id")(
        spark.read.parquet(str(tmp_path / "table"))
    )
    touched.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,9990),LessThanOrEqual(id,9995))"
        in capsys.readouterr().out
    )
    assert collect_sorted_rows(touched) == [(3,), (9_990,), (9_995,)]


def test_a_large_backfill_gets_more_batches(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES_PER_CORE", 1)
    create_table_df(spark, "time_logs", [{}] * 40).repartition(4).write.parquet(
        str(tmp_path / "db/time_logs.parquet")
    )
    streams.stream_weekly_hours(spark, str(tmp_path / "db"), out, batches=1)
    assert len(list(Path(out, "progress", "commits").glob("[0-9]"))) == 4
