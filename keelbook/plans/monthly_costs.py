"""Monthly cost totals per car that can be updated incrementally without rescanning the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelbook.functions.numbers import MONEY_TOTAL_TYPE
from keelbook.plans.fleet import with_month

MONTH_KEY = ("car_id", "year", "month")


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Aggregate by car and month: total `amount`, row count (`entries`) and non-null amount count (`priced`)."""
    return _aggregate_deltas(_signed_deltas(entries, 1))


def update_monthly_totals(
    totals_df: DataFrame, retracted_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Apply retracted and added ledger entries to `monthly_totals`, dropping months with no remaining entries."""
    return _aggregate_deltas(
        totals_df.unionByName(_signed_deltas(retracted_df, -1)).unionByName(
            _signed_deltas(added_df, 1)
        )
    )


def compare_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare old and new amounts and entry counts for every car and month in either input."""
    return (
        before_df.alias("old")
        .join(after_df.alias("new"), list(MONTH_KEY), "full_outer")
        .selectExpr(
            *MONTH_KEY,
            "old.amount AS old_amount",
            "new.amount AS new_amount",
            "coalesce(old.entries, 0) AS old_entries",
            "coalesce(new.entries, 0) AS new_entries",
            "NOT (old.amount <=> new.amount AND old.entries <=> new.entries) AS changed",
        )
    )


def _signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return with_month(entries).selectExpr(
        *MONTH_KEY,
        f"{sign} * amount AS amount",
        f"{sign}L AS entries",
        f"if(amount IS NULL, 0L, {sign}L) AS priced",
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    # When a month's last priced entry is retracted, its amount reverts to NULL rather than zero.
    amount_agg = expr(
        f"CAST(if(sum(priced) > 0, sum(amount), NULL) AS {MONEY_TOTAL_TYPE}) AS amount"
    )
    count_aggs = (F.sum(name).alias(name) for name in ("entries", "priced"))
    return (
        deltas_df.groupBy(*MONTH_KEY).agg(amount_agg, *count_aggs).where("entries > 0")
    )
