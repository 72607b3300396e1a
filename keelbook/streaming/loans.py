"""Running loan balances over a stream of transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from keelbook.functions.numbers import LOAN_TOTAL_TYPE
from keelbook.operators.ordered import MergeableAggregate, with_running_totals
from keelbook.operators.relational import lookup
from keelbook.plans.loans import ACCOUNT_KEY, POSTING_ORDER, postings
from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder
from keelbook.streaming.sinks import BatchTable, MaintainedTable, keep_latest_by

ENTRY_SCHEMA = (
    "transaction_id bigint, customer_id bigint, currency string, posted_at timestamp_ntz, "
    f"net {LOAN_TOTAL_TYPE}, entry_no bigint, balance {LOAN_TOTAL_TYPE}"
)
ACCOUNT_TOTAL_SCHEMA = (
    f"customer_id bigint, currency string, entries bigint, net {LOAN_TOTAL_TYPE}"
)


def maintain_running_balances(
    transactions: DataFrame, output: OutputFolder
) -> MaintainedTable:
    """Maintain each transaction's sequence number and running balance within its account.

    A batch recomputes an account only from its earliest new posting onward. The opening balance is derived from
    the account's stored total, so older history is not read, and no account has to fit into one task.
    """
    balances = BatchTable(
        output / "balances", ENTRY_SCHEMA, keep_latest_by("transaction_id")
    )
    accounts = BatchTable(
        output / "accounts", ACCOUNT_TOTAL_SCHEMA, _aggregate_by_account
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("entries", lit(1).cast("bigint"))
        ) as new_postings:
            with cached(
                _get_rows_to_recompute(
                    new_postings,
                    balances.versions(batch_id),
                    accounts.versions(batch_id),
                )
            ) as affected_df:
                aggregates = {
                    "entry_no": MergeableAggregate(F.sum, "entries"),
                    "balance": MergeableAggregate(F.sum, "net"),
                }
                updated_df = with_running_totals(
                    affected_df, ACCOUNT_KEY, POSTING_ORDER, aggregates
                )
                balances.add(
                    batch_id,
                    updated_df.where("transaction_id IS NOT NULL").drop("entries"),
                )
            accounts.add(batch_id, _aggregate_by_account(new_postings))

    return MaintainedTable(postings(transactions), process_batch, balances, output)


def _aggregate_by_account(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ACCOUNT_KEY).agg(
        F.sum("entries").alias("entries"),
        F.sum("net").cast(LOAN_TOTAL_TYPE).alias("net"),
    )


def _get_rows_to_recompute(
    new_postings: DataFrame, existing_postings: DataFrame, account_totals: DataFrame
) -> DataFrame:
    """Return the new postings, the existing ones that they invalidate, and an opening balance row per account.

    An opening balance row has a null timestamp and id, so it sorts first in its account.
    """
    sort_key = struct(*POSTING_ORDER)
    affected_accounts = new_postings.groupBy(*ACCOUNT_KEY).agg(
        F.min(sort_key).alias("earliest_new")
    )
    # Use the batch's earliest timestamp as a literal, so that the scan can skip the files of older history.
    min_posted_at = lit(
        new_postings.agg(F.min("posted_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    stale_postings = (
        lookup(
            existing_postings.where(col("posted_at") >= min_posted_at),
            affected_accounts,
            ACCOUNT_KEY,
            "inner",
        )
        .where(sort_key > col("earliest_new"))
        .selectExpr(*ACCOUNT_KEY, *POSTING_ORDER, "net", "1L AS entries")
        .distinct()
    )
    previous_totals = lookup(
        account_totals, affected_accounts, ACCOUNT_KEY, "left_semi"
    ).select(*ACCOUNT_KEY, "entries", "net")
    opening_balances = _aggregate_by_account(
        previous_totals.union(
            stale_postings.selectExpr(*ACCOUNT_KEY, "-entries", "-net")
        )
    )
    return new_postings.unionByName(stale_postings).unionByName(
        opening_balances, allowMissingColumns=True
    )
