"""Loan balances. Accounts are keyed by customer and currency, ignoring the currency's case and trailing spaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from keelbook.functions.numbers import LOAN_TOTAL_TYPE
from keelbook.functions.text import normalize_text, normalize_text_sql
from keelbook.operators.graph import find_roots
from keelbook.operators.ordered import MergeableAggregate, with_running_totals
from keelbook.operators.relational import lookup

ACCOUNT_KEY = ("customer_id", "currency")
POSTING_ORDER = ("posted_at", "transaction_id")
NET_AMOUNT = "coalesce(credit, 0) - coalesce(debit, 0)"


def postings(transactions: DataFrame) -> DataFrame:
    """Select each transaction's ID, normalized account key, posting time and `net` amount."""
    return transactions.selectExpr(
        "transaction_id",
        "customer_id",
        f"{normalize_text_sql('currency')} AS currency",
        "posted_at",
        f"{NET_AMOUNT} AS net",
    )


def running_balance(transactions: DataFrame) -> DataFrame:
    """Compute the account's running balance up to and including each transaction."""
    keyed_df = transactions.drop("related_id").withColumn(
        "currency_key", normalize_text("currency")
    )
    balances_df = with_running_totals(
        keyed_df,
        ["customer_id", "currency_key"],
        POSTING_ORDER,
        {"balance": MergeableAggregate(F.sum, expr(NET_AMOUNT))},
    )
    return balances_df.drop("currency_key").withColumn(
        "balance", col("balance").cast(LOAN_TOTAL_TYPE)
    )


def loan_statements(transactions: DataFrame) -> DataFrame:
    """Build monthly statements from each account's first posting to its last, including months with no activity.

    The window runs over monthly aggregates, so even the largest account's partition has at most one row per month.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month")
    active_months_df = (
        transactions.groupBy(
            "customer_id",
            normalize_text("currency").alias("currency"),
            expr("trunc(date(posted_at), 'month') AS month"),
        )
        .agg(
            count("*").alias("postings"),
            expr("coalesce(sum(credit), 0) AS credit"),
            expr("coalesce(sum(debit), 0) AS debit"),
        )
        .withColumns(
            {
                "closing": F.sum(col("credit") - col("debit")).over(account_window),
                "next_month": lead("month").over(account_window),
            }
        )
    )
    month_gap_expr = (
        "(year(next_month) - year(month)) * 12 + month(next_month) - month(month)"
    )
    all_months_df = active_months_df.selectExpr(
        "*", f"explode(sequence(0, coalesce({month_gap_expr}, 1) - 1)) AS later"
    )
    # Leave two digits of precision unused so that Spark does not reduce the result's scale.
    opening_expr = "CAST(closing AS decimal(36,8)) - credit + debit"
    return all_months_df.selectExpr(
        *ACCOUNT_KEY,
        "add_months(month, later) AS month_start",
        "if(later = 0, postings, 0) AS transactions",
        f"CAST(if(later = 0, {opening_expr}, closing) AS {LOAN_TOTAL_TYPE}) AS opening_balance",
        f"CAST(if(later = 0, credit, 0) AS {LOAN_TOTAL_TYPE}) AS credits",
        f"CAST(if(later = 0, debit, 0) AS {LOAN_TOTAL_TYPE}) AS debits",
        f"CAST(closing AS {LOAN_TOTAL_TYPE}) AS closing_balance",
    )


def loan_chain_roots(transactions: DataFrame) -> DataFrame:
    """Return each transaction's chain root and depth, with the chain's size and per-currency balance."""
    roots_df = find_roots(transactions.select("transaction_id", "related_id"))
    roots_df = roots_df.toDF("transaction_id", "chain_status", "root_id", "depth")
    members_df = roots_df.join(postings(transactions), "transaction_id")
    currency_totals_df = members_df.groupBy("root_id", "currency").agg(
        count("*").alias("members"),
        F.sum("net").cast(LOAN_TOTAL_TYPE).alias("chain_balance"),
    )
    chains_df = currency_totals_df.withColumn(
        "chain_size", F.sum("members").over(Window.partitionBy("root_id"))
    )
    return lookup(members_df, chains_df, ["root_id", "currency"]).selectExpr(
        "transaction_id",
        "chain_status",
        "root_id",
        "try_cast(depth AS int) AS depth",
        "chain_size",
        "chain_balance",
    )
