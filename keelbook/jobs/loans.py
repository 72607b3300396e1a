"""Loan reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog.business import LOAN_TRANSACTIONS
from keelbook.plans import loans
from keelbook.sources.tables import read_table


def running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each loan transaction with the customer's running balance in that currency."""
    return loans.running_balance(read_table(spark, source, LOAN_TRANSACTIONS))


def loan_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly statements per customer and currency, carrying balances forward through inactive months."""
    return loans.loan_statements(read_table(spark, source, LOAN_TRANSACTIONS))


def loan_chain_roots(spark: SparkSession, source: str) -> DataFrame:
    """Return the root of each transaction's loan chain, and whether the chain is broken or contains a cycle."""
    return loans.loan_chain_roots(read_table(spark, source, LOAN_TRANSACTIONS))
