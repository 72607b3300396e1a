"""Customer deduplication: matches records for the same entity and merges them into a master record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from keelbook.functions.text import normalize_text_sql
from keelbook.operators.graph import connected_components
from keelbook.operators.relational import lookup, shuffled

# Anything shorter is a placeholder, such as `0`.
MIN_PHONE_DIGITS = 7


def contact_keys(customers: DataFrame) -> DataFrame:
    """Return a `contact` row for each customer's usable email and phone number. Only emails contain `@`."""
    email_sql = f"if(contains(accounting_email, '@'), {normalize_text_sql('accounting_email')}, NULL)"
    phone_sql = f"if(length(digits) >= {MIN_PHONE_DIGITS}, digits, NULL)"
    return (
        customers.selectExpr("*", "regexp_replace(phone, '[^0-9]', '') AS digits")
        .selectExpr(
            "customer_id", f"explode(array({email_sql}, {phone_sql})) AS contact"
        )
        .where("contact IS NOT NULL")
    )


def build_survivor_mapping(customers: DataFrame) -> DataFrame:
    """Map each duplicate `customer_id` to the lowest id transitively connected to it by shared contacts.

    Customers are linked only to the lowest id for each contact, so the edge count stays linear no matter
    how many customers share it.
    """
    contacts = contact_keys(customers)
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("holders")
    )
    edges = lookup(
        contacts, shuffled(contact_stats.where("holders > 1")), ["contact"], "inner"
    )
    return connected_components(edges.select("customer_id", "first_id")).toDF(
        "customer_id", "surviving_id"
    )


def with_group_id(df: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Add `group_id`: the customer's surviving id from `build_survivor_mapping`, or its own id if unmapped."""
    joined = lookup(df, survivor_mapping, ["customer_id"])
    return joined.withColumn("group_id", coalesce("surviving_id", "customer_id")).drop(
        "surviving_id"
    )


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return every customer with the lowest id and the size of its duplicate group."""
    survivor_mapping = build_survivor_mapping(customers)
    duplicate_counts = survivor_mapping.groupBy(
        col("surviving_id").alias("group_id")
    ).agg(count("*").alias("duplicates"))
    members = lookup(
        with_group_id(customers.select("customer_id"), survivor_mapping),
        duplicate_counts,
        ["group_id"],
    )
    return members.selectExpr(
        "customer_id", "group_id", "coalesce(duplicates, 0) + 1 AS group_size"
    )


def master_records(customers: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Merge each duplicate group into one record with a `members` count.

    Each column takes its value from the lowest customer id for which it is not null.
    """
    attribute_cols = [name for name in customers.columns if name != "customer_id"]
    first_non_null_exprs = [
        expr(f"min_by({name}, if({name} IS NULL, NULL, customer_id)) AS {name}")
        for name in attribute_cols
    ]
    merged = (
        with_group_id(customers, survivor_mapping)
        .groupBy("group_id")
        .agg(*first_non_null_exprs, count("*").alias("members"))
    )
    return merged.withColumnRenamed("group_id", "customer_id")


def remap_customer_ids(df: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Replace duplicate customer ids with their surviving ids and flag the changed rows as `repointed`."""
    updates = {
        "repointed": col("group_id") != col("customer_id"),
        "customer_id": col("group_id"),
    }
    return with_group_id(df, survivor_mapping).withColumns(updates).drop("group_id")
