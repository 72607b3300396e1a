"""Find and merge duplicate customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from keelbook.catalog import BUSINESS
from keelbook.catalog.business import CUSTOMER_MASTER
from keelbook.operators.integrity import require_no_violations
from keelbook.operators.relational import union_all
from keelbook.plans import customers as plans
from keelbook.session import run_concurrently
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.tables import inherit_tables, read_table

# Maps each table that references a customer to the report column that counts its remapped rows.
MOVED_COUNT_COLUMNS = {
    "projects": "moved_projects",
    "invoices": "moved_invoices",
    "loan_transactions": "moved_transactions",
}


def customer_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers that share an email address or phone number, directly or transitively."""
    return plans.duplicate_groups(read_table(spark, source, CUSTOMER_MASTER))


def consolidate_customers(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Merge each group of duplicates into one record, and remap its projects, invoices and loans to that record.

    The four tables and `customer_id_map` are published atomically to `<out>/database`, and only if no row still
    references a removed customer.
    """

    def write_database(database: OutputFolder) -> None:
        customers = read_table(spark, source, CUSTOMER_MASTER)
        id_map = database.publish_table(
            "customer_id_map", plans.build_survivor_mapping(customers)
        )

        def publish(table: str) -> DataFrame:
            if table == CUSTOMER_MASTER.name:
                return database.publish_table(
                    table, plans.master_records(customers, id_map)
                )
            return database.publish_table(
                table,
                plans.remap_customer_ids(
                    read_table(spark, source, BUSINESS[table]), id_map
                ),
            )

        published_tables = run_concurrently(
            spark, publish, [CUSTOMER_MASTER.name, *MOVED_COUNT_COLUMNS]
        )
        referenced_ids = union_all(
            df.select("customer_id") for df in published_tables
        ).distinct()
        require_no_violations(
            referenced_ids.join(id_map, "customer_id", "left_semi"),
            "a row names a removed customer",
        )
        inherit_tables(database, source, shrunk=[CUSTOMER_MASTER])

    database = open_output(
        spark, out, "consolidate_customers", source
    ).publish_together("database", write_database)
    remapped_rows = union_all(
        database.table(table)
        .where("repointed")
        .selectExpr("customer_id", f"'{table}' AS moved")
        for table in MOVED_COUNT_COLUMNS
    )
    counts = remapped_rows.groupBy("customer_id").agg(
        *(
            count_if(col("moved") == table).alias(name)
            for table, name in MOVED_COUNT_COLUMNS.items()
        )
    )
    return (
        database.table(CUSTOMER_MASTER.name)
        .join(counts, "customer_id", "left")
        .fillna(0, list(MOVED_COUNT_COLUMNS.values()))
    )
