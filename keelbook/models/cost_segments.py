"""Clusters cars by the share of their lifetime cost in each of six cost categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from keelbook.plans.fleet import costs_by_source
from keelbook.session import run_concurrently

NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so run it with several seeds and keep the lowest training cost.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 50
TOLERANCE = 1e-3

SHARES = {
    "fuel_share": "fill_ups",
    "insurance_share": "insurance_payments",
    "payment_share": "payments",
    "oil_share": "oil_changes",
    "service_share": "other_services",
    "tire_share": "tires",
}


def cost_shares(entries: DataFrame) -> DataFrame:
    """Compute the six cost shares for each car with a positive total cost."""
    share_exprs = (
        f"double({cost_col}) / double(total_cost) AS {share_col}"
        for share_col, cost_col in SHARES.items()
    )
    return (
        costs_by_source(entries)
        .where("total_cost > 0")
        .selectExpr("car_id", *share_exprs)
    )


def assign_segments(shares: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each car's zero-based `segment`. `shares` is read several times and should be materialized."""
    if len(shares.select(*SHARES).distinct().take(2)) < 2:
        return shares.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARES), outputCol="features"
    ).transform(shares)
    estimators = [
        KMeans(
            k=n_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            predictionCol="segment",
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        shares.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the number of `cars` and the mean cost shares for each segment."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("cars"),
        *(avg(share_col).alias(share_col) for share_col in SHARES),
    )
