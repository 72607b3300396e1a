"""Jobs that train a model, save it to `<out>/model`, score with the saved model and write `quality` metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keelbook.catalog.business import CUSTOMER_MASTER, INVOICES
from keelbook.jobs.billing import REPORT_DATE
from keelbook.models import cost_segments, customer_match, fuel_economy, late_payment
from keelbook.models.linear import evaluate_classifier
from keelbook.plans.customers import build_survivor_mapping
from keelbook.plans.fleet import ledger
from keelbook.sources.outputs import open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.tables import read_table, read_tables

SCORE_FROM = date(2021, 1, 1)


def fuel_economy_model(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Train a fuel economy model on earlier fill-ups and score later ones to detect inefficient cars and typos."""
    output = open_output(spark, out, "fuel_economy_model", source, score_from)
    fill_ups, cars = read_tables(spark, source, "fill_ups", "cars")
    features = fuel_economy.build_fill_up_features(fill_ups)
    is_test = col("filled_at") >= lit(score_from).cast("timestamp_ntz")
    model = output.publish_together(
        "model", lambda folder: fuel_economy.fit(features.where(~is_test), cars, folder)
    )
    predictions = output.publish_table(
        "predictions", fuel_economy.predict(features.where(is_test), cars, model)
    )
    output.publish_table(
        "quality", fuel_economy.evaluate_predictions(predictions, model)
    )
    return predictions


def late_payment_model(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    score_from: date = SCORE_FROM,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Train a late-payment classifier on earlier invoices and score later ones."""
    output = open_output(spark, out, "late_payment_model", source, score_from, as_of)
    invoices = late_payment.matured_invoices(read_table(spark, source, INVOICES), as_of)
    is_test = col("due_date") >= lit(score_from)
    model = output.publish_together(
        "model", lambda folder: late_payment.fit(invoices.where(~is_test), folder)
    )
    scored = late_payment.predict(invoices.where(is_test), model).select(
        "invoice_id", "customer_id", "is_late", "late_probability"
    )
    predictions = output.publish_table("predictions", scored)
    output.publish_table(
        "quality", evaluate_classifier(predictions, "late_probability", "is_late")
    )
    return predictions


def customer_match_model(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Score candidate customer pairs. A predicted match that is not `linked_by_key` is a newly found duplicate.

    Writes the connected components of the matches to `groups`, and their recall of known duplicate pairs to `recall`.
    """
    output = open_output(spark, out, "customer_match_model", source)
    customers = read_table(spark, source, CUSTOMER_MASTER)
    survivors = build_survivor_mapping(customers)
    with ScratchFolder(spark) as scratch:
        pairs = scratch.save(customer_match.candidate_pairs(customers, survivors))
        model = output.publish_together(
            "model", lambda folder: customer_match.fit(pairs, folder)
        )
        predictions = output.publish_table(
            "predictions", customer_match.predict(pairs, model)
        )
    output.publish_table(
        "quality",
        evaluate_classifier(
            predictions.where("held_out"), "match_probability", "linked_by_key"
        ),
    )
    groups = output.publish_table(
        "groups", customer_match.match_groups(customers, predictions)
    )
    output.publish_table("recall", customer_match.pair_recall(groups, survivors))
    return predictions


def car_cost_segments(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    segments: int = cost_segments.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster cars by their lifetime cost breakdown. `<out>/segments.parquet` describes the clusters."""
    output = open_output(spark, out, "car_cost_segments", source, segments)
    entries = ledger(*read_tables(spark, source, "fill_ups", "car_records"))
    with ScratchFolder(spark) as scratch:
        shares = scratch.save(cost_segments.cost_shares(entries))
        cars = output.publish_table(
            "cars", cost_segments.assign_segments(shares, segments)
        )
    output.publish_table("segments", cost_segments.describe_segments(cars))
    return cars
