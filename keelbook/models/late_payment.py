"""Predict the probability that an invoice is paid late from its terms and the customer's payment history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from keelbook.models.linear import LinearScore, fit_logistic
from keelbook.operators.relational import lookup
from keelbook.plans.billing import is_issued
from keelbook.sources.outputs import OutputFolder

FEATURES = ("terms_log_odds", "customer_lateness", "log_days_to_pay")

# Each history is smoothed with this many average invoices to limit the influence of small samples.
TERMS_SMOOTHING = 20
CUSTOMER_SMOOTHING = 4


def matured_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return the issued invoices due before `as_of`, whose `is_late` label is therefore known."""
    matured = invoices.where(
        is_issued() & col("invoice_date").isNotNull() & (col("due_date") < lit(as_of))
    )
    return matured.selectExpr(
        "invoice_id",
        "customer_id",
        "terms_id",
        "due_date",
        "log1p(greatest(datediff(due_date, invoice_date), 0)) AS log_days_to_pay",
        "paid_at IS NULL OR date(paid_at) > due_date AS is_late",
    )


def fit(training: DataFrame, model_folder: OutputFolder) -> None:
    """Fit on `matured_invoices` and save the model to `model_folder`."""
    terms_stats = model_folder.publish_table(
        "terms",
        training.groupBy("terms_id").agg(
            count("*").alias("issued"), count_if("is_late").alias("late")
        ),
    )
    residuals = _with_terms_features(training, terms_stats).selectExpr(
        "*", "int(is_late) - terms_rate AS surprise"
    )
    customer_stats = model_folder.publish_table(
        "customers",
        residuals.groupBy("customer_id").agg(
            count("*").alias("invoices"), F.sum("surprise").alias("surprises")
        ),
    )
    # Leave-one-out encoding: exclude each invoice from its customer's history to avoid label leakage.
    lateness = f"(surprises - surprise) / (invoices - 1 + {CUSTOMER_SMOOTHING}) AS customer_lateness"
    examples = lookup(residuals, customer_stats, ["customer_id"]).selectExpr(
        "*", lateness
    )
    fit_logistic(examples, FEATURES, col("is_late")).save(model_folder)


def predict(invoices: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Add `late_probability` from a saved model. Unseen customers and terms fall back to the average."""
    enriched = lookup(
        _with_terms_features(invoices, model_folder.table("terms")),
        model_folder.table("customers"),
        ["customer_id"],
    )
    lateness = f"coalesce(surprises / (invoices + {CUSTOMER_SMOOTHING}), 0) AS customer_lateness"
    return enriched.selectExpr("*", lateness).withColumn(
        "late_probability", LinearScore.load(model_folder).probability()
    )


def _with_terms_features(invoices: DataFrame, terms_stats: DataFrame) -> DataFrame:
    overall_late_rate = terms_stats.selectExpr(
        "coalesce((sum(late) + 1) / (sum(issued) + 2), 0.5D)"
    ).scalar()
    return (
        lookup(invoices, terms_stats, ["terms_id"])
        .withColumn("overall", overall_late_rate)
        .selectExpr(
            "*",
            f"coalesce((late + {TERMS_SMOOTHING} * overall) / (issued + {TERMS_SMOOTHING}), overall) AS terms_rate",
            "ln(terms_rate / (1 - terms_rate)) AS terms_log_odds",
        )
    )
