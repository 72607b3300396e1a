"""Linear models that are fitted with MLlib, saved as JSON coefficients and applied as column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder

WEIGHTS_FILE = "weights.json"
RIDGE = 0.001
MAX_ITERATIONS = 50
TOLERANCE = 1e-4

# Probabilities are binned into this many steps to bound the size of the histogram used for the ROC curve.
ROC_STEPS = 10_000


@dataclass(frozen=True)
class LinearScore:
    """An intercept plus a weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))

    def save(self, folder: OutputFolder) -> None:
        folder.publish_text(WEIGHTS_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, folder: OutputFolder) -> LinearScore:
        return cls(**json.loads((folder.location / WEIGHTS_FILE).read_text()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column
) -> LinearScore:
    """Fit a ridge regression using the normal equations, which need a single pass over the data."""
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(
        _assemble_training_data(df, features, label)
    )
    return LinearScore(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column) -> LinearScore:
    """Fit a logistic regression. If either class is missing, the model predicts the smoothed positive rate."""
    with cached(df.select(*features, label.alias("label"))) as examples:
        positives, negatives = examples.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        if not (positives and negatives):
            return LinearScore(log((positives + 1) / (negatives + 1)))
        estimator = LogisticRegression(
            family="binomial", regParam=RIDGE, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(_assemble_training_data(examples, features, col("label")))
    return LinearScore(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def evaluate_classifier(
    predictions: DataFrame, probability_column: str, label_column: str
) -> DataFrame:
    """Return one row with the `examples` and `positives` counts, the ROC AUC and the Brier score."""
    histogram = predictions.groupBy(
        F.round(col(probability_column) * ROC_STEPS).alias("step")
    ).agg(
        expr(f"count_if({label_column}) AS positives"),
        expr(f"count_if(NOT {label_column}) AS negatives"),
        expr(
            f"sum(pow({probability_column} - int({label_column}), 2)) AS squared_error"
        ),
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(step, positives, negatives))),
        struct(0D AS below, 0D AS pairs),
        (seen, next) -> struct(
            seen.below + next.negatives AS below,
            seen.pairs + next.positives * (seen.below + next.negatives / 2) AS pairs)
    ).pairs"""
    return histogram.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS examples",
        "coalesce(sum(positives), 0) AS positives",
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_area",
        "sum(squared_error) / sum(positives + negatives) AS brier_score",
    )


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.select("features", label.cast("double").alias("label"))
