"""Predict fuel economy as a per-car baseline multiplied by season and octane effects.

All effects are fitted on log miles per gallon to limit the influence of mistyped readings. Cars with few
fill-ups are shrunk toward their make and model's baseline, and unseen models fall back to the fleet's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, expr, log

from keelbook.models.linear import LinearScore, fit_least_squares
from keelbook.operators.relational import lookup
from keelbook.sources.outputs import OutputFolder

CAR_MODEL = ("make", "model_name")

# Weight of the make and model prior, expressed as a number of the car's own fill-ups.
MODEL_WEIGHT = 3

# Each feature is bounded, so no input can make a prediction overflow.
FEATURES = {
    "season_sine": "sin(2 * pi() * dayofyear(filled_at) / 365.25D)",
    "season_cosine": "cos(2 * pi() * dayofyear(filled_at) / 365.25D)",
    "octane_above_regular": "double(least(greatest(octane, 80), 110) - 87)",
}


def build_fill_up_features(fill_ups: DataFrame) -> DataFrame:
    """Compute `actual_mpg` and the features for fill-ups with positive gallons and miles."""
    return fill_ups.where("gallons > 0 AND tank_miles > 0").selectExpr(
        "fill_up_id",
        "car_id",
        "filled_at",
        "double(tank_miles) / double(gallons) AS actual_mpg",
        *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
    )


def fit(training: DataFrame, cars: DataFrame, model_folder: OutputFolder) -> None:
    """Fit on the `build_fill_up_features` rows of known cars and save the model to `model_folder`."""
    per_car = training.groupBy("car_id").agg(
        count("*").alias("fill_ups"),
        F.sum(log("actual_mpg")).alias("log_mpg_sum"),
        F.sum("actual_mpg").alias("mpg_sum"),
    )
    car_stats = model_folder.publish_table(
        "cars", per_car.join(cars.select("car_id", *CAR_MODEL), "car_id")
    )
    if car_stats.isEmpty():
        LinearScore().save(model_folder)
    else:
        residual = log("actual_mpg") - col("level")
        fit_least_squares(
            _with_baseline_mpg(training, cars, car_stats), list(FEATURES), residual
        ).save(model_folder)


def predict(
    fill_ups: DataFrame, cars: DataFrame, model_folder: OutputFolder
) -> DataFrame:
    """Score the fill-ups of known cars with a saved model. Predictions are null only if it had no training data."""
    predicted = exp(col("level") + LinearScore.load(model_folder).value()).alias(
        "predicted_mpg"
    )
    return _with_baseline_mpg(fill_ups, cars, model_folder.table("cars")).select(
        "fill_up_id", "car_id", "actual_mpg", predicted
    )


def evaluate_predictions(
    predictions: DataFrame, model_folder: OutputFolder
) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training mean."""
    training_mean = (
        model_folder.table("cars").selectExpr("sum(mpg_sum) / sum(fill_ups)").scalar()
    )
    return predictions.withColumn("baseline_mpg", training_mean).selectExpr(
        "count(*) AS fill_ups",
        "avg(abs(actual_mpg - predicted_mpg)) AS mean_absolute_error",
        "avg(abs(actual_mpg - baseline_mpg)) AS baseline_error",
    )


def _with_baseline_mpg(
    fill_ups: DataFrame, cars: DataFrame, car_stats: DataFrame
) -> DataFrame:
    mean_log_mpg = expr("sum(log_mpg_sum) / sum(fill_ups)")
    smoothed_mean = (
        f"(log_mpg_sum + {MODEL_WEIGHT} * prior) / (fill_ups + {MODEL_WEIGHT})"
    )
    baselines = (
        lookup(
            cars,
            car_stats.groupBy(*CAR_MODEL).agg(mean_log_mpg.alias("model_level")),
            CAR_MODEL,
        )
        .join(car_stats.drop(*CAR_MODEL), "car_id", "left")
        .withColumn(
            "prior", coalesce("model_level", car_stats.agg(mean_log_mpg).scalar())
        )
        .selectExpr("car_id", f"coalesce({smoothed_mean}, prior) AS level")
    )
    return lookup(fill_ups, baselines, ["car_id"], "inner")
