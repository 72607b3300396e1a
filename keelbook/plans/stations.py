"""Fuzzy matching of user-entered station names against the station reference table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from keelbook.functions.text import normalize_text
from keelbook.operators.relational import shuffled
from keelbook.operators.similarity import fuzzy_join
from keelbook.sources.scratch import materialize


def match_station_names(fill_ups: DataFrame, stations: DataFrame) -> DataFrame:
    """For each normalized name with no exact match, return all stations within an edit distance of two."""
    reference_df = stations.select(
        normalize_text("entry_name").alias("known"), col("entry_id").alias("station_id")
    )
    name_counts_df = fill_ups.groupBy(normalize_text("station").alias("query")).agg(
        count("*").alias("fill_ups")
    )
    # Spark would push an anti join below the aggregation, shuffling every fill-up instead of every distinct name.
    joined_df = name_counts_df.where("query != ''").join(
        shuffled(reference_df), expr("query = known"), "left"
    )
    unmatched_df = materialize(
        joined_df.where("known IS NULL").select("query", "fill_ups")
    )
    return (
        fuzzy_join(
            unmatched_df.select("query"), reference_df.select("known").distinct()
        )
        .join(shuffled(unmatched_df), "query")
        .join(shuffled(reference_df), "known")
        .selectExpr("query AS station_text", "station_id", "distance", "fill_ups")
    )
