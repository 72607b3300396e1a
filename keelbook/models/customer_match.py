"""Score whether two customer records are the same entity, without using the deterministic match keys.

Labels come from records linked by an accounting address or phone number. The model sees only the
other columns, so it can find duplicates that share no such key.

Candidate pairs are records that share a block under any of several blocking keys. Exact duplicates count as one
record, and oversized blocks are split by adding one column at a time. Records that differ in at most two columns
also form a *variant block*, which is never split: each member is paired with its nearest neighbors under several
sort orders of those columns. This keeps a variant block of any size connected and the pair count linear in the
number of records, even if a third of them share a surname or postal code.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from keelbook.functions.sql import struct_sql
from keelbook.functions.text import normalize_text_sql
from keelbook.models.linear import LinearScore, fit_logistic
from keelbook.operators.graph import connected_components
from keelbook.operators.ordered import MergeableAggregate, with_running_totals
from keelbook.operators.relational import lookup, shuffled, union_all
from keelbook.plans.customers import with_group_id
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.scratch import materialize

COMPARISON_COLUMNS = (
    "company_name",
    "first_name",
    "last_name",
    "address1",
    "city",
    "postal_code",
    "contract_email",
)

# Records are blocked on the first column. Oversized blocks are split by the next columns, then by all remaining ones.
BLOCKING_KEYS = (
    ("last_name", "first_name", "city"),
    ("company_name", "city", "last_name"),
    ("postal_code", "last_name", "first_name"),
    ("city", "first_name", "address1"),
    ("address1", "postal_code", "last_name"),
)
MAX_BLOCK_SIZE = 32
MIN_MATCH_PROBABILITY = 0.5

# Agreement and disagreement get separate weights: a matching street is strong evidence, a different one is weak.
FEATURES = tuple(
    f"{name}_{outcome}"
    for name in COMPARISON_COLUMNS
    for outcome in ("agrees", "differs")
)

# Strings beyond this edit distance have zero similarity.
MAX_EDIT_DISTANCE = 3

# One in this many duplicate groups is held out of training for evaluation.
HOLDOUT_MODULUS = 4


def candidate_pairs(customers: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return record pairs that share a block, with their features, `linked_by_key` label and `held_out` flag."""
    normalized_columns = (
        f"nullif(ltrim({normalize_text_sql(name)}), '') AS {name}"
        for name in COMPARISON_COLUMNS
    )
    records = customers.selectExpr("customer_id", *normalized_columns)
    grouped = with_group_id(records, survivors)
    first, second = (
        grouped.selectExpr(
            f"customer_id AS {side}_customer_id",
            f"{struct_sql(['group_id', *COMPARISON_COLUMNS])} AS {side}",
        )
        for side in ("first", "second")
    )
    return (
        lookup(
            _candidate_customer_pairs(records),
            shuffled(first),
            ["first_customer_id"],
            "inner",
        )
        .join(shuffled(second), "second_customer_id")
        .selectExpr(
            "first_customer_id",
            "second_customer_id",
            *(
                feature
                for name in COMPARISON_COLUMNS
                for feature in _comparison_sql(name)
            ),
            "first.group_id = second.group_id AS linked_by_key",
            f"{_held_out_sql('least(first.group_id, second.group_id)')} AS held_out",
        )
    )


def fit(pairs: DataFrame, model_folder: OutputFolder) -> None:
    """Fit on the `candidate_pairs` that are not held out and save the model to `model_folder`."""
    fit_logistic(pairs.where("NOT held_out"), FEATURES, col("linked_by_key")).save(
        model_folder
    )


def predict(pairs: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Compute each pair's `match_probability` with a saved model."""
    probability = (
        LinearScore.load(model_folder).probability().alias("match_probability")
    )
    return pairs.select(
        "first_customer_id",
        "second_customer_id",
        probability,
        "linked_by_key",
        "held_out",
    )


def match_groups(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Assign each customer a `match_group`: the lowest id in its connected component of predicted matches."""
    matches = predictions.where(col("match_probability") >= MIN_MATCH_PROBABILITY)
    components = connected_components(
        matches.select("first_customer_id", "second_customer_id")
    )
    grouped = with_group_id(
        customers.select("customer_id"), components.toDF("customer_id", "surviving_id")
    )
    return grouped.withColumnRenamed("group_id", "match_group")


def pair_recall(groups: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return one row with the match groups' recall over all held-out pairs linked by key, including non-candidates."""
    held_out = with_group_id(groups, survivors).where(_held_out_sql("group_id"))
    pair_counts = union_all(
        held_out.groupBy(*key)
        .count()
        .selectExpr(f"{is_found} AS is_found", "count * (count - 1) DIV 2 AS pairs")
        for is_found, key in (
            (False, ["group_id"]),
            (True, ["group_id", "match_group"]),
        )
    )
    return pair_counts.selectExpr(
        "coalesce(sum(if(is_found, 0, pairs)), 0) AS proven_pairs",
        "coalesce(sum(if(is_found, pairs, 0)), 0) AS found_pairs",
        "try_divide(found_pairs, proven_pairs) AS recall",
    )


def _held_out_sql(group_id: str) -> str:
    return f"pmod(xxhash64({group_id}), {HOLDOUT_MODULUS}) = 0"


def _candidate_customer_pairs(records: DataFrame) -> DataFrame:
    """Return the customer pairs whose records are identical or share a block.

    If both records have more than `MAX_BLOCK_SIZE` copies, one customer must have the lowest id among its
    copies. The remaining pairs would repeat the same scores without connecting any more customers.
    """
    non_empty = records.where(f"coalesce({', '.join(COMPARISON_COLUMNS)}) IS NOT NULL")
    non_empty = non_empty.selectExpr(
        "customer_id", f"{struct_sql(COMPARISON_COLUMNS)} AS cells"
    )
    distinct_records = non_empty.groupBy("cells").agg(
        F.min("customer_id").alias("record"), count("*").alias("copies")
    )
    distinct_records = materialize(distinct_records)
    customer_records = lookup(non_empty, shuffled(distinct_records), ["cells"], "inner")
    representatives = customer_records.where(
        f"copies <= {MAX_BLOCK_SIZE} OR customer_id = record"
    ).selectExpr("record", "customer_id AS own")

    record_pairs = _candidate_record_pairs(distinct_records.select("record", "cells.*"))
    record_pairs = record_pairs.union(
        distinct_records.where("copies > 1").selectExpr("record", "record AS mate")
    )
    pairs = lookup(record_pairs, shuffled(representatives), ["record"], "inner")
    pairs = lookup(
        pairs,
        shuffled(customer_records.selectExpr("record AS mate", "customer_id AS other")),
        ["mate"],
        "inner",
    )
    ordered_ids = (
        "least(own, other) AS first_customer_id",
        "greatest(own, other) AS second_customer_id",
    )
    return pairs.where("own != other").selectExpr(*ordered_ids).distinct()


def _candidate_record_pairs(distinct_records: DataFrame) -> DataFrame:
    """Pair each `record` with every `mate` within `MAX_BLOCK_SIZE` positions in a shared block or variant block."""
    variant_blocks = materialize(
        _assign_variant_blocks(distinct_records).where("size > 1")
    )
    small_blocks = (
        _assign_blocks(distinct_records)
        .where("size > 1")
        .unionByName(
            variant_blocks.where(f"size <= {MAX_BLOCK_SIZE}").drop("differing")
        )
    )
    members = small_blocks.selectExpr("record", "block", "0L AS place").union(
        _rank_within_blocks(variant_blocks.where(f"size > {MAX_BLOCK_SIZE}"))
    )
    members = materialize(
        members.withColumn("stretch", expr(f"place DIV {MAX_BLOCK_SIZE}"))
    )
    neighbors = members.selectExpr(
        "record", "block", "place", "explode(array(stretch, stretch - 1))"
    )
    neighbors = neighbors.toDF("mate", "block", "mate_place", "stretch").where(
        "stretch >= 0"
    )
    in_window = f"mate_place - place BETWEEN int(record >= mate) AND {MAX_BLOCK_SIZE}"
    pairs = members.join(shuffled(neighbors), ["block", "stretch"]).where(in_window)
    return (
        pairs.selectExpr("stack(2, record, mate, mate, record)")
        .toDF("record", "mate")
        .distinct()
    )


def _assign_blocks(distinct_records: DataFrame) -> DataFrame:
    """For each record and blocking key, return the coarsest `block` that fits within `MAX_BLOCK_SIZE`."""
    stack_rows = []
    for key_index, blocking_key in enumerate(BLOCKING_KEYS):
        column_exprs = [
            f"coalesce({name}, '')"
            for name in dict.fromkeys((*blocking_key, *COMPARISON_COLUMNS))
        ]
        for depth in range(1, len(column_exprs)):
            block_hash = (
                f"xxhash64({key_index}, {depth}, {', '.join(column_exprs[:depth])})"
            )
            stack_rows.append(
                f"{key_index}, {depth}, if({blocking_key[0]} IS NULL, NULL, {block_hash})"
            )
    stack_sql = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (blocking, depth, block)"
    )
    eligible_blocks = _with_block_size(
        distinct_records.selectExpr("record", stack_sql)
    ).where(f"size <= {MAX_BLOCK_SIZE}")
    coarsest_block = min_by(struct("block", "size"), "depth").alias("widest")
    return (
        eligible_blocks.groupBy("record", "blocking")
        .agg(coarsest_block)
        .select("record", "widest.*")
    )


def _assign_variant_blocks(distinct_records: DataFrame) -> DataFrame:
    """For each choice of one or two `differing` columns, block records on the other columns unless all are null."""
    stack_rows = []
    for excluded_columns in (
        *combinations(COMPARISON_COLUMNS, 1),
        *combinations(COMPARISON_COLUMNS, 2),
    ):
        key_columns = [
            name for name in COMPARISON_COLUMNS if name not in excluded_columns
        ]
        key_sql, differing_sql = (
            ", ".join(f"coalesce({name}, '')" for name in names)
            for names in (key_columns, excluded_columns)
        )
        block_hash = f"if(coalesce({', '.join(key_columns)}) IS NULL, NULL, xxhash64('{' '.join(excluded_columns)}', {key_sql}))"
        stack_rows.append(f"{block_hash}, array({differing_sql})")
    stack_sql = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (block, differing)"
    )
    return _with_block_size(distinct_records.selectExpr("record", stack_sql))


def _rank_within_blocks(variant_blocks: DataFrame) -> DataFrame:
    """Rank members (`place`) by each differing value, forward and reversed. A typo affects only some sort orders."""
    forward_keys = [
        f"array_join({values}, ' ')" for values in ("differing", "reverse(differing)")
    ]
    sort_keys = ", ".join(f"{key}, reverse({key})" for key in forward_keys)
    explode_sql = f"posexplode(slice(array({sort_keys}), 1, 2 * size(differing))) AS (order, text)"
    exploded = variant_blocks.selectExpr("*", explode_sql).selectExpr(
        "record", "xxhash64(block, order) AS block", "text"
    )
    return with_running_totals(
        materialize(exploded),
        ["block"],
        ["text", "record"],
        {"place": MergeableAggregate(F.sum, lit(1))},
    ).drop("text")


def _with_block_size(members: DataFrame) -> DataFrame:
    members = members.where("block IS NOT NULL")
    return lookup(
        members,
        shuffled(members.groupBy("block").agg(count("*").alias("size"))),
        ["block"],
        "inner",
    )


def _comparison_sql(column: str) -> list[str]:
    """Build SQL for a column's agreement and disagreement scores, each from 0 to 1. Both are 0 if a value is null."""
    edit_distance = f"levenshtein(first.{column}, second.{column}, {MAX_EDIT_DISTANCE})"
    similarity = f"if({edit_distance} < 0, 0, 1 - {edit_distance} / greatest(length(first.{column}), length(second.{column})))"
    return [
        f"coalesce({similarity}, 0) AS {column}_agrees",
        f"coalesce(1 - {similarity}, 0) AS {column}_differs",
    ]
