"""Detect benchmark contamination in a corpus with greedy string tiling, even when passages are reordered.

Documents and benchmark items are joined on seeds: n-grams of `min_tile` tokens. A pair is tiled only if its shared
seeds could reach the coverage threshold. Every tile consists of shared seeds, so only excerpts are shuffled.

Excerpts are deduplicated by hash (`wording`), so each is tiled once. Seeds common to many items are boilerplate
(`stock`), and the part of an item they cover is its `template`. If an excerpt shares only boilerplate seeds with an
item, tiling against the item is equivalent to tiling against its template. One tiling is therefore reused for all
such items, and the cost scales with the number of documents plus the number of items.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from keelbook.errors import DeclarationError
from keelbook.llm.excerpts import gaps_sql, extract_candidate_excerpt, extract_seeds
from keelbook.llm.frames import (
    KEY_COLUMNS,
    with_document_keys,
    unpack_columns,
    text_column,
)
from keelbook.llm.tiling import greedy_tiles
from keelbook.operators.ordered import MergeableAggregate, with_running_totals
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import ScratchFolder, materialize

MIN_TILE_LENGTH = 4
MIN_COVERAGE = 0.5

# A seed that appears in more items than this is treated as boilerplate, such as question instructions.
MAX_ITEMS_PER_SEED = 16

TILES_TYPE = pa.list_(
    pa.struct(
        [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
    )
)
TILING_SCHEMA = "wording long, pattern long, matched int, tiles array<struct<item_start:int,doc_start:int,length:int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Check every document for contamination against a benchmark with `item_id` and `text` columns.

    A document matches an item if tiles of at least `min_tile` tokens cover `min_coverage` of the item. An item
    shorter than `min_tile` is matched as a single tile, so filter out trivially short items first.

    Returns `doc_id`, `contaminated` and `n_items` for each row, plus the `item_id`, `coverage` and `tiles` of the
    item with the highest coverage, with ties broken by smallest id. `own_coverage` is the maximum coverage of
    non-template tokens across all matched items, so it is 0 for a document that matches only boilerplate. These
    last four columns are null for clean documents.

    Items are deduplicated by text, keeping the smallest id. Texts with no tokens never match.
    """
    keyed_docs = with_document_keys(docs.select("doc_id", "text"))
    return keyed_docs.join(
        _find_leaks(keyed_docs, benchmark, min_tile, min_coverage), KEY_COLUMNS, "left"
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *("item_id", "coverage", "tiles", "own_coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    keyed_docs = with_document_keys(docs)
    leaks = _find_leaks(keyed_docs, benchmark, min_tile, min_coverage)
    return keyed_docs.join(leaks.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti").select(
        unpack_columns(docs)
    )


def _find_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return one row per document that matches at least one benchmark item."""
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise DeclarationError(
            "a tile needs at least one token, and the coverage must be above 0 and at most 1"
        )
    with ScratchFolder(keyed_docs.sparkSession) as scratch:
        items = _items(benchmark, min_tile, min_coverage, scratch)
        items, num_templated = scratch.save_counted(items, "template IS NOT NULL")
        excerpts = keyed_docs.select(
            *KEY_COLUMNS, extract_candidate_excerpt(items)
        ).where("size(seeds) > 0")
        excerpts = excerpts.selectExpr(
            "*", f"{gaps_sql('positions')} AS gaps", "xxhash64(tokens, gaps) AS wording"
        )
        excerpts = scratch.save(excerpts.dropDuplicates(KEY_COLUMNS))
        distinct_excerpts = excerpts.select(
            "wording", "seeds", "tokens", "gaps"
        ).dropDuplicates(["wording"])
        tilings = scratch.save(
            _tilings(distinct_excerpts, _build_patterns(items), min_tile)
        )

        matches = _match_items_directly(tilings, items)
        if num_templated:
            matches = matches.union(
                _match_items_by_template(
                    tilings, items.where("template IS NOT NULL"), scratch
                )
            )
        best_match = min_by(
            struct("item_id", "coverage", "tiles"),
            struct(-F.col("coverage"), "item_id", "tiles"),
        )
        aggregates = (
            F.sum("n_items").alias("n_items"),
            F.max("own_coverage").alias("own_coverage"),
        )
        match_summary = matches.groupBy("wording").agg(
            best_match.alias("best"), *aggregates
        )
        leaks = lookup(
            excerpts, match_summary.select("*", "best.*"), ["wording"], "inner"
        )
        tiles = _remap_tile_starts("doc_start", "positions")
        return materialize(
            leaks.select(
                *KEY_COLUMNS, "n_items", "item_id", "coverage", tiles, "own_coverage"
            )
        )


def _items(
    benchmark: DataFrame, min_tile: int, min_coverage: float, scratch: ScratchFolder
) -> DataFrame:
    """Return each distinct `item` with its match threshold in tokens (`needed`) and boilerplate positions (`stock`).

    `template` is set only if the boilerplate alone reaches the threshold.
    """
    deduplicated = benchmark.groupBy(text_column()).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    items = deduplicated.select(
        "item_id", xxhash64("item_id", "text").alias("item"), extract_seeds(min_tile)
    )
    items = scratch.save(items.where("size(tokens) > 0").drop("positions"))
    seed_positions = items.select("item", posexplode("seeds").alias("start", "seed"))
    items_per_seed = seed_positions.groupBy("seed").agg(
        count_distinct("item").alias("items")
    )
    boilerplate = lookup(
        seed_positions,
        items_per_seed.where(F.col("items") > MAX_ITEMS_PER_SEED),
        ["seed"],
        "left_semi",
    )
    boilerplate = boilerplate.groupBy("item").agg(
        collect_list("start"), collect_set("seed")
    )
    spans_sql = "transform(coalesce(starts, array()), start -> sequence(start, start + size(tokens) - size(seeds)))"
    return (
        items.join(boilerplate.toDF("item", "starts", "stock_seeds"), "item", "left")
        .selectExpr("*", f"sort_array(array_distinct(flatten({spans_sql}))) AS stock")
        .withColumn("needed", ceil(size("tokens") * min_coverage - 1e-9))
        .selectExpr(
            "*",
            "transform(stock, place -> tokens[place]) AS stock_tokens",
            f"{gaps_sql('stock')} AS gaps",
        )
        .selectExpr(
            "* EXCEPT (starts)",
            "if(size(stock) >= needed, xxhash64(stock_tokens, gaps), NULL) AS template",
        )
    )


def _build_patterns(items: DataFrame) -> DataFrame:
    """Build the item and template patterns to tile excerpts against.

    An item's non-boilerplate seeds only need to cover its threshold minus its boilerplate token count.
    """
    is_boilerplate = "coalesce(array_contains(stock_seeds, seed), false)"
    specific_seeds, boilerplate_seeds = (
        f"filter(seeds, seed -> {is_boilerplate} = {flag})" for flag in (False, True)
    )
    item_patterns = items.selectExpr(
        "item",
        "tokens",
        "array_repeat(false, size(tokens))",
        specific_seeds,
        "needed - size(stock)",
    )
    templates = items.where("template IS NOT NULL").groupBy(
        "template", "stock_tokens", "gaps", expr(boilerplate_seeds)
    )
    return item_patterns.union(templates.min("needed")).toDF(
        "pattern", "pattern_tokens", "pattern_gaps", "seeds", "needed"
    )


def _tilings(wordings: DataFrame, patterns: DataFrame, min_tile: int) -> DataFrame:
    """Compute tiles for each (`wording`, `pattern`) pair whose shared seeds could reach the pattern's threshold."""
    seed_index = patterns.select("pattern", "needed", explode("seeds").alias("seed"))
    seed_index = seed_index.groupBy("seed", "pattern", "needed").agg(
        (count("*") * min_tile).alias("covers")
    )
    shared_seeds = lookup(
        wordings.selectExpr("wording", "explode(array_distinct(seeds)) AS seed"),
        seed_index,
        ["seed"],
        "inner",
    )
    pairs = shared_seeds.groupBy("wording", "pattern").agg(
        expr("sum(covers) >= min(needed) AS may_reach")
    )
    pairs = lookup(
        pairs.where("may_reach"), patterns.drop("seeds"), ["pattern"], "inner"
    )
    return lookup(pairs, wordings.drop("seeds"), ["wording"], "inner").mapInArrow(
        partial(_tile_batches, min_tile), TILING_SCHEMA
    )


def _match_items_directly(tilings: DataFrame, items: DataFrame) -> DataFrame:
    matches = lookup(
        tilings, items.withColumnRenamed("item", "pattern"), ["pattern"], "inner"
    ).where("matched >= needed")
    covered_positions = "flatten(transform(tiles, tile -> sequence(tile.item_start, tile.item_start + tile.length - 1)))"
    own_coverage = f"size(array_except({covered_positions}, stock)) / greatest(size(tokens) - size(stock), 1) AS own_coverage"
    coverage = "matched / size(tokens) AS coverage"
    return matches.selectExpr(
        "wording", "1L AS n_items", "item_id", coverage, "tiles", own_coverage
    )


def _match_items_by_template(
    tilings: DataFrame, items: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Match excerpts to groups of items with the same template and token count.

    For each excerpt and group, returns the number of items that were not tiled directly and the first of them by id.
    """
    group_keys = ["template", "size"]
    items = items.selectExpr(
        "template",
        "size(tokens) AS size",
        "needed",
        "item_id",
        "item AS pattern",
        "stock",
    )
    ranked_items = scratch.save(
        with_running_totals(
            items,
            group_keys,
            ["item_id", "pattern"],
            {"rank": MergeableAggregate(F.sum, lit(1))},
        )
    )
    group_counts = ranked_items.groupBy(*group_keys, "needed").agg(
        count("*").alias("members")
    )
    directly_tiled = lookup(tilings, ranked_items, ["pattern"], "inner")
    directly_tiled = directly_tiled.groupBy("wording", *group_keys).agg(
        collect_list("rank").alias("ranks")
    )

    template_tilings = lookup(
        tilings.withColumnRenamed("pattern", "template"),
        group_counts,
        ["template"],
        "inner",
    )
    template_matches = (
        template_tilings.where("matched >= needed")
        .join(directly_tiled, ["wording", *group_keys], "left")
        .withColumn("ranks", expr("coalesce(ranks, array())"))
        .withColumn(
            "rank",
            expr("array_min(array_except(sequence(1L, size(ranks) + 1), ranks))"),
        )
    )
    first_items = lookup(
        template_matches, ranked_items.drop("needed"), [*group_keys, "rank"], "inner"
    )
    remapped = first_items.withColumn(
        "tiles", _remap_tile_starts("item_start", "stock")
    )
    return remapped.selectExpr(
        "wording", "members - size(ranks)", "item_id", "matched / size", "tiles", "0D"
    )


def _remap_tile_starts(start: str, positions: str) -> Column:
    """Remap the `start` field of each tile from an excerpt offset to an offset in the full text."""
    return transform(
        "tiles", lambda tile: tile.withField(start, get(positions, tile[start]))
    ).alias("tiles")


def _tile_batches(
    min_tile: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tilings, list_cols = (
            [],
            batch.select(["pattern_tokens", "pattern_gaps", "tokens", "gaps"]).columns,
        )
        for pattern, pattern_gaps, text, text_gaps in zip(
            *(col.to_numpy(zero_copy_only=False) for col in list_cols)
        ):
            pattern, pattern_indices = _insert_gap_sentinels(
                pattern, pattern_gaps, filler=0
            )
            text, text_indices = _insert_gap_sentinels(text, text_gaps, filler=1)
            tiles = greedy_tiles(pattern, text, min(min_tile, len(pattern)))
            tilings.append(
                [
                    (pattern_indices[pattern_start], text_indices[text_start], length)
                    for pattern_start, text_start, length in tiles
                ]
            )
        matched_counts = pa.array(
            [sum(length for _, _, length in tiles) for tiles in tilings], pa.int32()
        )
        result = batch.select(["wording", "pattern"]).append_column(
            "matched", matched_counts
        )
        yield result.append_column("tiles", pa.array(tilings, TILES_TYPE))


def _insert_gap_sentinels(
    tokens: np.ndarray, gaps: np.ndarray, filler: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert the non-matching sentinel `filler` at each gap. Returns the tokens and their original indices."""
    gap_indices = np.flatnonzero(gaps)
    return np.insert(tokens.view(np.uint64), gap_indices, filler), np.insert(
        np.arange(len(tokens)), gap_indices, 0
    )
