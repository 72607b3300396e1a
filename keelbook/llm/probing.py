"""Score texts by looking up their keys' levels in a log-frequency Bloom filter of any size.

A small filter is broadcast. A large one is split into shard groups (*slabs*), and the texts into *blocks*. Each
block sends each shard group one packed list of distinct keys and receives one byte per key, so a frequent key
is shuffled only once per block. Shard groups are replicated as needed to bound the lookups per replica.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length
from pyspark.sql.types import StructType

from keelbook.llm.arrays import flatten_lists, list_array, lengths_to_offsets
from keelbook.llm.bloom import concat_shards, probe_levels, assign_shards
from keelbook.llm.frames import (
    chunks,
    map_chunks,
    unpack_columns,
    pack_columns,
    per_text,
)
from keelbook.sources.scratch import materialize

BLOCK_BYTES = 3 << 20
SLAB_BYTES = 8 << 20
TEXT_BYTES_PER_SLAB_COPY = 32 << 20
KEYS_PER_PROBE = 1 << 19


@dataclass(frozen=True)
class StoredFilter:
    """A filter stored as a materialized table of `shard`, `size` and `words`. Empty shards have no row."""

    shards: DataFrame
    shard_count: int

    def loaded_bytes(self) -> int:
        """Return an upper bound on the filter's in-memory size, including an offset and an empty word per shard."""
        return 8 * (
            self.shards.selectExpr("coalesce(sum(size), 0)").first()[0]
            + 2 * self.shard_count
        )


@dataclass(frozen=True)
class Scorer:
    """Scoring callbacks: `keys` extracts keys and per-text offsets; `scores` takes the keys' levels and the offsets."""

    keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def __call__(
        self, texts: pa.Array, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score each text. `get_levels` is called with the distinct keys in ascending order."""
        keys, offsets = self.keys(texts)
        distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return self.scores(get_levels(distinct_keys)[inverse_indices], offsets)


@dataclass(frozen=True)
class ShardGroups:
    """Groups of consecutive shards. Group `i` holds the `width` shards starting at `i * width`."""

    shard_count: int
    width: int

    @property
    def count(self) -> int:
        return -(-self.shard_count // self.width)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return assign_shards(keys, self.shard_count) // self.width


def add_scores(
    docs: DataFrame, stored: StoredFilter, scorer: Scorer, max_broadcast_bytes: int
) -> DataFrame:
    """Add a `score` column. Scores are the same whether or not the filter is small enough to broadcast."""
    filter_bytes = stored.loaded_bytes()
    if filter_bytes <= max_broadcast_bytes:
        return _score_by_broadcast(docs, stored, scorer)
    width = min(
        max(stored.shard_count * SLAB_BYTES // filter_bytes, 1), stored.shard_count
    )
    return _score_by_shard_group(
        docs.drop("score"),
        stored.shards,
        ShardGroups(stored.shard_count, width),
        scorer,
    )


def _score_by_broadcast(
    docs: DataFrame, stored: StoredFilter, scorer: Scorer
) -> DataFrame:
    shard_sizes = stored.shards.select("shard", "size")
    shard_words = stored.shards.select("shard", "words")
    bloom_filter = concat_shards(
        stored.shard_count, shard_sizes.collect(), shard_words.toLocalIterator()
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(texts, partial(probe_levels, *broadcast_filter.value)))

    # A column expression lets the score share a Python worker with other columns derived from the text.
    return docs.drop("score").withColumn("score", per_text(score_texts, "double"))


def _score_by_shard_group(
    docs: DataFrame, shards: DataFrame, groups: ShardGroups, scorer: Scorer
) -> DataFrame:
    # Materialize the row ids before using them so that task retries cannot change them.
    indexed = docs.select(
        *pack_columns(docs), monotonically_increasing_id().alias("block")
    )
    indexed = indexed.withColumn("bytes", octet_length("text"))
    texts = materialize(
        map_chunks(indexed, _assign_block_id, indexed.schema, BLOCK_BYTES),
        long_texts=True,
    )
    n_replicas = (texts.agg(F.sum("bytes")).first()[0] or 0) // (
        groups.count * TEXT_BYTES_PER_SLAB_COPY
    ) + 1

    # Both passes over the blocks read all their columns, so that Spark shuffles the texts only once.
    blocks = texts.drop("bytes").groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _build_lookup_requests(groups, scorer, block),
        "block long, slab long, keys array<long>",
    )
    requests = requests.selectExpr("*", f"pmod(xxhash64(block), {n_replicas}) AS copy")
    replicas = shards.selectExpr(
        "*",
        f"shard DIV {groups.width} AS slab",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS copy",
    )
    responses = (
        requests.groupBy("slab", "copy")
        .cogroup(replicas.groupBy("slab", "copy"))
        .applyInArrow(
            lambda group_requests, slab: _lookup_levels(groups, group_requests, slab),
            "block long, slab long, levels array<byte>",
        )
    )
    schema = StructType([texts.schema["text"], texts.schema["row"]]).add(
        "score", "double"
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    scored = cogrouped.applyInArrow(
        lambda block, block_responses: _score_block(
            groups, scorer, block, block_responses
        ),
        schema,
    )
    return scored.select(*unpack_columns(docs), "score")


def _assign_block_id(chunk: pa.RecordBatch) -> pa.RecordBatch:
    return chunk.set_column(
        chunk.schema.get_field_index("block"),
        "block",
        pa.repeat(chunk["block"][0], len(chunk)),
    )


def _build_lookup_requests(
    groups: ShardGroups, scorer: Scorer, block: pa.Table
) -> pa.Table:
    distinct_keys, _ = np.unique(
        scorer.keys(block["text"].combine_chunks())[0], return_counts=True
    )
    key_groups = groups.of(distinct_keys)
    group_ids, counts = np.unique(key_groups, return_counts=True)
    keys = list_array(
        distinct_keys[np.argsort(key_groups, kind="stable")].view(np.int64),
        lengths_to_offsets(counts),
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(group_ids)),
            "slab": group_ids,
            "keys": keys,
        }
    )


def _lookup_levels(groups: ShardGroups, requests: pa.Table, slab: pa.Table) -> pa.Table:
    local_shard_ids = slab["shard"].to_numpy() % groups.width
    words, bounds = concat_shards(
        groups.width,
        zip(local_shard_ids, slab["size"].to_numpy()),
        zip(local_shard_ids, slab["words"].to_pylist()),
    )
    responses = []
    for key_lists in requests["keys"].chunks:
        for batch_slice in chunks(key_lists.value_lengths(), KEYS_PER_PROBE):
            keys, lengths = flatten_lists(key_lists[batch_slice])
            levels = probe_levels(
                words,
                bounds,
                keys.view(np.uint64),
                assign_shards(keys, groups.shard_count) % groups.width,
            )
            responses.append(list_array(levels, lengths_to_offsets(lengths)))
    return requests.select(["block", "slab"]).append_column(
        "levels", pa.chunked_array(responses, pa.list_(pa.int8()))
    )


def _score_block(
    groups: ShardGroups, scorer: Scorer, block: pa.Table, responses: pa.Table
) -> pa.Table:
    def get_levels(distinct_keys: np.ndarray) -> np.ndarray:
        levels = np.empty(len(distinct_keys), np.int8)
        levels_by_group = responses.sort_by("slab")["levels"].combine_chunks()
        levels[np.argsort(groups.of(distinct_keys), kind="stable")] = flatten_lists(
            levels_by_group
        )[0]
        return levels

    scores = scorer(block["text"].combine_chunks(), get_levels)
    return block.select(["text", "row"]).append_column("score", pa.array(scores))
