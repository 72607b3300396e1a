"""Connected components, root finding and reachability, in a number of passes that is logarithmic in the path length.

Each pass is checkpointed to the shared folder, so lineage stays short and a lost executor costs only one pass.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelbook.operators.relational import lookup, union_all
from keelbook.sources.scratch import ScratchFolder, materialize

JUMPS_PER_PASS = 3

# Maximum number of walks per node that mix edge types (`lane`), in addition to one walk per edge type.
MIXED_WALKS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`: the lowest node it is connected to.

    That lowest node has no row of its own. The algorithm alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither adds edges, and both
    need only the minimum of a neighborhood, so no task ever holds all neighbors of a high-degree node.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        oriented_edges = (
            edges.toDF("a", "b")
            .where("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        edges = scratch.save(oriented_edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.save(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "component"))


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges to their roots by pointer jumping. Returns `node`, `status`, `root` and `depth`.

    A walk is `rooted` if it ends at a node without a parent, `dangling` if the last parent does not
    exist, and a `cycle` if it never ends. Each node tracks the farthest ancestor it has `reached`; a
    jump appends the walk of the `next` node, so every pass multiplies the distance covered.
    """
    walks = edges.toDF("node", "next").selectExpr(
        "node",
        "node AS reached",
        "next",
        "0L AS depth",
        "if(next IS NULL, 'rooted', NULL) AS status",
    )
    finished_walks, distance_covered = [], 1
    with ScratchFolder(edges.sparkSession) as scratch:
        while True:
            all_walks = union_all([*finished_walks, walks])
            finished_walks.append(walks.where("status IS NOT NULL"))
            walks = walks.where("status IS NULL")
            for _ in range(JUMPS_PER_PASS):
                walks = _jump_pointers(walks, all_walks)
            distance_covered *= JUMPS_PER_PASS + 1

            progress = Observation()
            walks = scratch.save(
                walks.observe(
                    progress, expr("max(if(status IS NULL, NULL, depth)) AS deepest")
                )
            )
            # Depths are contiguous, so if no walk ended near the current depth limit, none ends beyond it.
            if (progress.get["deepest"] or 0) < distance_covered - 2:
                break
        return materialize(
            union_all([*finished_walks, walks]).selectExpr(
                "node",
                "coalesce(status, 'cycle') AS status",
                "if(status IS NULL, NULL, reached) AS root",
                "if(status IS NULL, NULL, depth) AS depth",
            )
        )


def find_descendants(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the `seeds` and their descendants over (node, parent, lane) edges, where `lane` is a zero-based edge type.

    A node may have several parents, and edges may form cycles. Every pass joins the walks to those of their
    last nodes, which doubles their length. Keeping all walks would take quadratic space, so each node keeps
    a few. When those find no new nodes, the search restarts from all edges, ending only when no single edge
    adds a node. The result is therefore exact, and chains of one edge type or of single parents take few passes.
    """
    edge_type_sql = f"CASE WHEN lane = onward_lane THEN lane WHEN onward IS NOT NULL THEN ~pmod(hash(onward), {MIXED_WALKS}) END"
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.save(edges.toDF("node", "last", "lane").dropna().distinct())
        visited_batches = [scratch.save(seeds.toDF("node").dropna().distinct())]
        walks = None
        while True:
            visited, is_restart = union_all(visited_batches), walks is None
            walks = edges.join(visited, "node", "left_anti") if is_restart else walks
            # A null `last` marks a walk that has reached a visited node.
            continuations = _prune_walks(walks) if is_restart else walks
            continuations = continuations.unionByName(
                visited, allowMissingColumns=True
            ).toDF("last", "onward", "onward_lane")
            extended_walks = lookup(walks, continuations, ["last"], "inner").selectExpr(
                "node", "onward AS last", f"{edge_type_sql} AS lane"
            )
            extended_walks, new_node_count = scratch.save_counted(
                _prune_walks(extended_walks), "last IS NULL"
            )
            if new_node_count:
                visited_batches.append(
                    extended_walks.where("last IS NULL").select("node")
                )
                walks = extended_walks.join(visited_batches[-1], "node", "left_anti")
            elif is_restart:
                return materialize(visited)
            else:
                visited_batches, walks = [scratch.save(visited)], None


def _prune_walks(walks: DataFrame) -> DataFrame:
    return (
        walks.groupBy("node", "lane")
        .agg(F.min("last").alias("last"))
        .select("node", "last", "lane")
    )


def _jump_pointers(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    continuations = all_walks.selectExpr(
        "node AS target", "struct(reached, next, depth, status) AS onward"
    )
    # Finished walks join on their own node to avoid the skew that a null join key would cause.
    joined = walks.selectExpr("*", "if(status IS NULL, next, node) AS target").join(
        continuations, "target", "left"
    )
    can_advance = "status IS NULL AND onward IS NOT NULL"
    return joined.selectExpr(
        "node",
        f"if({can_advance}, onward.reached, reached) AS reached",
        f"if({can_advance}, onward.next, next) AS next",
        f"if({can_advance}, depth + 1 + onward.depth, depth) AS depth",
        f"if({can_advance}, onward.status, coalesce(status, 'dangling')) AS status",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with the minimum of that node's neighborhood."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return (
        lookup(edges, min_neighbors, ["low"])
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the lowest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired_edges = lookup(edges, min_neighbors, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbor has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND any(is_high) AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
