"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one block of integer vectors.

The inner product is not a metric, so each vector is augmented with one component that places it on a common sphere.
With that component set to 0 for queries, a smaller distance means a larger inner product. Distances are used only
for pruning, with a margin for rounding error. The scores themselves are exact.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

from keelbook.llm.arrays import positions_in_lists

LOWEST, HIGHEST = -(2**63), 2**63 - 1
FLOAT_EXACT_LIMIT = 2.0**52
ROUNDING_MARGIN = 1e-5

# The number of pages each query visits grows by this factor every round.
STEP_GROWTH = 3

VISIT_DTYPE = np.dtype(
    [
        ("query", np.int64),
        ("page", np.int64),
        ("distance", np.float64),
        ("bound", np.float64),
    ]
)


class Page(NamedTuple):
    """A tree node. `targets` holds vector ids in a leaf and child page numbers in an internal node.

    Every vector in an entry's subtree is within the covering radius of the entry's vector. Page 0 is the
    root, which uses the origin as its parent.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_capacity: int) -> list[Page]:
    """Bulk-load a tree level by level, assigning each vector to the nearest sampled routing vector."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng, pages = np.random.default_rng(0), []
    pending = deque([(np.arange(len(ids)), np.zeros(augmented.shape[1]))])
    while pending:
        members, parent = pending.popleft()
        is_leaf = len(members) <= page_capacity
        if is_leaf:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            entries, groups = _split(augmented, members, page_capacity, rng)
            targets = len(pages) + len(pending) + 1 + np.arange(len(groups))
            children = list(zip(groups, augmented[entries]))
            radii = np.array(
                [
                    np.linalg.norm(augmented[group] - centre, axis=1).max()
                    for group, centre in children
                ]
            )
            pending += children
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                radii,
                np.linalg.norm(augmented[entries] - parent, axis=1),
            )
        )
    return pages


def _split(
    augmented: np.ndarray,
    members: np.ndarray,
    page_capacity: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return routing entries and their groups, halving any group with over half the members, even if all are equal."""
    pivots = rng.choice(
        members,
        min(page_capacity - 1, -(-2 * len(members) // page_capacity)),
        replace=False,
    )
    nearest = (augmented[members] @ augmented[pivots].T).argmax(axis=1)
    groups = [
        (pivots[index], members[nearest == index]) for index in np.unique(nearest)
    ]
    balanced = [
        (pivot, part)
        for pivot, group in groups
        for part in np.array_split(group, 2 if 2 * len(group) > len(members) else 1)
    ]
    return np.array([pivot for pivot, _ in balanced]), [part for _, part in balanced]


class BestFirstSearch:
    """Best-first top-k search for a batch of queries. A query never matches the vector with its own id.

    Each query has a priority queue of pages, ordered by distance lower bound. In each round, all queries
    dequeue their best pages, and each page is read once for all the queries that dequeued it.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._pages = pages
        self._ids = query_ids
        self._queries = queries
        self._k = k
        self._points = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        max_norm = pages[0].parent_distances.max()
        self._squares, self._margins = (
            self._lengths**2 + max_norm**2,
            ROUNDING_MARGIN * (self._lengths + max_norm),
        )
        self._floats_are_exact = self._lengths.max() * max_norm < FLOAT_EXACT_LIMIT

        self._hits = [np.zeros((3, 0), np.int64)]
        self._unranked = 0
        self._last_scores = np.full(len(queries), LOWEST)
        self._last_ids = np.full(len(queries), HIGHEST)
        self._reach = np.full(len(queries), np.inf)
        self.products_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top `k` matches. Ties go to the smaller id."""
        queue = np.zeros(len(self._queries), VISIT_DTYPE)
        pages_per_round = 1
        queue["query"], queue["distance"] = np.arange(len(queue)), self._lengths
        while len(queue):
            queue = queue[np.lexsort((queue["bound"], queue["query"]))]
            is_selected = (
                positions_in_lists(np.bincount(queue["query"])) < pages_per_round
            )
            batch = queue[is_selected][
                np.argsort(queue["page"][is_selected], kind="stable")
            ]
            children = [
                self._visit(visits)
                for visits in np.split(
                    batch, np.flatnonzero(np.diff(batch["page"])) + 1
                )
            ]
            self._rank()
            queue = np.concatenate(
                [queue[~is_selected], *(visits for visits in children if len(visits))]
            )
            queue = queue[queue["bound"] <= self._reach[queue["query"]]]
            pages_per_round = min(pages_per_round * STEP_GROWTH, len(self._pages))
        queries, ids, scores = self._hits[0]
        return self._ids[queries], ids, scores

    def _visit(self, visits: np.ndarray) -> np.ndarray:
        """Scan one page for a group of queries and return the child visits to enqueue."""
        page = self._pages[visits["page"][0]]
        # By the triangle inequality, stored parent distances give a lower bound without reading the entry's vector.
        lower_bounds = (
            np.abs(visits["distance"][:, None] - page.parent_distances) - page.radii
        )
        may_match = lower_bounds <= self._reach[visits["query"], None]
        queries = visits["query"][may_match.any(axis=1)]
        entries = np.flatnonzero(may_match.any(axis=0))
        products = self._points[queries] @ page.vectors[entries].astype(np.float64).T
        self.products_computed += products.size
        if page.is_leaf:
            if not self._floats_are_exact:
                products = (
                    self._queries[queries].astype(object) @ page.vectors[entries].T
                ).clip(LOWEST, HIGHEST)
            self._offer(queries, page.targets[entries], products.astype(np.int64))
            return visits[:0]

        children = np.empty(products.shape, VISIT_DTYPE)
        children["query"], children["page"] = queries[:, None], page.targets[entries]
        children["distance"] = self._distances(queries[:, None], products)
        children["bound"] = children["distance"] - page.radii[entries]
        return children.ravel()

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, columns = np.nonzero(scores >= self._last_scores[queries, None])
        queries, ids, scores = hits = np.stack(
            [queries[rows], ids[columns], scores[rows, columns]]
        )
        is_better = (scores > self._last_scores[queries]) | (
            ids <= self._last_ids[queries]
        )
        self._hits.append(hits[:, is_better & (ids != self._ids[queries])])
        self._unranked += self._hits[-1].shape[1]
        if self._unranked > self._k * len(self._queries):
            self._rank()

    def _rank(self) -> None:
        """Keep each query's top `k` hits and use the k-th to tighten its search radius."""
        queries, ids, scores = hits = np.concatenate(self._hits, axis=1)
        hits = hits[:, np.lexsort((ids, ~scores, queries))]
        ranks = positions_in_lists(np.bincount(queries))
        self._hits, self._unranked = [hits[:, ranks < self._k]], 0
        queries, ids, scores = hits[:, (ranks == self._k - 1) & (hits[2] > LOWEST)]
        self._last_ids[queries], self._last_scores[queries] = ids, scores
        self._reach[queries] = self._distances(queries, scores) + self._margins[queries]

    def _distances(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * products, 0))
