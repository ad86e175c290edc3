"""Nearest vectors by inner product: random projections, a kd-tree and a stopping test.

Vectors are projected to a few dimensions with normally distributed weights.
The projected squared distance, divided by the true one, then follows a
chi-square distribution.  A kd-tree over the projections hands out candidates
in the order of projected distance, and each is verified on the original
vectors.  The search stops once a vector nearer than the worst result so far
would hardly lie that far out in the projection.

The largest inner product is the smallest distance after one more component
has brought all candidates to the same length.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
# Projected dimensions, and the chance that a true neighbour passes the stopping test.
DIMENSIONS = 24
CONFIDENCE = 0.85
LEAF = 256
# Leaves verified before the first stopping test.
FIRST_LEAVES = 3
# Candidates and queries that meet in one task.
INDEX_BLOCK = 25_000
QUERY_BLOCK = 5_000


def chi_square_quantile(p: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation of the chi-square quantile."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


class ProjectionTree:
    """A kd-tree over projected vectors, kept as its leaves and their boxes.

    Vectors are stored leaf by leaf; ``order`` gives their original places.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7) -> None:
        squares = (vectors**2).sum(axis=1)
        self.length = float(squares.max())
        rest = np.sqrt(np.maximum(self.length - squares, 0))
        self.weights = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
        points = np.column_stack([vectors, rest]) @ self.weights
        leaves, open_nodes = [], [np.arange(len(vectors))]
        while open_nodes:
            node = open_nodes.pop()
            if len(node) <= LEAF:
                leaves.append(node)
                continue
            own = points[node]
            axis = int(np.argmax(np.ptp(own, axis=0)))
            half = np.argpartition(own[:, axis], len(node) // 2)  # halves equal points too
            open_nodes += [node[half[:len(node) // 2]], node[half[len(node) // 2:]]]
        self.order = np.concatenate(leaves)
        self.leaf = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])
        self.vectors, self.points = vectors[self.order], points[self.order]
        self.norms = (self.points**2).sum(axis=1)
        self.verified = 0  # inner products computed so far

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the ``k`` nearest, ties to smaller ids, without ``own``.

        The leaves nearest in the projection are verified first.  A candidate
        is passed over once a vector nearer than the worst result so far would
        hardly lie as far out in the projection as it does.
        """
        place = np.append(query, 0.0) @ self.weights
        gap = np.maximum(self.low - place, 0) + np.maximum(place - self.high, 0)
        box = (gap**2).sum(axis=1)
        limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)
        base = float(query @ query) + self.length
        found, scores = np.zeros(0, np.int64), np.zeros(0)

        def reach() -> float:
            """How far out in the projection a result may still lie."""
            return limit * max(base - 2 * scores[-1], 0) if len(scores) == k else np.inf

        def verify(more: np.ndarray) -> None:
            nonlocal found, scores
            self.verified += len(more)
            products = self.vectors[more] @ query
            if len(scores) == k:
                near = products >= scores[-1]
                more, products = more[near], products[near]
            more = self.order[more]
            other = ids[more] != own
            found, scores = np.append(found, more[other]), np.append(scores, products[other])
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[best], scores[best]

        near = np.zeros(len(box), bool)
        near[np.argsort(box)[:FIRST_LEAVES]] = True
        verify(np.flatnonzero(near[self.leaf]))
        open_ = ~near & (box <= reach())
        waiting = np.flatnonzero(open_[self.leaf])
        if open_.mean() > 0.3:  # reading all points in a row is faster than picking many of them
            distance = (self.norms - 2 * (self.points @ place))[waiting] + place @ place
        else:
            distance = self.norms[waiting] - 2 * (self.points[waiting] @ place) + place @ place
        # Nearest projections first, in steps that each tighten the reach for the next.
        done = -np.inf
        for part in (0.3, 0.6, 1.0):
            far = part * reach() if len(scores) == k else np.inf
            verify(waiting[(distance > done) & (distance <= far)])
            done = max(done, far)
        return found, scores


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` candidates of largest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; every usable row is a
    candidate and those that meet ``is_query`` are queries, which never find
    their own ``vec_id``.  Returns ``(query_id, rank, vec_id, score)``, all
    candidates if there are fewer than ``k``.  Vectors that are not usable, or
    not of the commonest length, take no part.

    Of equal vectors only the ``k + 1`` smallest ids can be results, so the
    others are left out before the search.  Candidates and queries meet in
    blocks of bounded size.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .filter(usable(F.col("embedding"))))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (length["n"] if length else 0))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = (rows.withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1)
                  .select("vec_id", "embedding"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // INDEX_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def spread(frame: DataFrame, own: str, own_blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("block", "query_block", "vec_id", "embedding", F.lit(asks).alias("asks")))

    met = (spread(candidates, "block", blocks, "query_block", query_blocks, False)
           .unionByName(spread(rows.filter("asks").select("vec_id", "embedding"),
                               "query_block", query_blocks, "block", blocks, True)))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        matrix = flat.reshape(len(ids), -1)
        queries, out = np.flatnonzero(asks), []
        if len(queries) and not asks.all():
            own_ids = ids[~asks]
            tree = ProjectionTree(matrix[~asks])
            for q in queries:
                found, scores = tree.search(matrix[q], own_ids, ids[q], k)
                out.append((np.full(len(found), ids[q]), own_ids[found], scores))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(parts, names=["query_id", "vec_id", "score"])

    found = met.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
