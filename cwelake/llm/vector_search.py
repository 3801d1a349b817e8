"""Exact top-k search by inner product with M-trees: pages of vectors within a radius of a centre."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.llm.common import written

#: Vectors in a leaf page, entries in an inner page, vectors in a tree and queries in a block.
LEAF, FANOUT, TREE, BLOCK = 256, 16, 8192, 1024
#: Vectors from which regions are chosen, so that a tree holds neighbours.
PIVOTS = 64


class Page:
    """A node of an M-tree.

    ``centre`` and ``radius`` cover all vectors below; ``to_parent`` is the
    distance to the parent's centre.  A leaf holds ids, vectors and their
    distances to the centre, farthest first; an inner page holds pages.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, parent: np.ndarray | None = None):
        self.centre = np.round(vectors.mean(0))
        away = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = float(away.max())
        self.to_parent = 0.0 if parent is None else float(np.linalg.norm(self.centre - parent))
        self.pages: list[Page] = []
        if len(ids) <= LEAF:
            order = np.argsort(-away, kind="stable")
            self.ids, self.vectors, self.away = ids[order], vectors[order], away[order]
            return
        heads = vectors[np.linspace(0, len(ids) - 1, FANOUT).astype(int)]
        near = ((heads ** 2).sum(1)[None, :] - 2 * vectors @ heads.T).argmin(1)
        if np.bincount(near).max() > 0.9 * len(ids):  # mostly equal vectors: any even split will do
            near = np.arange(len(ids)) * FANOUT // len(ids)
        self.pages = [Page(ids[near == i], vectors[near == i], self.centre) for i in np.unique(near)]


def best_first(tree: Page, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id), best first.

    A page can't score above query*centre + |query| * radius.  Before that
    product is computed, the parent's product and the stored distance between
    the centres give a looser bound that often rules the page out.  The same
    holds for single vectors in a leaf.
    """
    length = float(np.linalg.norm(query))
    top: list[tuple[int, int]] = []
    at_root = float(query @ tree.centre)
    queue = [(-(at_root + length * tree.radius), 0, at_root, tree)]
    made = 1
    while queue:
        bound, _, at_centre, page = heapq.heappop(queue)
        least = top[0][0] if len(top) == k else -np.inf
        if -bound < least - 1e-6:
            break
        if page.pages:
            for child in page.pages:
                if at_centre + length * (child.to_parent + child.radius) < least - 1e-6:
                    continue
                product = float(query @ child.centre)
                heapq.heappush(queue, (-(product + length * child.radius), made, product, child))
                made += 1
            continue
        able = len(page.ids)
        if length:
            able = int(np.searchsorted(-page.away, -(least - 1e-6 - at_centre) / length, "right"))
        scores = page.vectors[:able] @ query
        worth = np.flatnonzero(scores >= least)
        if len(worth) > k + 1:
            cut = np.partition(scores[worth], len(worth) - k - 1)[len(worth) - k - 1]
            worth = worth[scores[worth] >= cut]
        for i in worth.tolist():
            entry = (int(scores[i]), -int(page.ids[i]))
            if entry[1] == -own_id:
                continue
            if len(top) < k:
                heapq.heappush(top, entry)
            elif entry > top[0]:
                heapq.heapreplace(top, entry)
    return sorted(top, reverse=True)


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    Returns ``query_id, rank, vec_id, score``; equal scores go to the smaller
    id.  ``vector_col`` holds arrays of whole numbers.  Vectors that are null,
    hold nulls or differ from the most frequent length take no part; rows that
    repeat an id are separate candidates, but never of their own id.  Fewer
    rows than ``k`` give all; an empty table gives none.

    Vectors are sorted by the nearest of a few pivots and cut into trees of
    bounded size, so a large region spreads over many.  Each block of queries
    then searches each tree, and only the best ``k`` per query and tree are
    shuffled.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"),
                            is_query.alias("asks"))
    usable = usable.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
    usable = written(usable.withColumn("d", F.size("v")).filter("d > 0"), "vectors")
    sizes = usable.groupBy("d").count().orderBy(F.desc("count"), "d").limit(1)
    usable = usable.join(F.broadcast(sizes.select("d")), "d").drop("d")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()
    pivots = spark.sparkContext.broadcast(np.array([r["v"] for r in sample], float))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p, v = pivots.value, _matrix(batch.column(1))
                near = ((p ** 2).sum(1)[None, :] - 2 * v @ p.T).argmin(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], ["id", "v", "near"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                part = batch.slice(at, TREE)
                tree = Page(part.column(0).to_numpy(), _matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                queries = pickle.dumps((part.column(0).to_numpy(), _matrix(part.column(1))))
                yield pa.RecordBatch.from_arrays([pa.array([queries], pa.binary())], ["queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(batch.column(0), batch.column(1)):
                tree, (ids, asked) = pickle.loads(tree.as_py()), pickle.loads(queries.as_py())
                rows = [(i, -other, score) for i, q in zip(ids.tolist(), asked)
                        for score, other in best_first(tree, q, i, k)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["query_id", "vec_id", "score"])

    regions = usable.select("id", "v").mapInArrow(placed, "id long, v array<long>, near long")
    trees = regions.repartitionByRange("near", "id").sortWithinPartitions("near", "id").select("id", "v")
    trees = written(trees.mapInArrow(grown, "tree binary"), "search-trees")
    asked = written(usable.filter("asks").select("id", "v").mapInArrow(blocks, "queries binary"), "search-queries")
    found = trees.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
