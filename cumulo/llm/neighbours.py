"""Nearest neighbours by inner product, searched in a tree of k-means clusters."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.llm.columns import materialize

#: Vectors that the tree is fitted on, at most; all vectors are indexed.
FITTED_VECTORS = 20_000
BRANCHES = 8
LEAF_VECTORS = 100
#: Queries compared with all vectors to find how many leaves to visit, and the recall wanted.
CALIBRATION_QUERIES = 100
RECALL = 0.97
#: Vectors and queries that one task compares at a time.
BLOCK = 4096


class ClusterTree:
    """K-means clusters of clusters.  Vectors carry one more component, under
    which the nearest by distance is the one with the largest inner product."""

    def __init__(self, vectors: np.ndarray, norm: float):
        self.norm = norm
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(self.lifted(vectors), np.random.default_rng(0))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(np.empty((0, rows.shape[1])))
        self.leaf.append(-1)
        different = np.unique(rows, axis=0) if len(rows) > LEAF_VECTORS else rows[:1]
        if len(different) <= BRANCHES:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return node
        centres = different[rng.choice(len(different), BRANCHES, replace=False)]
        for _ in range(10):
            nearest = self._nearest(rows, centres)
            centres = np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(BRANCHES)])
        nearest = self._nearest(rows, centres)
        used = np.unique(nearest)
        self.centres[node] = centres[used]
        self.children[node] = [self._grow(rows[nearest == i], rng) for i in used]
        return node

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.empty(len(vectors), np.int32)
        rows = self.lifted(vectors)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, at = waiting.pop()
            if self.leaf[node] >= 0:
                found[at] = self.leaf[node]
            elif len(at):
                nearest = self._nearest(rows[at], self.centres[node])
                waiting += [(child, at[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` leaves, best first: the closest cluster seen so far is always opened next."""
        point = np.append(query / (np.linalg.norm(query) or 1) * self.norm, 0)
        queue, order = [(0.0, 0)], []
        while queue and len(order) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                order.append(self.leaf[node])
            else:
                for child, distance in zip(self.children[node], ((self.centres[node] - point) ** 2).sum(axis=1), strict=True):
                    heapq.heappush(queue, (float(distance), child))
        return order


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, added up in one fixed order so that equal vectors score alike."""
    total = np.zeros((len(queries), len(vectors)))
    for i in range(queries.shape[1]):
        total += queries[:, i:i + 1] * vectors[:, i]
    return total


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for each query, without those of its own id; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    for start in range(0, len(queries), 256):
        scores = inner_products(queries[start:start + 256], vectors)
        scores[query_ids[start:start + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for query_id, row, bound in zip(query_ids[start:start + 256], scores, least, strict=True):
            at = np.flatnonzero((row >= bound) & (row > -np.inf))
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            found.append((np.full(len(at), query_id), ids[at], row[at]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _matrix(column) -> np.ndarray:
    return np.array([np.asarray(vector, np.float64) for vector in column])


def _best(rows: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows whose vector is not null, not zero, of the usual length and finite throughout."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that satisfies ``is_query``.

    ``is_query`` is a condition on the column ``vec_id``.  Gives ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product.  A row
    is no neighbour of its own id.  Rows with one id and vector count once; if
    the rows of a query's id differ, its smallest vector is searched for.
    Unusable vectors take no part; see ``usable_vectors``.

    A tree of clusters, fitted on a bounded sample, gives every vector a leaf.
    A query visits leaves best first.  How many is found beforehand: some
    queries are compared with all vectors, and the visits grow until the leaves
    seen hold the wanted share of their true neighbours.  Large leaves and
    their queries are split into blocks.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    spark = vectors.sparkSession
    norm = usable.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("most")).first().most
    if norm is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).toPandas()
    tree = ClusterTree(_matrix(sample.vector), float(np.sqrt(norm)))

    @F.arrow_udf("int")
    def leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.assign(batch.flatten().to_numpy().reshape(len(batch), -1)) if len(batch) else [], pa.int32())

    index = materialize(usable.distinct().withColumn("leaf", leaf("vector")))
    queries = index.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query"))
    visits = _calibrated_visits(index, queries, tree, k, recall)

    @F.arrow_udf("array<int>")
    def visited(batch: pa.Array) -> pa.Array:
        return pa.array([tree.visits(query, visits) for query in batch.flatten().to_numpy().reshape(len(batch), -1)]
                        if len(batch) else [], pa.list_(pa.int32()))

    routes = materialize(queries.select("query_id", "query", F.explode(visited("query")).alias("leaf")))
    sizes = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        routes.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "leaf")
    sizes = F.broadcast(materialize(sizes))  # one row per leaf of a tree of bounded size
    share = lambda name, count: F.pmod(F.xxhash64(name), F.col(count))
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    stock = index.join(sizes, "leaf").select(
        "leaf", share("vec_id", "blocks").alias("block"), all_of("query_blocks").alias("query_block"), "vec_id", "vector")
    asked = routes.join(sizes, "leaf").select(
        "leaf", all_of("blocks").alias("block"), share("query_id", "query_blocks").alias("query_block"), "query_id", "query")

    def compare(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_rows(wanted.query_id.to_numpy(), _matrix(wanted["query"]), rows.vec_id.to_numpy(), _matrix(rows.vector), k)

    keys = ["leaf", "block", "query_block"]
    found = stock.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(index: DataFrame, queries: DataFrame, tree: ClusterTree, k: int, recall: float) -> int:
    """How many leaves a query must visit to see the wanted share of its true neighbours."""
    probes = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(CALIBRATION_QUERIES).toPandas()
    if probes.empty:
        return 1
    matrix, ids = _matrix(probes["query"]), probes.query_id.to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                best = nearest_rows(ids, matrix, batch.vec_id.to_numpy(), _matrix(batch.vector), k)
                yield best.merge(batch[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    truth = _best(index.mapInPandas(scan, "query_id long, vec_id long, score double, leaf int"), k).toPandas()
    place = {query_id: {leaf: i + 1 for i, leaf in enumerate(tree.visits(query, tree.leaves))}
             for query_id, query in zip(ids, matrix, strict=True)}
    needed = sorted(place[query_id][leaf] for query_id, leaf in zip(truth.query_id, truth.leaf, strict=True))
    return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
