"""Whitened principal components of embeddings, found without ever forming a covariance matrix.

The vectors stay on the executors.  All that the solver asks of them is the
product of their covariance with a few directions, one Spark job for each
block of directions; what comes back has the size of those directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import stored

COMPONENTS = 16
#: Embeddings are rounded down to multiples of 1 / SCALE and moved by OFFSET, so that sums over them are exact.
SCALE, OFFSET = 64, 1_000_000
#: Vectors multiplied at once in a task.
BLOCK_ROWS = 4096
#: Residual norm, relative to the largest eigenvalue, at which an eigenvector counts as found.
TOLERANCE = 1e-14
INNER_STEPS = 6

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(block: np.ndarray, against: np.ndarray | None = None) -> np.ndarray:
    """An orthonormal basis of what the columns of ``block`` add to the orthonormal columns of ``against``."""
    for _ in range(2):  # the second pass removes what rounding left
        if against is not None:
            block = block - against @ (against.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10 * max(1.0, sizes.max(initial=0.0))]
    return block


def _corrections(product: Product, values: np.ndarray, residuals: np.ndarray, found: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of the correction equation (I - QQ')(A - value I)(I - QQ') t = -residual.

    Q holds all directions ``found`` and under work.  MINRES solves the
    equations of all residuals side by side, so a step costs one product.
    """
    def project(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    right = project(-residuals)
    beta = np.linalg.norm(right, axis=0)
    scale = beta.copy()
    safe = lambda x: np.where(x == 0, 1.0, x)
    v, v_old = right / safe(beta), np.zeros_like(right)
    w, w_old, t = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = (np.full(len(beta), x) for x in (1.0, 1.0, 0.0, 0.0))
    along, beta = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        image = project(product(v) - v * values)
        alpha = np.sum(v * image, axis=0)
        image -= alpha * v + beta * v_old
        beta_next = np.linalg.norm(image, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a new one zeroes its last entry.
        far, near = sin_old * beta, cos_old * beta
        middle, last = cos * near + sin * alpha, cos * alpha - sin * near
        size = np.hypot(last, beta_next)
        cos_old, sin_old = cos, sin
        cos, sin = last / safe(size), beta_next / safe(size)
        w, w_old = (v - middle * w - far * w_old) / safe(size), w
        t += np.where(size > 1e-14 * scale, cos * along, 0.0) * w
        along = -sin * along
        v, v_old, beta = image / safe(beta_next), v, beta_next
        if not np.any(beta > 1e-14 * np.abs(values).max()):
            break
    return project(t)


def largest_eigenpairs(product: Product, dimensions: int, wanted: int, tolerance: float = TOLERANCE,
                       inner_steps: int = INNER_STEPS, max_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive semidefinite matrix.

    ``product`` multiplies the matrix with a block of columns; nothing else is
    asked of it.  Jacobi-Davidson: each round takes the best vectors that the
    subspace holds (Rayleigh-Ritz), locks those whose residual is at most
    ``tolerance`` times the largest eigenvalue, and widens the subspace by the
    corrections of the others.  A residual that rounding keeps from falling
    any further counts as well, if it is within 100 times the tolerance.
    """
    wanted = min(wanted, dimensions)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dimensions, min(dimensions, wanted + 4))))
    images = product(basis)
    locked_values, locked = np.zeros(0), np.zeros((dimensions, 0))
    least = np.inf
    for _ in range(max_rounds):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        missing = wanted - locked.shape[1]
        vectors = basis @ turn[:, :missing]
        residuals = images @ turn[:, :missing] - vectors * values[:missing]
        norms = np.linalg.norm(residuals - locked @ (locked.T @ residuals), axis=0)
        largest = max(values[0], locked_values.max(initial=0.0))
        stuck = norms.max() >= 0.5 * least or basis.shape[1] + locked.shape[1] == dimensions
        done = norms <= tolerance * largest * (100 if stuck else 1)
        least = min(least, norms.max())
        if not np.all(done):
            done &= np.cumprod(done).astype(bool)  # lock from the top, so that none is overtaken
        count = int(done.sum())
        locked, locked_values = np.hstack([locked, vectors[:, :count]]), np.concatenate([locked_values, values[:count]])
        if locked.shape[1] == wanted:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        # The rest of the subspace goes on; beyond a fixed width only its best directions do.
        keep = slice(count, None if basis.shape[1] < 6 * wanted else count + 2 * wanted)
        basis, images = basis @ turn[:, keep], images @ turn[:, keep]
        open_pairs = slice(count, missing)
        added = _orthonormal(_corrections(product, values[open_pairs], residuals[:, open_pairs],
                                          np.hstack([locked, vectors[:, open_pairs]]), inner_steps), np.hstack([locked, basis]))
        if not added.shape[1]:  # nothing new to add: a fresh direction goes on
            added = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((dimensions, 1)), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise RuntimeError(f"eigenvectors did not settle within {max_rounds} rounds; least residual {least:g}")


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors of a column ``x`` as matrices of up to ``BLOCK_ROWS`` rows, stored."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.column(0).slice(at, BLOCK_ROWS)
                yield pa.record_batch([pa.array([len(part)], pa.int64()), pa.array(
                    [part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary())], ["n", "rows"])

    return stored(vectors.select("x").mapInArrow(pack, "n long, rows binary"), "embeddings")


class Covariance:
    """The covariance of stored vectors, as far as products with it go.

    The vectors are centred before they are multiplied, so large means cost no digits.
    """

    def __init__(self, blocks: DataFrame, n: int, sums: np.ndarray):
        self.blocks, self.n, self.mean = blocks, n, sums / n

    def _summed(self, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum over all blocks of what ``of`` makes of a centred block, added up on the executors."""
        mean = self.mean

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for rows in batch.column(0):
                    total += of(np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        out = np.zeros(shape)
        parts = self.blocks.select("rows").mapInArrow(add, "at long, value double")
        for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
            out.flat[row["at"]] = row["value"]
        return out / self.n

    def __matmul__(self, directions: np.ndarray) -> np.ndarray:
        return self._summed(lambda rows: rows.T @ (rows @ directions), directions.shape)

    def trace(self) -> float:
        return float(self._summed(lambda rows: np.sum(rows * rows, keepdims=True), (1, 1))[0, 0])


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Principal components of every vector, scaled to unit variance.

    Components are fitted on the distinct vectors, each counted once, rounded
    down to multiples of 1/64.  Gives a row per input row and component, with
    the component's number from 1 by falling variance: the id column,
    ``component``, ``n`` (distinct vectors), ``deviation`` (n * n times the
    squared distance of the rounded vector, in units of 1/64, from the mean;
    exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Null and empty vectors and those with null or non-finite entries have no
    rows, nor have vectors of another length than most (of equally common
    lengths, the longest counts).  Repeated rows each have theirs.  Directions
    without variance are no components, so if all vectors are equal, or there
    are none, the result is empty.
    """
    spark = vectors.sparkSession
    schema = f"id {dict(vectors.dtypes)[id_col]}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    names = [id_col, *[part.split()[0] for part in schema.split(", ")[1:]]]
    if lengths is None:
        return spark.createDataFrame([], schema).toDF(*names)
    rows = rows.where(F.size("vector") == lengths.length).select("id", _whole(F.col("vector")).alias("x"))
    fitted = rows.select("x").distinct()
    blocks = _blocks(fitted)
    n, sums = _sums(blocks, lengths.length)
    covariance = Covariance(blocks, n, np.array(sums, dtype=float))
    trace = covariance.trace()
    if not trace:
        return spark.createDataFrame([], schema).toDF(*names)
    values, directions = largest_eigenpairs(covariance.__matmul__, lengths.length, components)
    real = values > 1e-12 * values[0]
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ (covariance @ scaled) - np.eye(len(values))).max())
    mean = covariance.mean

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        parts = (x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean) @ scaled
        return pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), scaled.shape[1]).cast(pa.list_(pa.float64()))

    total = F.lit([int(s) for s in sums])
    gaps = F.zip_with("x", total, lambda x, s: F.lit(n).cast("long") * x - s)
    wide = lambda d: d.cast("decimal(19,0)")
    distance = F.coalesce(  # 64 bits are enough for most tables, and much faster
        F.aggregate(gaps, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d))).cast("decimal(38,0)"),
        F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + wide(d) * wide(d)).cast("decimal(38,0)")))
    shares = F.lit([float(v / trace) for v in values])
    return rows.select("id", distance.alias("deviation"), F.posexplode(project("x")).alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")).toDF(*names)


def _sums(blocks: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of stored vectors and their exact sums by dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for batch in batches:
            for rows in batch.column(0):
                block = np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, length)
                total += np.concatenate([block.sum(axis=0), [len(block)]])
        yield pa.record_batch([pa.array(np.arange(length + 1)), pa.array(total)], ["at", "value"])

    found = blocks.select("rows").mapInArrow(add, "at long, value long").groupBy("at").agg(F.sum("value").alias("value"))
    *sums, n = [row["value"] for row in sorted(found.collect(), key=lambda row: row["at"])]
    return n, sums


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    found = whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    # A deviation beyond 64 bits, possible from some hundred million vectors on, has no value here.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
