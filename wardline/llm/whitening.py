"""Whitening of embeddings: uncorrelated components of variance 1.

Entries are taken to a grid of 1/64. Rows, centred on the mean, are indexed
into the blocks of a distributed matrix; its transpose times itself gives the
scatter, whose eigenvectors are found locally, and a second product of
distributed matrices projects all rows onto them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.tables import saved

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000
#: Numbers in a block of the distributed matrix (2 MB).
BLOCK_NUMBERS = 1 << 18


class Whitening(NamedTuple):
    """Distinct vectors ``n``, their ``sums``, and the components by falling variance, one per column of ``matrix``."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


def _grid(vectors: DataFrame, column: str) -> DataFrame:
    """Usable rows as ``vec_id, x, index``: x is the vector on the grid, ``index`` counts from 0 without gaps."""
    entry = F.col(column).cast("array<double>")
    finite = ~F.exists(entry, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(finite)
    x = F.transform(entry, lambda c: F.floor(c * STEPS) + SHIFT)
    rows = saved(rows.select("vec_id", x.alias("x"), F.monotonically_increasing_id().alias("row")), "vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return rows.withColumnRenamed("row", "index")
    if rows.where(F.size("x") != usual["size"]).limit(1).count():
        rows = saved(rows.where(F.size("x") == usual["size"]).withColumn("row", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("row", 33)
    sizes = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}  # one row per written part
    before, shifts = 0, []
    for number in sorted(sizes):
        shifts.append((number, before - (number << 33)))
        before += sizes[number]
    shift = F.broadcast(rows.sparkSession.createDataFrame(shifts, "part bigint, shift bigint"))
    return rows.withColumn("part", part).join(shift, "part").select("vec_id", "x", (F.col("row") + F.col("shift")).alias("index"))


def _sums(fit: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of rows, and their sums per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0)
        for batch in batches:
            rows = _matrix(batch.column(0))
            total = rows.sum(axis=0) if not n else total + rows.sum(axis=0)
            n += len(rows)
        if n:
            yield pa.record_batch([pa.array([n] * len(total)), pa.array(range(len(total)), pa.int32()), pa.array(total)], ["n", "at", "total"])

    kind = "double" if dict(fit.dtypes)[column] == "array<double>" else "bigint"
    parts = fit.select(column).mapInArrow(add, f"n bigint, at int, total {kind}")
    found = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), np.array([r["total"] for r in found])


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def _blocks(rows: DataFrame, mean: np.ndarray, n_rows: int) -> BlockMatrix:
    """Centred rows in blocks, placed by ``index``; rows that are missing are 0."""
    centre = F.array(*[F.lit(float(m)) for m in mean])
    vector = array_to_vector(F.zip_with("x", centre, lambda a, m: a - m))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", vector.alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, n_rows, len(mean)).toBlockMatrix(max(1, BLOCK_NUMBERS // len(mean)), len(mean))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)  # a product reads its factors several times


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times itself.

    The rows are summed in as many tasks as there are blocks of them;
    PySpark's own ``multiply`` would take all of them to one task.
    """
    java = centred._java_matrix_wrapper._java_model
    splits = -(-centred.numRows() // centred.rowsPerBlock)
    product = centred.transpose()._java_matrix_wrapper.call("multiply", java, splits)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _fitted(fit: DataFrame, n_rows: int, components: int) -> Whitening:
    n, sums = _sums(fit, "x")
    scatter = _scatter(_blocks(fit, sums / n, n_rows)) / n
    variance, vectors = np.linalg.eigh(scatter)
    variance, vectors = variance[::-1][:components], vectors[:, ::-1][:, :components]
    real = variance > 1e-12 * max(np.trace(scatter), 1e-300)
    return Whitening(n, sums, vectors[:, real] / np.sqrt(variance[real]), variance[real] / max(np.trace(scatter), 1e-300))


def _deviation(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Squared distance of each row from the mean, times n squared, as an exact whole number.

    Null where it does not fit into 64 bits.
    """

    def measure(x: pa.Array) -> pa.Array:
        apart = n * _matrix(x).astype(object if n > 1 << 40 else np.int64) - sums
        if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0**63:
            total = (apart.astype(object) ** 2).sum(axis=1)
            return pa.array([int(t) if t < 1 << 63 else None for t in total], pa.int64())
        return pa.array((apart**2).sum(axis=1).astype(np.int64))

    return rows.select("vec_id", "index", F.arrow_udf(measure, "bigint")("x").alias("deviation"))


def whiten_vectors(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project the vectors in ``column`` onto their strongest components, scaled to variance 1.

    Returns one row per row of ``vectors`` and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors,
    which alone the mean and covariance are taken over), ``deviation`` (squared
    distance from the mean on the grid, times n squared), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity at most).

    Null vectors, empty ones and those with a null or non-finite entry are left
    out, as are those of a length other than the most common one. Repeated rows
    and ids are each projected. Components without variance are left out, so
    a table of equal vectors gives no rows, as an empty one does.
    """
    spark = vectors.sparkSession
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = _grid(vectors, column)
    n_rows = rows.count()
    if not n_rows:
        return spark.createDataFrame([], schema)
    fit = saved(rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    model = _fitted(fit, n_rows, components)
    k = model.matrix.shape[1]
    if not k:
        return spark.createDataFrame([], schema)

    centred = _blocks(rows, model.sums / model.n, n_rows)
    onto = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*model.matrix.shape, model.matrix.ravel("F")))], 1)
    projected = centred.multiply(BlockMatrix(onto, centred.colsPerBlock, k))
    found = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index bigint, z array<double>")
    placed = _deviation(rows, model.n, model.sums).join(found, "index").join(fit.select("index", F.lit(True).alias("first")), "index", "left")
    placed = saved(placed, "whitened")

    pairs = F.transform("z", lambda a: F.transform("z", lambda b: a * b))
    _, products = _sums(placed.where("first").select(F.flatten(pairs).alias("pairs")), "pairs")
    error = float(np.abs(products.reshape(k, k) / model.n - np.eye(k)).max())
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    each = placed.select("vec_id", "deviation", F.posexplode("z").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
