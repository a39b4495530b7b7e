"""Whitening of embeddings: projection on principal components, each of variance 1.

Vectors are centred, numbered and laid out as a distributed block matrix.  Its
transpose times itself gives the scatter matrix, which is as small as the
square of the dimensions, so its eigenvectors are found on the Spark driver.
A second block product projects all rows.  Products are split along the rows,
so no task holds more than a fixed number of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.session import Workspace

#: Numbers in one block of the matrix, and blocks multiplied in one task.
BLOCK_ENTRIES, BLOCKS_PER_TASK = 1 << 18, 16
#: Added to floor(1024 * c), so that scaled entries are positive whole numbers.
SHIFT = 100_000


@dataclass
class Components:
    """What a fit found: rows and sums per dimension, eigenvalues and their shares of the variance, unit axes as columns."""

    n: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray


def numbered(rows: DataFrame, work: Workspace) -> DataFrame:
    """The rows, written, with their position ``row``: 0, 1, 2 and so on without gaps."""
    placed = work.settle(rows.withColumn("place", F.monotonically_increasing_id()))  # partition * 2 ** 33 + position in it
    sizes = sorted(placed.groupBy(F.shiftright("place", 33)).count().collect())  # one row per written partition
    starts = list(accumulate((n for _, n in sizes), initial=0))
    firsts = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "part long, start long")
    return (placed.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(firsts), "part")
            .withColumn("row", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "start", "place"))


def column_sums(rows: DataFrame, values: str) -> list:
    """The sum of each entry of the arrays ``values``; exact for whole numbers."""
    sums = rows.select(F.posexplode(values)).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return [total for _, total in sorted(sums)]


def block_matrix(rows: DataFrame, values: str, n: int, sums: list) -> BlockMatrix:
    """The arrays ``values``, less their mean, as the rows of a matrix."""
    mean = F.lit([total / n for total in sums])
    centred = rows.select(F.col("row").alias("index"), array_to_vector(F.zip_with(values, mean, lambda v, m: v - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums))
    return matrix.toBlockMatrix(max(1, BLOCK_ENTRIES // len(sums)), len(sums))


def covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The product of the transposed matrix and itself, divided by ``n``."""
    # The Python method can't split the rows, and would send all of them to the task of the one resulting block.
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(rows: DataFrame, values: str, components: int, work: Workspace) -> tuple[DataFrame, Components]:
    """``row`` and ``whitened`` (an array, one entry per component) for every row, and the components.

    ``rows`` comes from ``numbered`` and holds at least one row; the arrays
    ``values`` have one length and no null or non-finite entries.  Components
    are ordered by falling variance.  Those without any, as where all vectors
    lie in a plane, can't be scaled to 1 and are left out.
    """
    spark, n = rows.sparkSession, rows.count()
    sums = column_sums(rows, values)
    matrix = block_matrix(rows, values, n, sums)
    spread = covariance(matrix, n)
    variances, axes = (x[..., ::-1] for x in np.linalg.eigh((spread + spread.T) / 2))
    found = min(components, int(np.count_nonzero(variances > variances[0] * len(sums) * np.finfo(float).eps)))
    fit = Components(n, sums, variances[:found], variances[:found] / (np.trace(spread) or 1.0), axes[:, :found])
    if not found:
        return rows.select("row", F.array().cast("array<double>").alias("whitened")), fit
    scale = DenseMatrix(len(sums), found, (fit.axes / np.sqrt(fit.variances)).ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scale)], 1), len(sums), found))
    points = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    return work.settle(spark.createDataFrame(points, "row long, whitened array<double>")), fit


def identity_error(points: DataFrame, fit: Components) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest difference of an entry."""
    found = covariance(block_matrix(points, "whitened", fit.n, column_sums(points, "whitened")), fit.n)
    return float(np.abs(found - np.eye(len(found))).max())


def squared_deviation(values: str, fit: Components) -> Column:
    """The sum over dimensions of (n * value - sum) ** 2, exact; null where 64 bits can't hold it."""
    parts = F.zip_with(values, F.lit(fit.sums), lambda v, s: F.try_subtract(F.try_multiply(v, F.lit(fit.n)), s))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whitening_report(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: its whitened value, and how well the components fit.

    ``embeddings`` needs ``vec_id`` and ``embedding``.  Entries are compared
    as floor(1024 * c) + SHIFT.  Vectors that are null or hold null or
    non-finite entries are left out, and so are those of another length than
    most (of equally frequent lengths, the longest counts).  Repeated rows
    count each time.  Without usable vectors the result is empty.
    """
    work = Workspace(embeddings.sparkSession, "whitening")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + F.lit(SHIFT).cast("long"))
    vectors = embeddings.filter(F.col("embedding").isNotNull() & usable).select("vec_id", scaled.alias("x"))
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if length is None or not length["length"]:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = numbered(vectors.filter(F.size("x") == length["length"]), work)
    points, fit = whiten(rows, "x", components, work)
    if not len(fit.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(points, fit)
    return (rows.select("row", "vec_id", squared_deviation("x", fit).alias("deviation")).join(points, "row")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("vec_id").cast("long"), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(fit.explained.tolist()), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
