"""Whitening of vectors: uncorrelated components of unit variance, by distributed block matrices."""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import with_rank
from riskframe.session import materialize

#: Rows of one block.
BLOCK = 1024
#: Blocks whose products are added up in one task.
BLOCKS_PER_TASK = 16


@dataclasses.dataclass
class Whitening:
    n: int                 # fitted vectors
    sums: list             # their sum in each dimension, exact for whole numbers
    variances: np.ndarray  # variance along each component, falling
    total: float           # variance of all dimensions together
    directions: np.ndarray  # dimensions x components, unit columns
    identity_error: float  # largest difference between the whitened covariance and the identity


def all_finite(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def _sums(rows: DataFrame, vector: str) -> list:
    each = rows.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("sum"))
    return [r["sum"] for r in each.orderBy("pos").collect()]  # one row for each dimension


def _centred(rows: DataFrame, vector: str, sums: list, n: int) -> BlockMatrix:
    """The rows minus their mean as a matrix of blocks; ``__row`` numbers them."""
    mean = F.lit([float(s) / n for s in sums])
    centred = array_to_vector(F.zip_with(vector, mean, lambda x, m: x.cast("double") - m))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("__row", centred.alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, len(sums)).toBlockMatrix(BLOCK, len(sums))


def _covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """Transpose times matrix, divided by n.

    The JVM class can split the sum over the rows between tasks, which its Python wrapper
    leaves out; without that, one task would get all blocks.
    """
    splits = max(1, -(-n // (BLOCK * BLOCKS_PER_TASK)))
    left, right = centred.transpose()._java_matrix_wrapper, centred._java_matrix_wrapper._java_model
    scatter = BlockMatrix(left.call("multiply", right, splits), centred.colsPerBlock, centred.colsPerBlock)
    return scatter.toLocalMatrix().toArray() / n


def _project(centred: BlockMatrix, directions: np.ndarray, rows: DataFrame) -> DataFrame:
    """(__row, whitened): the rows of the matrix times ``directions``."""
    height, width = directions.shape
    block = Matrices.dense(height, width, directions.ravel(order="F").tolist())
    right = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), height, width)
    product = centred.multiply(right).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)  # stays in the JVM
    return found.select(F.col("index").alias("__row"), vector_to_array("vector").alias("whitened"))


def whiten(df: DataFrame, vector: str, order: list[str], components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """Project every vector on the directions of largest variance, each scaled to variance 1.

    Returns the rows with an array ``whitened`` (a column of that name is replaced), and what
    was fitted on all of them.  ``order`` numbers the rows; it changes no value.  Vectors that are
    null or empty, hold null or non-finite entries, or have another length than most are left out.
    Directions without variance give no component, so there may be fewer than ``components``.
    Without any vector left the table is empty and the fit is None.
    """
    sound = df.drop("whitened").where(all_finite(F.col(vector)))
    length = sound.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return sound.withColumn("whitened", F.array().cast("array<double>")), None
    rows = with_rank(sound.where(F.size(vector) == length["n"]), [*order, vector], "__row")
    n, sums = length["count"], _sums(rows, vector)
    centred = _centred(rows, vector, sums, n)
    covariance = _covariance(centred, n)
    variances, directions = np.linalg.eigh(covariance)
    first = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > len(sums) * 2**-52 * variances[-1]]
    variances, directions = variances[first], directions[:, first]
    if not first:
        empty = rows.drop("__row").withColumn("whitened", F.array().cast("array<double>"))
        return empty, Whitening(n, sums, variances, float(np.trace(covariance)), directions, 0.0)
    white = materialize(_project(centred, directions / np.sqrt(variances), rows), "whitened")
    again = _covariance(_centred(white, "whitened", _sums(white, "whitened"), n), n)
    error = float(np.abs(again - np.eye(len(first))).max())
    fit = Whitening(n, sums, variances, float(np.trace(covariance)), directions, error)
    return rows.join(white, "__row").drop("__row"), fit
