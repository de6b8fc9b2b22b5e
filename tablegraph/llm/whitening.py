"""Principal components of embeddings, scaled to equal variance, by distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Scratch

BLOCK_ROWS = 1024


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The entries times ``scale``, rounded down; null for a vector with a null or non-finite entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def number_rows(df: DataFrame, scratch: Scratch) -> DataFrame:
    """``df`` with the column ``row``, which counts from 0 without gaps.

    Only the number of rows of each partition is summed up on the way.
    """
    df = scratch.write(df.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = df.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = np.r_[0, np.cumsum([s["count"] for s in sizes], dtype=np.int64)].tolist()
    firsts = df.sparkSession.createDataFrame([(s.part, n) for s, n in zip(sizes, before)], "part bigint, before bigint")
    return (df.withColumn("part", part).join(F.broadcast(firsts), "part")
            .withColumn("row", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "place", "before"))


def block_matrix(rows: DataFrame, centre: np.ndarray) -> BlockMatrix:
    """(row, vector) less ``centre``, in blocks of all columns; rows that are missing are zeros."""
    centred = F.zip_with("vector", F.array(*map(F.lit, centre.tolist())), lambda v, c: v.cast("double") - c)
    table = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(table, numCols=len(centre)).toBlockMatrix(BLOCK_ROWS, len(centre))


def covariance(rows: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the ``n`` vectors of (row, vector), with divisor ``n``."""
    blocks = block_matrix(rows, mean)
    # all products have one place in the result, so they are summed in several parts first;
    # the Python method has no argument for the number of parts
    parts = 1 + blocks.numRows() // (16 * BLOCK_ROWS)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, len(mean), len(mean)).toLocalMatrix().toArray() / n


class Whitening:
    """Whitening of integer vectors, fitted on each different vector once.

    ``vectors`` has an id and an array of whole numbers. Null vectors are left out, as
    are those of another length than most have (of equally common lengths the greater
    counts). Repeated rows and ids stay rows of their own; a null id stays null; other
    columns are not read. ``n`` and ``sums`` are the number and the exact sums of the
    different vectors, ``variances`` the eigenvalues of their covariance from the
    greatest down, ``components`` its unit eigenvectors in columns, and ``identity_error``
    the greatest distance of the whitened vectors' covariance from the identity. An empty
    table has no components. A component without variance whitens to 0.

    The fit needs one row of counts for each dimension and a square matrix of them on the
    driver; the vectors stay distributed.
    """

    def __init__(self, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "vector", most_components: int = 4):
        scratch = Scratch(vectors.sparkSession, "whitening")
        rows = number_rows(vectors.select(vectors[id_column].alias("id"), vectors[vector_column].alias("vector"))
                           .where("vector is not null"), scratch)
        lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length = lengths.length if lengths else 0
        self.rows = rows.where(F.size("vector") == length)
        fit = scratch.write(self.rows.groupBy("vector").agg(F.min("row").alias("row")))
        sums = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
        self.sums, self.n = [s[1] for s in sums], sums[0][2] if sums else 0
        self.identity_error = None
        if not sums:
            self.variances, self.components = np.empty(0), np.empty((0, 0))
            self.whitened = self.rows.select("id", "vector", F.array().cast("array<double>").alias("whitened"))
            return
        mean = np.array([s / self.n for s in self.sums])
        variances, components = np.linalg.eigh(covariance(fit, self.n, mean))
        self.variances, self.components = variances[::-1].clip(0), components[:, ::-1]
        varied = self.variances > self.variances[0] * length * np.finfo(float).eps
        scale = np.where(varied, 1 / np.sqrt(np.where(varied, self.variances, 1)), 0)
        matrix = (self.components * scale)[:, :most_components]
        one_block = vectors.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(*matrix.shape, matrix.ravel("F")))], 1)
        projected = block_matrix(self.rows, mean).multiply(BlockMatrix(one_block, *matrix.shape)).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
        projected = projected.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
        self.whitened = scratch.write(self.rows.join(projected, "row"))
        again = self.whitened.join(fit.select("row"), "row", "left_semi").select("row", F.col("whitened").alias("vector"))
        means = again.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()
        apart = covariance(again, self.n, np.array([m[1] for m in means])) - np.diag(varied[:most_components].astype(float))
        self.identity_error = float(np.abs(apart).max())

    def deviation(self, vector: Column) -> Column:
        """Sum of the squares of (n * entry - sum of the fitted entries); null if it exceeds a bigint."""
        apart = F.zip_with(vector, F.array(*map(F.lit, self.sums)).cast("array<bigint>"),
                           lambda v, s: F.try_subtract(F.try_multiply(v, F.lit(self.n)), s))
        return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
