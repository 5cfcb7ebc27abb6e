"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

The centred vectors become the rows of a distributed block matrix. Its
transpose times itself is the scatter matrix, as wide as a vector is long, so
the driver can find its eigenvectors; the block matrix times the whitening
matrix projects every row. Entries are whole numbers (``quantised``), so sums
over all rows are exact in any order.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.staging import staged
from emporia.streaming.replay import file_order

COMPONENTS = 8
# Rows of one matrix block, and blocks that one task multiplies.
BLOCK_ROWS, BLOCKS_A_TASK = 4096, 8
SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double, exact_deviation decimal(38,0)")


def quantised(entry: Column) -> Column:
    """An entry as a whole number, in steps of 1/1024."""
    return F.floor(F.lit(1024) * entry.cast("double")) + F.lit(100_000)


def complete_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and whole-number entries ``x`` of the rows whose vector has only finite entries."""
    odd = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return table.where((F.size(column) > 0) & ~odd).select("vec_id", F.transform(column, quantised).alias("x"))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``, with many tasks sharing the long side."""
    tasks = -(-rows.numRowBlocks // BLOCKS_A_TASK)
    # The Python method lacks the argument that splits the long side; without it one task would get all rows.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that turn centred rows into whitened ones, and the share of the variance each explains.

    A direction in which the rows do not vary has no column.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > values.sum() * 1e-12]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance)


def whiten(table: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: see ``SCHEMA``.

    Rows whose vector is null, empty or has a null or non-finite entry are
    left out. ``n`` counts the others, ``whitened`` is the row's place along
    the component, ``explained`` the component's share of the variance.
    ``exact_deviation`` is the squared distance from the mean times n squared;
    ``deviation`` is the same number, or null where 64 bits can't hold it.
    ``identity_error`` is how far the covariance of the result is from the
    identity at most. There are fewer components if the vectors are shorter or
    don't vary enough, and no rows if none varies. Repeated rows count as often
    as they occur. Vectors of different lengths raise a ValueError.
    """
    spark = table.sparkSession
    vectors = staged(complete_vectors(table, column), "vectors")
    sums = {r["i"]: r for r in vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")).collect()}
    if len({r["n"] for r in sums.values()}) > 1:
        raise ValueError("the vectors differ in length")
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, width = sums[0]["n"], len(sums)
    totals = F.array(*[F.lit(sums[i]["total"]).cast("bigint") for i in range(width)])

    # n times the distance from the mean is whole, so centring rounds once.
    gaps = staged(file_order(vectors).select("vec_id", F.col("_file_pos").alias("index"), F.zip_with(
        "x", totals, lambda x, total: x * F.lit(n).cast("bigint") - total).alias("gaps")), "centred")
    centred = MLUtils.convertVectorColumnsFromML(gaps.select(
        "index", array_to_vector(F.transform("gaps", lambda g: g / F.lit(n))).alias("vector")), "vector")
    rows = IndexedRowMatrix(centred, n, width).toBlockMatrix(BLOCK_ROWS, width)
    matrix, explained = whitening_matrix(scatter(rows) / n, components)
    if not len(explained):
        return spark.createDataFrame([], SCHEMA)

    right = IndexedRowMatrix(spark.sparkContext.parallelize(list(enumerate(matrix.tolist())), 1))
    projected = rows.multiply(right.toBlockMatrix(width, len(explained))).toIndexedRowMatrix()
    placed = MLUtils.convertVectorColumnsToML(
        callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("index", "vector"), "vector")
    whole = F.aggregate("gaps", F.lit(0).cast("decimal(38,0)"), lambda total, g: (
        total + g.cast("decimal(19,0)") * g.cast("decimal(19,0)")).cast("decimal(38,0)"))
    result = staged(gaps.join(placed, "index").select(
        "vec_id", whole.alias("exact_deviation"), vector_to_array("vector").alias("whitened")), "whitened")
    return result.select("vec_id", "exact_deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
        F.col("exact_deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("i") + 1).alias("explained"),
        F.lit(identity_error(result, len(explained))).alias("identity_error"), "exact_deviation")


def identity_error(result: DataFrame, width: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    covariance = result.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
