"""Whitened embeddings: projections on the principal components, each of variance one.

The centred rows form a distributed block matrix.  Its transpose times itself is the scatter matrix, which is small: its
eigenvectors are found in one place.  Multiplying the block matrix by the whitening matrix projects all rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainsilo.llm.common import store
from grainsilo.llm.vectors import finite, integers, matrix
from grainsilo.sources.tables import read_table

BLOCK_ROWS = 1024
# Row blocks that one task multiplies; their products are added up afterwards.
BLOCKS_A_TASK = 32
# Variance below this share of the largest is rounding, not a component.
SMALLEST = 1e-12


def numbered(rows: DataFrame) -> DataFrame:
    """Store ``rows`` with a column ``at`` that counts them from 0."""
    kept = store(rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    before = kept.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return kept.withColumn("part", part).join(before, "part").withColumn("at", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "before")


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """The rows (at, v) as blocks of full width, kept for several multiplications."""
    last = count // BLOCK_ROWS

    def gather(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        block = key[0].as_py()
        values = np.zeros((count - last * BLOCK_ROWS if block == last else BLOCK_ROWS, width))
        values[group["at"].to_numpy() % BLOCK_ROWS] = matrix(group["v"], width)
        return pa.table({"block": [block], "rows": [len(values)], "bytes": [values.tobytes(order="F")]})

    blocks = rows.groupBy(F.floor(F.col("at") / BLOCK_ROWS).alias("block")).applyInArrow(gather, "block long, rows long, bytes binary")
    blocks = blocks.rdd.map(lambda r: ((r.block, 0), Matrices.dense(r.rows, width, np.frombuffer(r.bytes))))
    return BlockMatrix(blocks, BLOCK_ROWS, width, count, width).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(centred: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.  Row blocks are multiplied in many tasks, not in that of the one resulting block."""
    tasks = max(1, ceil(centred.numRowBlocks / BLOCKS_A_TASK))
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def whitening(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """A column for each principal component, divided by its deviation, and the components' shares of all variance."""
    variance, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > SMALLEST * variance.max()]
    return directions[:, order] / np.sqrt(variance[order]), variance[order] / max(np.trace(covariance), np.finfo(float).tiny)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    Components x become ``floor(256 * x)``.  Mean and covariance are those of the n different vectors.  ``deviation`` is the exact sum
    over dimensions of ``(n * x - sum of x) ^ 2``, ``explained`` the component's share of all variance and ``identity_error`` the
    largest entry by which the whitened covariance departs from the identity.  Vectors that are null, empty or hold null or
    non-finite components take no part, nor do those without the commonest length (of equally common ones the longest).  Repeated rows are
    returned each.  Components without variance are left out, so an empty table or a single vector gives no rows.
    """
    spark = vectors.sparkSession
    used = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v")).where(finite("v"))
    lengths = used.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 1
    used = used.where(F.size("v") == width).select("vec_id", integers("v").alias("x"))
    # Two hashes of 64 bits stand for a vector.
    hashes = (F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))
    fit = numbered(used.select("x").distinct())
    sums = [r.s for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    n = fit.count()

    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = block_matrix(fit.select("at", F.transform("x", lambda x, i: x - F.element_at(mean, i + 1)).alias("v")), n, width) if n else None
    columns, explained = whitening(scatter(centred) / n, components) if n else (np.zeros((1, 0)), np.zeros(0))
    kept = len(explained)
    names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not kept:
        return spark.createDataFrame([], names)
    by = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, columns.ravel(order="F")))]), width, kept)
    projected = callMLlibFunc("getIndexedRows", centred.multiply(by).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = store(projected.select(F.col("index").alias("at"), vector_to_array("vector").alias("w")))
    centred._java_matrix_wrapper._java_model.blocks().unpersist(False)

    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    products = projected.agg(*[F.avg(F.col("w")[i] * F.col("w")[j]) for i, j in pairs]).first()
    error = max(abs(p - (i == j)) for p, (i, j) in zip(products, pairs))

    totals = F.array(*[F.lit(s).cast("long") for s in sums])
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)
    exact = lambda x: x.cast("decimal(38,0)")
    squares, with_sums = exact(add(F.transform("x", lambda x: x * x))), exact(add(F.zip_with("x", totals, lambda x, s: x * s)))
    deviation = exact(exact(squares * n) * n) - exact(exact(with_sums * 2) * n) + exact(F.lit(str(sum(s * s for s in sums))))
    classes = fit.select("at", *hashes, exact(deviation).alias("deviation")).join(projected, "at").drop("at")
    rows = used.select("vec_id", *hashes).join(classes, ["a", "b"])
    return rows.select("vec_id", "deviation", F.posexplode("w").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in explained])[F.col("i")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first four principal components."""
    return whiten(read_table(spark, base_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
