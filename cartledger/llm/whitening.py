"""Whitens embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are stored in blocks of rows. The centred blocks form a distributed matrix; its
product with its own transpose gives the scatter, whose eigenvectors are found on the
driver because it has one row per dimension only. A second product projects all rows.

Before the scatter, each task condenses its rows to a triangular factor with the same
product, so that what is shuffled doesn't grow with the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.session import materialize

BLOCK_ROWS = 4096
SCALE, SHIFT = 1024, 100_000  # a stored entry is floor(SCALE * entry) + SHIFT
LARGEST = 2.0 ** 40  # entries beyond it have no exact whole number to be stored as
RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Whole-number vectors, ``BLOCK_ROWS`` to a row, with their ids and sums."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def block(part: int, place: int, ids: list, rows: list) -> pa.RecordBatch:
        values = np.concatenate(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([place], pa.int32()),
             pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
             pa.array([values.ravel()], pa.list_(pa.int64())),
             pa.array([values.sum(axis=0)], pa.list_(pa.int64()))],
            names=["part", "place", "ids", "entries", "sums"])

    def gather(batches):
        part, place, waiting, ids, rows = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = np.floor(flat.reshape(-1, dimensions) * SCALE).astype(np.int64) + SHIFT
            start = 0
            while start < len(values):
                end = min(len(values), start + BLOCK_ROWS - waiting)
                ids.append(batch.column("vec_id").slice(start, end - start))
                rows.append(values[start:end])
                waiting, start = waiting + end - start, end
                if waiting == BLOCK_ROWS:
                    yield block(part, place, ids, rows)
                    place, waiting, ids, rows = place + 1, 0, [], []
        if waiting:
            yield block(part, place, ids, rows)

    return vectors.mapInArrow(gather, f"part int, place int, ids array<{id_type}>, "
                                      "entries array<bigint>, sums array<bigint>")


def _scatter(blocks: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The centred rows' product with their own transpose."""
    size = len(mean)

    def condense(batches):
        factor = np.zeros((size, size))
        for batch in batches:
            for entries in batch.column("entries"):
                rows = entries.values.to_numpy().reshape(-1, size) - mean
                factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([factor.tobytes()])],
            names=["part", "factor"])

    factors = blocks.select("entries").mapInArrow(condense, "part int, factor binary")
    matrix = BlockMatrix(factors.rdd.map(lambda row: (
        (row.part, 0), DenseMatrix(size, size, np.frombuffer(row.factor), isTransposed=True))), size, size)
    return matrix.transpose().multiply(matrix).toLocalMatrix().toArray()


def _projected(blocks: DataFrame, mean: np.ndarray, directions: np.ndarray) -> DataFrame:
    """block and the projected rows of each block, as one list of lists."""
    size, kept = directions.shape

    def centre(batches):
        for batch in batches:
            for number, entries in zip(batch.column("block"), batch.column("entries")):
                # The product needs blocks of one height, so a short one ends in zeros.
                rows = np.zeros((BLOCK_ROWS, size))
                values = entries.values.to_numpy().reshape(-1, size)
                rows[:len(values)] = values - mean
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()], pa.int32()),
                                                  pa.array([rows.tobytes()])], names=["block", "rows"])

    centred = blocks.select("block", "entries").mapInArrow(centre, "block int, rows binary")
    context = blocks.sparkSession.sparkContext
    matrix = BlockMatrix(centred.rdd.map(lambda row: (
        (row.block, 0), DenseMatrix(BLOCK_ROWS, size, np.frombuffer(row.rows), isTransposed=True))), BLOCK_ROWS, size)
    onto = BlockMatrix(context.parallelize([((0, 0), DenseMatrix(size, kept, directions.ravel(order="F")))], 1),
                       size, kept)
    return blocks.sparkSession.createDataFrame(
        matrix.multiply(onto).blocks.map(lambda block: (block[0][0], block[1].toArray().tolist())),
        "block int, whitened array<array<double>>")


def _deviations(blocks: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """block, ids and the exact squared distance of each row from the mean, times n squared."""
    def measure(batches):
        for batch in batches:
            found = []
            for entries in batch.column("entries"):
                apart = entries.values.to_numpy().reshape(-1, len(sums)) * n - sums
                # Whole numbers wrap around; the rough sum tells which results are too large.
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * 0.999
                found.append(pa.array((apart * apart).sum(axis=1), mask=~fits))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("ids"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(found))],
                names=["block", "ids", "deviations"])

    ids = blocks.schema["ids"].dataType.simpleString()
    return blocks.select("block", "ids", "entries").mapInArrow(
        measure, f"block int, ids {ids}, deviations array<bigint>")


def _identity_error(rows: DataFrame, kept: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened components of embeddings (vec_id, embedding).

    Vectors that are NULL, empty or hold a NULL, NaN, infinite or immense entry are left
    out, and so are those of another length than the most frequent one (the longest of
    equally frequent ones). Returns one row per vector and component: vec_id, component
    (from 1, by falling variance), n (vectors used), deviation (exact; NULL beyond 64
    bits), whitened, explained (share of all variance) and identity_error. Components
    without variance, as when all vectors are equal, have no rows. Repeated rows count
    each time.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", entries.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    nothing = vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {RESULT}")
    if common is None:
        return nothing
    blocks = materialize(_blocks(usable.where(F.size("vector") == common), common), "whitening")
    n, width = blocks.agg(F.sum(F.size("ids")), F.max("place") + 1).first()
    totals = blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
    sums = np.array([row["sum"] for row in totals.orderBy("at").collect()], dtype=np.int64)
    mean = sums / n
    variances, directions = np.linalg.eigh(_scatter(blocks, mean) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = int(np.count_nonzero(variances[:components] > variances[0] * common * np.finfo(float).eps))
    if variances[0] <= 0 or not kept:
        return nothing
    blocks = blocks.withColumn("block", F.col("part") * width + F.col("place"))
    found = _projected(blocks, mean, directions[:, :kept] / np.sqrt(variances[:kept]))
    rows = materialize(_deviations(blocks, n, sums).join(found, "block").select(F.inline(
        F.arrays_zip("ids", "deviations", F.slice("whitened", 1, F.size("ids")).alias("whitened")))).toDF(
            "vec_id", "deviation", "whitened"), "whitening")
    shares = F.array(*[F.lit(float(v)) for v in variances[:kept] / variances.sum()])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(_identity_error(rows, kept)).alias("identity_error"))
