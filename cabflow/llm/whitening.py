"""Whitening of embedding vectors by shifted CholeskyQR.

Whitened vectors have no correlation and unit variance, so distances between
them weigh all directions alike. The components come from a QR factorisation of
the centred table of vectors, which only its triangular factor leaves:

1. each pass multiplies the orthogonalised rows with themselves (a Gram matrix,
   summed by Spark), factors it by Cholesky, and composes the factor with those
   of earlier passes; the next pass solves each row against the composed factor.
   A small shift keeps the first factorisation from breaking down, and the later
   passes remove its effect;
2. the singular value decomposition of the composed factor gives the principal
   directions and their variances.

No pass forms the covariance of badly scaled data and trusts it, which is why
small variances come out to full precision. Sums and Gram matrices, whose size
depends on the number of dimensions only, are all that reaches the Spark driver.

The fit uses each distinct vector once, so that copies do not bend it. Vectors
are whole numbers on a grid (see :func:`on_grid`), so means and distances from
the mean are exact.

Defined results: vectors that are null, empty, hold a null or non-finite entry,
or are off the grid (beyond 2**40) are left out, as are those of another
length than most; repeated rows each get their result; directions without
variance give no component, so a table of equal vectors gives no rows, like an
empty one; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir

COMPONENTS = 16
#: Orthogonalising passes at most; three are enough unless directions without variance remain.
PASSES = 4
#: A Gram matrix this close to the identity ends the passes.
ORTHOGONAL = 1e-13
#: Share of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-20
#: Whole numbers beyond this are not taken, so that sums stay exact.
GRID_LIMIT = float(1 << 40)


def on_grid(vector: Column, per_unit: float, offset: int) -> Column:
    """``vector`` as whole numbers, ``per_unit`` steps to one unit; null if an entry has no place on the grid."""
    scaled = F.transform(vector, lambda x: x.cast("double") * F.lit(float(per_unit)))
    # A comparison with null or NaN is not true.
    valid = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < F.lit(GRID_LIMIT), F.lit(False)))
    return F.when(valid & (F.size(vector) > 0), F.transform(scaled, lambda x: F.floor(x) + F.lit(offset)))


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over blocks of all vectors; its size must not depend on their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                mine = part(rows_of(batch.column(0))).ravel()
                total = mine if total is None else total + mine
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInArrow(add, f"cell long, value {kind}")
    return np.array([r.value for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()])


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram``, which is shifted where it is not positive definite in this precision."""
    unit = np.eye(len(gram))
    while True:
        try:
            return np.linalg.cholesky(gram + shift * unit).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: n distinct vectors, their sums, directions (rows) and variances, largest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of each row from the mean, times n squared; null where a long cannot hold it."""
        apart = self.n * rows - self.sums
        if rows.size and float(np.abs(apart).max()) ** 2 * rows.shape[1] >= 2.0**62:
            apart = apart.astype(object)
        return [int(x) if x < 1 << 63 else None for x in (apart * apart).sum(axis=1)]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the one column of distinct grid vectors, all of one length; None if there are none."""
    n = vectors.count()
    if not n:
        return None
    sums = summed(vectors, lambda rows: rows.sum(axis=0), "long")
    dims = len(sums)
    factor = np.eye(dims)
    for number in range(PASSES):

        def gram_of(rows: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            mine = solved((n * rows - sums) / n, factor)
            return mine.T @ mine

        gram = summed(vectors, gram_of, "double").reshape(dims, dims)
        if not gram.any() or (number and np.abs(gram - np.eye(dims)).max() < ORTHOGONAL):
            break
        shift = 0.0 if number else 11 * dims * (n + dims + 1) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        # The bound above grows with n; beyond this share it would blur the small directions for no gain.
        factor = cholesky(gram, min(shift, 1e-10 * np.trace(gram))) @ factor
    _, singular, directions = np.linalg.svd(factor if gram.any() else gram)
    variances = singular**2 / n
    explained = variances / (variances.sum() or 1.0)
    kept = slice(0, min(components, int((explained > NO_VARIANCE).sum())))
    return Whitening(n, sums, directions[kept], variances[kept], explained[kept])


def whiten(rows: DataFrame, id_column: str, vector: Column, components: int = COMPONENTS) -> DataFrame:
    """id, n, deviation, whitened, explained (arrays by component) and identity_error of every row with a vector.

    ``vector`` holds whole numbers (:func:`on_grid`). ``identity_error`` is the
    largest difference between the covariance of the distinct vectors once
    whitened and the identity matrix.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    given = rows.select(F.col(id_column).alias("id"), vector.alias("x")).where("x is not null")
    # Grouping leaves one row per distinct vector and task before anything is shuffled.
    distinct = given.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    usual = distinct.groupBy(F.size("x").alias("dims")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), "dims").first()
    schema = f"{id_column} {rows.schema[id_column].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    of_usual_length = F.size("x") == usual["dims"]
    vectors = distinct.where(of_usual_length).select("x")
    fitted = fit(vectors, components)
    size = len(fitted.variances)
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    gram = summed(vectors, lambda x: fitted.whitened(x).T @ fitted.whitened(x), "double").reshape(size, size)
    error = float(np.abs(gram / fitted.n - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = rows_of(batch.column(1))
            lists = lambda m: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, m.ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(x), fitted.n)),
                    pa.array(fitted.deviation(x), pa.int64()),
                    lists(fitted.whitened(x)),
                    lists(np.tile(fitted.explained, (len(x), 1))),
                    pa.array(np.full(len(x), error)),
                ],
                names=[id_column, "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return given.where(of_usual_length).mapInArrow(project, schema)
