"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from proxylens.llm.shared import saved

#: Entries become whole numbers, ``floor(GRID * entry) + SHIFT``, so sums over them are exact.
GRID, SHIFT = 1024.0, 100_000
#: Entries of this size and more have no exact place on the grid; vectors that hold one are left out.
TOO_LARGE = 2.0**40
#: A direction with less than this part of all variance counts as having none.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``directions`` (one unit row per component) and their ``variances``, with what they were fitted on."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Each row of whole-number vectors in units of the components' standard deviations."""
        return (whole - self.sums / self.n) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def _on_grid(entries: np.ndarray) -> np.ndarray:
    return np.floor(entries.astype(np.float64) * GRID).astype(np.int64) + SHIFT


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(TOO_LARGE), F.lit(False))), F.lit(False))


def _packed(vectors: DataFrame) -> DataFrame:
    """``dims, n, entries``: the vectors (one column) as blocks of rows of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(0).value_lengths())
            for dims in np.unique(lengths):
                block = batch.column(0).filter(pa.array(lengths == dims))
                entries = block.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"dims": [int(dims)], "n": [len(block)], "entries": [entries.tobytes()]}, schema=schema)

    schema = pa.schema([("dims", pa.int32()), ("n", pa.int64()), ("entries", pa.binary())])
    return vectors.mapInArrow(pack, "dims int, n long, entries binary")


def _summed(blocks: DataFrame, dims: int, size: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``work(block)``, ``size`` numbers, over all blocks. Each task adds up its own blocks first."""
    dtype = {"double": np.float64, "long": np.int64}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            for entries in batch.column(0):
                total += work(_on_grid(np.frombuffer(entries.as_buffer(), np.float64).reshape(-1, dims)))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size, dtype=np.int32), "value": total})

    parts = blocks.select("entries").mapInArrow(add, f"place int, value {kind}")
    total = np.zeros(size, dtype)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():  # ``size`` rows, whatever the table holds
        total[row["place"]] = row["value"]
    return total


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``basis``; the second pass removes what rounding leaves."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def leading_directions(product: Callable[[np.ndarray], np.ndarray], dims: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` right singular vectors of X with the largest singular values, and these values squared.

    ``product(q)`` returns Xᵀ(Xq) and ``total`` is the sum of all squared singular values. Golub-Kahan-Lanczos steps
    build orthonormal bases on both sides in which X is bidiagonal. A left vector u = Xp is as long as the table, so
    only its p is kept: products with u, and so its full reorthogonalisation, follow from Xᵀu. Where a basis spans
    all that X makes of it, a new start is drawn beside it, so equal singular values are all found. Stops when the
    leading vectors have converged and what is left of ``total`` is less than the last of them, at ``dims`` steps at
    the latest.
    """
    draw = np.random.default_rng(11)
    least = np.sqrt(total * NO_VARIANCE)
    right, left, back, diagonal, above = [], [], [], [], []  # ``left`` holds each p, ``back`` each Xᵀu
    v, beta = None, 0.0
    while len(right) < dims:
        if v is None:
            v, beta = _orthogonal(draw.standard_normal(dims), right), 0.0
            v /= np.linalg.norm(v)
        above.append(beta)
        right.append(v)
        p = v - beta * left[-1] if beta else v
        w = product(p)
        for _ in range(2 if left else 0):
            shares = np.array(left) @ w  # uᵢ · Xp
            p, w = p - np.array(left).T @ shares, w - np.array(back).T @ shares
        alpha = np.sqrt(max(p @ w, 0.0))
        alpha = alpha if alpha > least else 0.0
        diagonal.append(alpha)
        left.append(p / alpha if alpha else np.zeros(dims))
        back.append(w / alpha if alpha else np.zeros(dims))
        rest = _orthogonal(back[-1] - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        v = rest / beta if beta > least else None
        small = np.diag(diagonal) + np.diag(above[1:], 1)
        outer, values, inner = np.linalg.svd(small)
        if len(values) >= wanted:
            hidden = total - (values**2).sum()
            open_part = np.abs(outer[-1, :wanted]) * (beta if v is not None else 0.0)
            if hidden < values[wanted - 1] ** 2 and (open_part <= 1e-14 * values[0]).all():
                break
    return inner[:wanted] @ np.array(right), values[:wanted] ** 2


def fit_whitening(blocks: DataFrame, dims: int, components: int) -> Whitening:
    """Fits ``components`` directions on all ``blocks`` of vectors with ``dims`` entries.

    Every step reads the blocks once: a task multiplies its centred rows with the current vector and the result with
    the same rows again, and the tasks' sums are added up. Spark's driver holds vectors of ``dims`` numbers only.
    """
    n = blocks.agg(F.sum("n")).first()[0]
    sums = _summed(blocks, dims, dims, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    total = float(_summed(blocks, dims, 1, lambda x: np.array([((x - mean) ** 2).sum()]))[0])

    def product(q: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(blocks, dims, dims, both)

    if total == 0:
        return Whitening(n, sums, np.zeros((0, dims)), np.zeros(0), 0.0)
    directions, squares = leading_directions(product, dims, total, min(components, dims))
    varied = squares > total * NO_VARIANCE
    return Whitening(n, sums, directions[varied], squares[varied] / n, total / n)


def identity_error(blocks: DataFrame, dims: int, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    k = len(fitted.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        z = fitted.apply(x)
        return np.r_[z.sum(axis=0), (z.T @ z).ravel()]

    found = _summed(blocks, dims, k + k * k, moments) / fitted.n
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's coordinates along the ``components`` directions of largest variance, each of variance 1.

    Vectors that are null or empty, or that hold null, non-finite or huge (2^40) entries, are left out; so are those
    whose length is not the most common one (the longest of equally common ones). Repeated rows and null ids count
    row by row. Directions without variance are left out: equal vectors give no rows, nor does an empty table.
    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` vectors fitted, ``deviation`` (the vector's
    squared distance from the mean, times n squared, on the whole-number grid; null beyond the range of long),
    ``whitened, explained`` (the component's part of all variance) and ``identity_error`` of the whole result.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).filter(_usable(F.col("vector")))
    id_type = usable.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    blocks = saved(_packed(usable.select("vector")), "vectors")
    common = blocks.groupBy("dims").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = common["dims"]
    blocks = blocks.filter(F.col("dims") == dims)
    fitted = fit_whitening(blocks, dims, components)
    k = len(fitted.variances)
    if k == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    error, explained = identity_error(blocks, dims, fitted), fitted.variances / fitted.total_variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            whole = _on_grid(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(rows, dims))
            far = whole * fitted.n - fitted.sums
            exact = (far * far).sum(axis=1)  # whole numbers wrap around, so this is right wherever the result fits
            fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                    "n": np.full(rows * k, fitted.n),
                    "deviation": pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                    "whitened": fitted.apply(whole).ravel(),
                    "explained": np.tile(explained, rows),
                    "identity_error": np.full(rows * k, error),
                }
            )

    return usable.filter(F.size("vector") == dims).mapInArrow(project, schema)
