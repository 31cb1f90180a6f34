"""Whitening of vectors along their strongest components.

Spark adds up the covariance of the distinct vectors; what is left is a matrix as wide as
the vectors, however many there are. Its largest eigenvalues and their vectors come from
contour integration (FEAST): the eigenvalues are enclosed in intervals, and a circle
around each interval in the complex plane is sampled at a few points. Solving the
shifted covariance there and adding up the solutions keeps, of any vectors, only what lies
in the directions of the enclosed eigenvalues. A Rayleigh-Ritz step takes the components
out of that subspace. How many eigenvalues an interval holds is known beforehand from the
inertia of the shifted matrix, so none can be missed.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import stored
from loadwright.llm.vector_search import usable

#: Eigenvalues enclosed by one contour, unless they lie too close to be told apart.
PER_CONTOUR = 16
CONTOUR_POINTS = 12
#: Eigenvalues of a matrix of norm 1 that no border can be put between.
TOO_CLOSE = 1e-13
#: What an eigenvector of such a matrix may leave over at most.
NOT_FOUND = 1e-11
#: Parts of the total variance below which a component is rounding only.
NO_VARIANCE = 1e-13


# --------------------------------------------------------------------------- eigenvalues


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and secondary diagonal of a tridiagonal matrix with the same eigenvalues,
    by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> int:
    """The inertia of the matrix less ``bound``: its positive pivots."""
    smallest = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, np.inf
    for value, link in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = value - bound - link * link / pivot
        pivot = pivot if abs(pivot) > smallest else -smallest
        count += pivot > 0
    return count


def enclosing_intervals(above: Callable[[float], int], size: int, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that hold at least the ``wanted`` largest of ``size`` eigenvalues, all between
    -1 and 1, with the number in each. ``above`` counts the eigenvalues above a bound."""
    low, high = -1.01, 1.01

    def eigenvalue(rank: int) -> float:
        """The one with this rank from the largest, by bisection."""
        below, over = low, high
        while over - below > 2 * np.finfo(float).eps:
            middle = (below + over) / 2
            below, over = (middle, over) if above(middle) >= rank else (below, middle)
        return below

    def border(rank: int) -> float:
        """The middle of the first gap below the ``rank`` largest."""
        value = eigenvalue(rank)
        while (together := above(value - TOO_CLOSE)) > rank:
            rank, value = together, eigenvalue(together)
        return (value + (eigenvalue(rank + 1) if rank < size else low)) / 2

    borders = [high, *(border(rank) for rank in [*range(PER_CONTOUR, wanted, PER_CONTOUR), wanted])]
    counts = [above(b) for b in borders]
    return [(lower, upper, n - m) for upper, lower, m, n in zip(borders, borders[1:], counts, counts[1:]) if n > m]


def filtered(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """What of ``vectors`` lies along eigenvectors with eigenvalues from ``low`` to ``high``:
    the integral of the resolvent around them, by Gauss-Legendre quadrature."""
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    total = np.zeros_like(vectors)
    for node, weight in zip(nodes, weights):
        turn = np.exp(0.5j * np.pi * (1 + node))  # the upper half; the lower one is its mirror image
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix, vectors.astype(complex))
        total += weight / 2 * radius * (turn * solved).real
    return total


def ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues and eigenvectors from the space of ``vectors``, largest first."""
    basis, _ = np.linalg.qr(vectors)
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ turned)[:, ::-1]


def largest_components(matrix: np.ndarray, wanted: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit eigenvectors
    (columns), largest first; all of them if it has fewer."""
    size = len(matrix)
    wanted = min(wanted, size)
    scale = np.abs(matrix).sum(1).max(initial=0)  # no eigenvalue is larger
    if not wanted or not scale:
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    matrix = matrix / scale
    above = functools.partial(eigenvalues_above, *tridiagonal(matrix))
    found = []
    for low, high, count in enclosing_intervals(above, size, wanted):
        guess = np.random.default_rng(0).normal(size=(size, min(size, 2 * count + 8)))
        for _ in range(rounds):
            values, guess = ritz(matrix, filtered(matrix, guess, low, high))
            left_over = np.linalg.norm(matrix @ guess - guess * values, axis=0)
            # mixtures of directions outside can look like an eigenvalue inside, but leave much over
            best = np.argsort(np.where((values > low) & (values < high), left_over, np.inf))[:count]
            if left_over[best].max() < 8 * np.finfo(float).eps:
                break
        if not (left_over[best].max() < NOT_FOUND and (values[best] > low).all() and (values[best] < high).all()):
            raise ArithmeticError(f"not all of the {count} eigenvalues from {low * scale} to {high * scale} were found")
        found.append(guess[:, best])
    values, vectors = ritz(matrix, np.concatenate(found, 1))  # makes those of different intervals orthogonal
    return values[:wanted] * scale, vectors[:, :wanted]


# --------------------------------------------------------------------------- sums over the table


def _matrix(vectors: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass(frozen=True)
class Centre:
    """Number of vectors and their exact sums."""

    n: int
    sums: tuple[int, ...]

    def around(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean; large common parts cancel before rounding."""
        whole = [s // self.n for s in self.sums]
        rest = [s % self.n / self.n for s in self.sums]
        return (x - np.array(whole, np.int64)) - np.array(rest)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squares of ``n`` times the distance from the mean."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        near, rest = x - whole, [s % self.n for s in self.sums]
        if (int(np.abs(near).max(initial=0)) + 1) ** 2 * self.n**2 * max(1, x.shape[1]) < 2**63:
            return ((self.n * near - np.array(rest, np.int64)) ** 2).sum(1).tolist()
        return [sum((self.n * c - r) ** 2 for c, r in zip(row, rest)) for row in near.tolist()]


def _centre(vectors: DataFrame, width: int) -> Centre:
    """One row for each dimension comes to the driver."""
    if not width:
        return Centre(vectors.count(), ())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            sums = x.sum(0).tolist() if len(x) * int(np.abs(x).max(initial=0)) < 2**63 else x.astype(object).sum(0).tolist()
            # in two halves, so that no sum of them is too large
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(width), "n": np.full(width, len(x)),
                "high": [s >> 32 for s in sums], "low": [s & 0xFFFFFFFF for s in sums],
            })

    parts = vectors.mapInArrow(add, "place long, n long, high long, low long")
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("place").collect()
    return Centre(rows[0]["n"] if rows else 0, tuple((r["high"] << 32) + r["low"] for r in rows))


def _covariance(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Mean product of each two columns of ``centred(x)``. Each task adds up its own vectors;
    one number for each two columns comes to the driver."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            y = centred(_matrix(batch.column("x"), width))
            total = total + y.T @ y
        if np.ndim(total):
            one, other = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"one": one, "other": other, "total": total[one, other]})

    sums = vectors.mapInArrow(multiply, "one long, other long, total double").groupBy("one", "other").agg(F.sum("total").alias("total"))
    rows = sums.toArrow()
    one, other, total = (rows.column(c).to_numpy() for c in ("one", "other", "total"))
    out = np.zeros((one.max(initial=-1) + 1,) * 2)
    out[one, other] = out[other, one] = total / n
    return out


# --------------------------------------------------------------------------- whitening


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns. ``components`` are columns; ``explained`` is their part of the
    total variance; ``identity_error`` is how far the covariance of the whitened vectors
    that were learned from is from the identity."""

    width: int
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centre.around(x) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn to whiten the whole-number vectors in column ``x``, each distinct one counting
    once. There are fewer than ``components`` if the vectors vary in fewer directions, and
    none for an empty table."""
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    distinct = stored(vectors.select(filled.alias("x")).distinct(), "distinct-vectors")
    centre = _centre(distinct, width)
    if not centre.n or not width:
        return Whitening(width, centre, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    covariance = _covariance(distinct, width, centre.around, centre.n)
    variances, directions = largest_components(covariance, components)
    real = variances > NO_VARIANCE * np.trace(covariance)
    model = Whitening(width, centre, directions[:, real], variances[real], variances[real] / (np.trace(covariance) or 1))
    if not real.any():
        return model
    whitened = _covariance(distinct, width, model.whiten, centre.n)
    return Whitening(**{**vars(model), "identity_error": float(np.abs(whitened - np.eye(len(whitened))).max())})


def whole_numbers(vector, scale: int = 256):
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def whitened_vectors(vectors: DataFrame, components: int, scale: int = 256) -> DataFrame:
    """Whiten every vector along the strongest components of the table.

    ``vectors`` has vec_id and ``vector`` (numbers), which is multiplied by ``scale`` and rounded
    down first. Returns a row for each vector and ``component`` (from 1, strongest first): ``n``
    distinct vectors, ``deviation`` (the exact square of ``n`` times the vector's distance from
    their mean), ``whitened``, ``explained`` (part of the variance) and ``identity_error``.

    Vectors that are NULL or hold NULL or non-finite components are left out. Shorter ones
    count as filled up with zeros. Repeated rows and NULL ids give rows like any other. If
    all vectors are equal there is nothing to whiten, and the result is empty.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(usable(F.col("vector"))).select("vec_id", whole_numbers(F.col("vector"), scale).alias("x"))
    model = fit(rows, components)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.variances)
        for batch in batches:
            x = _matrix(batch.column("x"), model.width)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            deviations = pa.array([str(d) for d in model.centre.deviations(x)] if count else [], pa.string())
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                deviations.take(each), pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.explained, len(x))),
            ], ["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(whiten, f"vec_id {id_type}, component int, deviation string, whitened double, explained double")
    return out.select(
        "vec_id", "component", F.lit(model.centre.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error).alias("identity_error"),
    )
