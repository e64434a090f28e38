"""Whitening embeddings: rotating and scaling them so that their components are uncorrelated.

The directions are the right singular vectors of the centred vectors.  Blocks of rows are reduced
to triangles by QR, and triangles with each other, until one is left that is no larger than the
number of dimensions squared.  So the covariance, which would square all rounding errors, is never
formed.  The last triangle is made bidiagonal by reflections.  The dqds algorithm finds its singular
values to full relative accuracy, and twisted factorisations the vector that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, saved
from tessera.session import ship_library

BLOCK_ROWS = 4096
#: So many triangles are merged by one task, and the tasks' own in a last one.
MERGING_TASKS = 64
EPS = np.finfo(float).eps
#: Variance below this share of the greatest is rounding error.
NO_VARIANCE = 1e-20


# ------------------------------------------------------------------ singular vectors

def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reflect a square matrix from both sides until only two diagonals are left.

    Returns both, and the matrix that turns right singular vectors of the result into the given one's.
    """
    a, n = np.array(triangle, float), len(triangle)
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves ``x`` only its first entry; zero if there is nothing to do."""
        v = x.copy()
        size = np.linalg.norm(x)
        v[0] += np.copysign(size, x[0])
        return v / np.linalg.norm(v) if size else v

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All of a bidiagonal matrix's, greatest first, by differential quotients and differences with shifts.

    Each sweep takes a shift off all values.  A sweep that meets a negative quotient has shifted too
    far and is repeated with less.  What is coupled by next to nothing is treated apart.
    """
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    tiny = max([*q, *e, 0.0]) * 1e-40 + 1e-290
    q = [max(x, tiny) for x in q]
    found, blocks = [], [(q, e, 0.0)]
    while blocks:
        q, e, taken = blocks.pop()
        shift = 0.0
        while True:
            n = len(q)
            if n == 1:
                found.append(taken + q[0])
                break
            cut = next((i for i in range(n - 2, -1, -1) if e[i] <= max(1e4 * tiny, EPS ** 2 * (taken + min(q[i], q[i + 1])))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], taken))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            new_q, new_e, d = [], [], q[0] - shift
            least = d
            for i in range(n - 1):
                new_q.append(d + e[i])
                ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else -1.0
                new_e.append(e[i] * ratio)
                d = d * ratio - shift
                least = min(least, d)
                if least < 0:
                    break
            if least < 0:
                shift = shift / 4 if shift > tiny else 0.0
                continue
            q, e, taken = [*new_q, max(d, tiny)], new_e, taken + shift
            # The least value lies below the last quotient, by about what still couples it to the others.
            shift = max(0.0, min(least, q[-1]) - np.sqrt(e[-1] * q[-1])) * (1 - 4 * EPS)
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for the given squared singular values, greatest first.

    The shifted square is factored from the top and from the bottom.  Where both meet in the least
    remainder, a vector starts that fits all equations but that one.  Equal values share their best
    places; so the next ones are tried, until a vector fits that is new.
    """
    tiny = EPS * EPS * max(values[0], 1e-290)
    q = np.maximum(diagonal ** 2, tiny).tolist()
    lower = [b / a for a, b in zip(np.where(diagonal ** 2 < tiny, np.sqrt(tiny), diagonal).tolist(), above.tolist())]
    n, found = len(q), []

    def misfit(vector: np.ndarray, value: float) -> float:
        image = diagonal * vector
        image[:-1] += above * vector[1:]
        square = diagonal * image
        square[1:] += above * image[:-1]
        return np.linalg.norm(square - value * vector)

    for value in values.tolist():
        best = np.inf, np.zeros(n)
        down, s = [], [-value]
        for i in range(n - 1):
            pivot = q[i] + s[i] or tiny
            down.append(q[i] * lower[i] / pivot)
            s.append(down[i] * lower[i] * s[i] - value)
        up, p = [0.0] * (n - 1), [0.0] * n
        p[-1] = q[-1] - value
        for i in range(n - 2, -1, -1):
            ratio = q[i] / (q[i] * lower[i] ** 2 + p[i + 1] or tiny)
            up[i] = lower[i] * ratio
            p[i] = p[i + 1] * ratio - value
        for twist in np.argsort(np.abs(np.add(s, p) + value), kind="stable"):
            vector = np.zeros(n)
            vector[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                vector[i] = -down[i] * vector[i + 1]
            for i in range(twist, n - 1):
                vector[i + 1] = -up[i] * vector[i]
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in found:
                    vector -= (other @ vector) * other
            size = np.linalg.norm(vector)
            if size > 0.1:
                best = min(best, (misfit(vector / size, value), vector / size), key=lambda fit: fit[0])
            if best[0] < 64 * EPS * values[0]:
                break
        found.append(best[1])
    return np.array(found).T


def principal_directions(triangle: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest squared singular values that aren't nil, and their right singular vectors as columns."""
    size = np.abs(triangle).max(initial=0.0)
    if not size:
        return np.zeros(0), np.zeros((len(triangle), 0))
    diagonal, above, right = bidiagonal(triangle / size)
    values = squared_singular_values(diagonal, above)
    values = values[:k][values[:k] > NO_VARIANCE * values[0]]
    return values * size ** 2, right @ twisted_vectors(diagonal, above, values)


# ------------------------------------------------------------------ vectors in tables

def usable_vectors(vectors: DataFrame, vector: str, scale: float, offset: int) -> DataFrame:
    """``vec_id`` and the whole numbers floor(``scale`` * c) + ``offset`` as ``x``.

    Null vectors and those with a null or non-finite entry are left out.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset)).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors ``x`` as the rows of a matrix, up to :data:`BLOCK_ROWS` at a time."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            x = block.column(block.schema.get_field_index("x"))
            sizes = np.diff(x.offsets.to_numpy())
            if len(set(sizes.tolist())) > 1:
                raise ValueError("all vectors must have the same number of dimensions")
            yield block, x.flatten().to_numpy().reshape(len(block), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _matrices(batches):
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(block)], pa.int64()),
                                              "sums": pa.array([x.sum(0)], pa.list_(pa.int64()))})

    parts = vectors.select("x").mapInArrow(add, "n long, sums array<long>")
    rows = (parts.select("n", F.posexplode("sums")).groupBy("pos")
            .agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect())
    if len({row.n for row in rows}) > 1:
        raise ValueError("all vectors must have the same number of dimensions")
    return (rows[0].n if rows else 0), np.array([row.total for row in rows], np.int64)


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, reduced block by block and then pair by pair."""
    d = len(sums)

    def reduced(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, d))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        yield pa.RecordBatch.from_pydict({"r": pa.array([triangle.tobytes()], pa.binary())})

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((n * x - sums) / n for _, x in _matrices(batches))

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(r.as_py()).reshape(-1, d) for batch in batches for r in batch.column(0))

    triangles = vectors.select("x").mapInArrow(of_vectors, "r binary")
    merged = triangles.repartition(MERGING_TASKS).mapInArrow(of_triangles, "r binary")
    last = np.frombuffer(merged.repartition(1).mapInArrow(of_triangles, "r binary").first()["r"]).reshape(-1, d)
    return np.vstack([last, np.zeros((d - len(last), d))])


def whiten(vectors: DataFrame, k: int, vector: str = "embedding", scale: float = 1024, offset: int = 0) -> DataFrame:
    """Project every vector on the ``k`` directions of greatest variance, each scaled to variance 1.

    Vectors are first turned into whole numbers, floor(``scale`` * c) + ``offset``, which makes
    their sums exact.  Returns ``vec_id``, the number ``n`` of vectors, the exact ``deviation``
    sum((n * x - sum of all x)^2), the list ``whitened`` of up to ``k`` values, and the list
    ``explained`` with each direction's share of all variance.

    Null vectors and those with a null or non-finite entry are left out.  Vectors without an id
    and repeated rows count like any others; other columns are ignored.  Directions without variance
    are left out, so equal vectors get empty lists.  Vectors of different dimensions are an error,
    as is a deviation beyond a long.
    """
    ship_library(vectors.sparkSession)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    whole = saved(usable_vectors(vectors, vector, scale, offset))
    n, sums = _sums(whole)
    columns = f"vec_id {kind}, n long, deviation long, whitened array<double>, explained array<double>"
    if not len(sums):
        nothing = F.array().cast("array<double>")
        return whole.select("vec_id", F.lit(whole.count()).alias("n"), F.lit(0).cast("long").alias("deviation"),
                            nothing.alias("whitened"), nothing.alias("explained"))
    triangle = _triangle(whole, n, sums)
    squares, directions = principal_directions(triangle, k)
    shares = squares / (triangle ** 2).sum() if len(squares) else squares
    projection = directions / np.sqrt(squares / n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _matrices(batches):
            apart = n * x - sums
            if (apart.astype(float) ** 2).sum(1).max() >= 2.0 ** 63:
                raise OverflowError("a vector's deviation does not fit a long")
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([n] * len(block), pa.int64()), pa.array((apart ** 2).sum(1)),
                 pa.array(list(apart / n @ projection), pa.list_(pa.float64())),
                 pa.array([shares] * len(block), pa.list_(pa.float64()))],
                names=["vec_id", "n", "deviation", "whitened", "explained"])

    return whole.mapInArrow(project, columns)


def identity_error(whitened: DataFrame, k: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry; 0 without any."""
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    entries = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max((abs(entry - (i == j)) for entry, (i, j) in zip(entries, pairs) if entry is not None), default=0.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row each, with how well they fit."""
    k = 8
    whitened = saved(whiten(read_table(spark, folder, "embeddings"), k, offset=100_000))
    return whitened.select(
        "vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
        F.lit(identity_error(whitened, k)).alias("identity_error"))
