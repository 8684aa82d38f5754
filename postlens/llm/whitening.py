"""Whitening embedding vectors: uncorrelated components of variance one, strongest first.

The components are the leading eigenvectors of the vectors' covariance V, found by subspace
iteration with a Chebyshev filter. Each step multiplies V with a narrow block of columns in one
distributed pass over the centred vectors, so V itself is never formed. The polynomial damps the
unwanted end of the spectrum, then the driver orthogonalises the block (QR), solves the small
projected problem (Rayleigh-Ritz) and stops once the residuals certify the result.

Entries are taken as fixed-point numbers, x = floor(1024 * entry) + 100000, so that counts, sums and
distances are exact however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from postlens.llm.texts import column, staged

SCALE, OFFSET = 1024, 100_000
#: Fixed-point entries of a greater size don't leave room for exact sums.
LARGEST = 1 << 40

#: Components returned by default, and columns iterated for each of them.
COMPONENTS, WIDTH = 8, 4
#: Greatest residual of a component, relative to the greatest eigenvalue; eigenvalues below it count as 0.
TOLERANCE = 1e-12
#: Passes over the vectors before the search is given up.
MOST_PASSES = 2000
#: How far one filter may raise one direction above another without losing digits, and its most passes.
GROWTH, DEGREE = 1e8, 12
#: Passes that estimate the lower end of the spectrum.
PROBES = 8


def spectrum_floor(multiply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """About the least eigenvalue, from a few Lanczos steps less their last residual."""
    vectors = [rng.normal(size=size)]
    vectors[0] /= np.linalg.norm(vectors[0])
    diagonal, side = [], []
    for _ in range(min(PROBES, size)):
        rest = multiply(vectors[-1][:, None])[:, 0]
        diagonal.append(rest @ vectors[-1])
        for v in vectors * 2:
            rest = rest - (rest @ v) * v
        side.append(np.linalg.norm(rest))
        if side[-1] <= TOLERANCE * max(map(abs, diagonal)):
            break
        vectors.append(rest / side[-1])
    values, weights = np.linalg.eigh(np.diag(diagonal) + np.diag(side[:-1], 1) + np.diag(side[:-1], -1))
    return max(0.0, values[0] - side[-1] * abs(weights[-1, 0]))


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues and their unit eigenvectors (as columns) of a symmetric matrix without negative ones.

    ``multiply`` gives the matrix times a block of columns. Raises ArithmeticError if the residuals
    don't fall below ``TOLERANCE`` within ``MOST_PASSES`` products.
    """
    rng = np.random.default_rng(0)
    width = min(size, WIDTH * count)
    low = spectrum_floor(multiply, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.normal(size=(size, width)))[0]
    passes = 0
    while passes < MOST_PASSES:
        product = multiply(block)
        passes += 1
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        if residuals.max(initial=0.0) <= TOLERANCE * max(values[0], 0.0):
            return np.maximum(values[:count], 0.0), block[:, :count]
        high = max(values[-1], low + TOLERANCE * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        reach = (values[0] - middle) / half
        degree = int(np.clip(np.log(GROWTH) / np.arccosh(max(reach, 1 + 1e-9)), 1, DEGREE))
        before, now = block, (product - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - middle * now) / half - before
            passes += 1
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no certified components after {passes} passes")


def _fixed_point(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key, number of entries and fixed-point entries (64-bit, little-endian) of each whole and finite vector."""
    source = vectors.select(column(key).alias("key"), column(vector).cast("array<double>").alias("entries"))
    schema = StructType([StructField("key", source.schema[0].dataType, True), *StructType.fromDDL("size int, x binary")])
    names = to_arrow_schema(schema).names

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(entries), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pc.fill_null(entries.flatten(), np.nan).to_numpy(zero_copy_only=False)
            x = np.floor(SCALE * flat) + OFFSET
            fits = np.abs(x) <= LARGEST
            bad = np.concatenate([[0], np.cumsum(~fits)])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            good = (bad[ends[1:]] == bad[ends[:-1]]) & (sizes > 0)
            data = x[np.repeat(good, sizes)].astype("<i8")
            places = np.concatenate([[0], np.cumsum(sizes[good] * 8)]).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), int(good.sum()), [None, pa.py_buffer(places), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(sizes[good].astype(np.int32)), binary], names=names)

    return source.mapInArrow(convert, schema)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, dtype=np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(data or b"", dtype="<i8", count=len(column) * size, offset=int(first)).reshape(-1, size)


def _total(table: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum what ``compute`` makes of each batch over the whole table; only the total reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(_matrix(batch.column(0), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = table.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


@dataclass(frozen=True)
class Whitening:
    """Whitening fitted to vectors of one length: ``n`` of them with the ``sums`` of their fixed-point entries.

    ``scales`` has the covariance's greatest eigenvalues, ``components`` their eigenvectors as columns, and
    ``trace`` the sum of all eigenvalues.
    """

    n: int
    sums: np.ndarray
    scales: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Entries minus their mean. The whole part goes first, so no digits are lost."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """A column for each component: NaN where the vectors don't vary along it."""
        flat = self.scales <= TOLERANCE * self.scales.max(initial=0.0)
        return self.centred(x) @ (self.components / np.sqrt(np.where(flat, np.nan, self.scales)))

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times n squared, exact; null beyond 64 bits."""
        rough = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(((x * self.n - self.sums) ** 2).sum(axis=1), mask=rough > 9.2e18)


def fit_whitening(table: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit to a table of fixed-point vectors ``x``, all with ``size`` entries."""
    counted = _total(table, size, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    start = Whitening(int(counted[-1]), counted[:-1], np.zeros(0), np.zeros((size, 0)), 0.0)
    n, centred = start.n, start.centred

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ block)

        return _total(table, size, product, "double").reshape(block.shape) / n

    trace = _total(table, size, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0] / n
    scales, vectors = leading_components(multiply, size, min(components, size))
    return Whitening(n, start.sums, scales, vectors, float(trace))


def identity_error(table: DataFrame, model: Whitening) -> float:
    """Largest entry, by size, of the whitened vectors' covariance minus the identity; components without variance don't count."""

    def product(x: np.ndarray) -> np.ndarray:
        rows = np.nan_to_num(model.whitened(x))
        return rows.T @ rows

    covariance = _total(table, len(model.sums), product, "double").reshape(len(model.scales), -1) / model.n
    varied = model.scales > TOLERANCE * model.scales.max(initial=0.0)
    return float(np.abs(covariance - np.diag(varied.astype(float))).max(initial=0.0))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, fitted to all vectors.

    Columns: ``key``; ``component`` from 1, by falling variance; ``n``, the number of vectors; ``deviation``, the
    vector's squared distance from the mean times n squared, a whole number, null beyond 64 bits; ``whitened``, the
    value on the component, null if the vectors don't vary there; ``explained``, the component's share of all variance;
    and ``identity_error``, how far the whitened covariance is from the identity at most.

    Vectors that are null or empty, or hold an entry that is null, not finite or beyond 2**30, are left
    out. So are those of another length than most have (of equally frequent lengths, the greatest counts).
    Repeated rows count each time. An empty table gives an empty result.
    """
    table = staged(_fixed_point(vectors, key, vector), "fixed-point-vectors")
    sizes = table.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    key_field = StructField(key, table.schema["key"].dataType, True)
    added = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = StructType([key_field, *StructType.fromDDL(added)])
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes[0]["size"]
    table = table.where(F.col("size") == size).select("x", "key")
    model = fit_whitening(table, size, components)
    error = identity_error(table, model)
    count = len(model.scales)
    explained = model.scales / model.trace if model.trace else np.zeros(count)
    names = to_arrow_schema(schema).names

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), size)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch.column(1).take(each),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                np.full(len(each), model.n),
                model.deviation(x).take(each),
                pa.array(model.whitened(x).ravel(), from_pandas=True),
                np.tile(explained, len(x)),
                np.full(len(each), error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return table.mapInArrow(spread, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embedding table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
