"""Dense networks: specification, weights as table rows, and batch scoring.

Weights are a table of ``(layer, kind, row, vals)``: for layer ``l`` the weight row
``i`` holds the weights from input unit ``i`` to every output unit, and the single
bias row 0 holds the biases, so a layer maps ``x`` to ``x . W + b``.

Scoring runs as ``mapInArrow``: each Arrow batch of feature arrays becomes one
NumPy matrix and goes through the layers in a few BLAS calls, with the weights
shipped once per executor as a broadcast variable. Matrix products are the one
thing built-in column expressions cannot do efficiently; everything around them
(filtering, joins, metrics) stays in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import ship_package

WEIGHT_SCHEMA = T.StructType([
    T.StructField("layer", T.IntegerType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("row", T.IntegerType(), False),
    T.StructField("vals", T.ArrayType(T.DoubleType(), False), False),
])


@dataclass(frozen=True)
class NetworkSpec:
    """Layer widths from input to output, hidden and output activations."""

    sizes: tuple[int, ...]
    hidden: str = "relu"
    output: str = "softmax"

    @property
    def layers(self) -> int:
        return len(self.sizes) - 1

    @property
    def params(self) -> int:
        return sum((a + 1) * b for a, b in zip(self.sizes[:-1], self.sizes[1:]))

    def fan_in(self, layer: int) -> int:
        return self.sizes[layer]

    def width(self, layer: int) -> int:
        return self.sizes[layer + 1]


# The stored networks: the pole-and-cart Q-network and the digit classifier.
CART_Q = NetworkSpec((4, 24, 24, 2), "relu", "linear")
DIGITS = NetworkSpec((784, 128, 128, 10), "relu", "softmax")
MODEL_SPECS = {"cart_q": CART_Q, "digits": DIGITS}

Weights = list[tuple[np.ndarray, np.ndarray]]


def activate(z: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "linear":
        return z
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-z))
    if kind == "softmax":
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)
    raise ValueError(f"unknown activation {kind}")


def forward(weights: Weights, x: np.ndarray, spec: NetworkSpec) -> np.ndarray:
    """Output of the network for a matrix of inputs, in double precision."""
    h = x
    last = len(weights) - 1
    for i, (w, b) in enumerate(weights):
        z = h @ w
        z += b
        kind = spec.output if i == last else spec.hidden
        h = np.maximum(z, 0.0, out=z) if kind == "relu" else activate(z, kind)
    return h


def glorot_weights(spec: NetworkSpec, seed: int, dtype: str = "float64") -> Weights:
    """Glorot-uniform weights and zero biases, drawn in double precision a few rows at a time."""
    rng = np.random.default_rng(seed)
    out = []
    for a, b in zip(spec.sizes[:-1], spec.sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        w = np.empty((a, b), dtype)
        for at in range(0, a, 65536):
            w[at:at + 65536] = rng.uniform(-limit, limit, size=(min(65536, a - at), b))
        out.append((w, np.zeros(b, dtype)))
    return out


def weights_from_rows(rows: Sequence, spec: NetworkSpec) -> Weights:
    """Build weight matrices from collected ``(layer, kind, row, vals)`` rows."""
    mats = [(np.full((a, b), np.nan), np.full(b, np.nan))
            for a, b in zip(spec.sizes[:-1], spec.sizes[1:])]
    for r in rows:
        w, b = mats[r["layer"]]
        vals = np.asarray(r["vals"], dtype=np.float64)
        if r["kind"] == "weight":
            w[r["row"], :] = vals
        else:
            b[:] = vals
    for w, b in mats:
        if np.isnan(w).any() or np.isnan(b).any():
            raise ValueError("checkpoint is incomplete")
    return mats


def weights_from_flat(flat: np.ndarray, spec: NetworkSpec) -> Weights:
    """Build weight matrices from all parameters in the order of the table's rows: each
    layer's weights by input unit, then its biases. Leading axes stay."""
    out, at = [], 0
    for a, b in zip(spec.sizes[:-1], spec.sizes[1:]):
        out.append((flat[..., at:at + a * b].reshape(*flat.shape[:-1], a, b), flat[..., at + a * b:at + (a + 1) * b]))
        at += (a + 1) * b
    return out


def weights_rows(weights: Weights) -> list[tuple]:
    rows = []
    for layer, (w, b) in enumerate(weights):
        rows += [(layer, "weight", i, [float(v) for v in w[i]]) for i in range(w.shape[0])]
        rows.append((layer, "bias", 0, [float(v) for v in b]))
    return rows


def weights_frame(spark: SparkSession, weights: Weights) -> DataFrame:
    """Weights as a ``(layer, kind, row, vals)`` DataFrame."""
    return spark.createDataFrame(weights_rows(weights), WEIGHT_SCHEMA)


def list_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column of equal-length lists as an (n, width) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    flat = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    if flat.size != len(arr) * width:
        raise ValueError(f"expected lists of width {width}")
    return flat.reshape(len(arr), width)


def matrix_list(mat: np.ndarray) -> pa.Array:
    """An (n, w) matrix as an Arrow list<double> column."""
    n, w = mat.shape
    offsets = pa.array(np.arange(0, n * w + 1, w, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.ravel(), type=pa.float64()))


def score(df: DataFrame, features: str, weights: Weights, spec: NetworkSpec,
          keep: Sequence[str], out: str = "output") -> DataFrame:
    """Append the network's output array to each row (dropout off).

    ``features`` must hold arrays of the input width. Only ``keep`` columns and the
    output are returned, so the scan reads just what is needed.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)
    width = spec.sizes[0]
    keep = list(keep)
    src = df.select(*keep, features)
    out_schema = T.StructType([src.schema[c] for c in keep] +
                              [T.StructField(out, T.ArrayType(T.DoubleType(), True), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = list_matrix(batch.column(len(keep)), width)
            y = forward(w, x, spec)
            cols = [batch.column(i) for i in range(len(keep))] + [matrix_list(y)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [out])

    return src.mapInArrow(run, out_schema)


def masked_matrix(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a nullable list column: (matrix of the valid rows, validity mask).
    A null list, or one of another width, is not valid."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    lengths = arr.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    valid = lengths == width
    if valid.all():
        return list_matrix(arr, width), valid
    picked = arr.filter(pa.array(valid))
    return list_matrix(picked, width), valid


def masked_list(mat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Inverse of ``masked_matrix``: invalid rows become nulls."""
    n = len(valid)
    w = mat.shape[1] if mat.ndim == 2 else 0
    counts = np.where(valid, w, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(mat.ravel(), type=pa.float64()),
                                    mask=pa.array(~valid))


def score_columns(df: DataFrame, inputs: Sequence[tuple[str, str]], weights: Weights,
                  spec: NetworkSpec, keep: Sequence[str]) -> DataFrame:
    """Score several array columns with one network in one pass.

    ``inputs`` pairs an input column with its output column name. A null input, or
    one of the wrong width, gives a null output instead of failing the task.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)
    width = spec.sizes[0]
    keep = list(keep)
    src = df.select(*keep, *[c for c, _ in inputs])
    names = keep + [o for _, o in inputs]
    out_schema = T.StructType([src.schema[c] for c in keep] +
                              [T.StructField(o, T.ArrayType(T.DoubleType(), True), True) for _, o in inputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [batch.column(i) for i in range(len(keep))]
            for j in range(len(inputs)):
                x, valid = masked_matrix(batch.column(len(keep) + j), width)
                y = forward(w, x, spec) if len(x) else np.zeros((0, spec.sizes[-1]))
                cols.append(masked_list(y, valid))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return src.mapInArrow(run, out_schema)


def add_prediction(scored: DataFrame, probability: str = "probability",
                   prediction: str = "prediction") -> DataFrame:
    """Append the 0-based position of the first largest probability, as a double."""
    p = F.col(probability)
    return scored.withColumn(prediction, (F.array_position(p, F.array_max(p)) - 1).cast("double"))


def stacked_outputs(networks: Sequence[Weights], x: np.ndarray, spec: NetworkSpec) -> np.ndarray:
    """Outputs of several networks of one shape for the same inputs, as networks x rows x
    outputs: one stacked matrix product for each layer."""
    h = x[None]
    for i, layer in enumerate(zip(*networks)):
        z = h @ np.stack([w for w, _ in layer]) + np.stack([b for _, b in layer])[:, None]
        h = activate(z, spec.output if i == len(networks[0]) - 1 else spec.hidden)
    return h
