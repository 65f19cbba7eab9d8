"""Data-parallel training of dense networks as Spark jobs.

One epoch is one Spark job (many short ones, such as Q-learning rounds on a small log,
can share a job, see ``run_epochs_together``):

1. the current weights are broadcast;
2. ``mapInArrow`` runs mini-batch descent over each shard's rows, streaming Arrow
   batches and carrying the short remainder between them, so a task never holds
   more than one Arrow batch plus one mini-batch, whatever the shard size;
3. every shard emits its final weights as ``(layer, kind, row, vals)`` rows with
   its row count, and a grouped aggregate forms the row-count-weighted mean of every
   parameter (partially aggregated on the executors, so what reaches the Spark
   driver is one network's worth of numbers, whatever the number of shards).

Shard membership and the order of rows within a shard come from keyed hashes of
the row id; every epoch also reshuffles rows within each Arrow batch, and dropout
masks are drawn, from a generator seeded by (seed, epoch, shard), so a run is
repeatable. Optimiser moments (Adam)
restart at every epoch because each epoch starts from freshly merged weights.

Arithmetic inside the shard trainers is float32 by default (``dtype``), as is usual
for network training; merging, scoring and metrics run in float64.

Losses are averaged over outputs and rows (binary cross-entropy, mean squared
error) or over rows (categorical cross-entropy). The activity penalty adds
``l2 * sum(z^2) / rows`` for the pre-activations ``z`` of every hidden layer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.keyed import keyed_uniform
from ridgeline.operators.network import (NetworkSpec, Weights, activate, glorot_weights,
                                         list_matrix, weights_from_flat, weights_from_rows)
from ridgeline.operators.wide import BLOCK, StoredWeights, stored_weights
from ridgeline.session import ensure_checkpoint_dir, scratch_path, ship_package

SHARD_OUTPUT = T.StructType([
    T.StructField("shard", T.IntegerType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("loss_sum", T.DoubleType(), False),
    T.StructField("aux_sum", T.DoubleType(), False),
    T.StructField("layer", T.IntegerType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("row", T.IntegerType(), False),
    T.StructField("vals", T.ArrayType(T.DoubleType(), True), False),
])


@dataclass
class TrainConfig:
    """Hyper-parameters of one training run."""

    spec: NetworkSpec
    loss: str = "cce"                # "cce", "bce" or "mse"
    optimizer: str = "sgd"           # "sgd" or "adam"
    learning_rate: float = 0.01
    epochs: int = 10
    batch_size: int = 32
    workers: int = 2
    dropout: float = 0.0
    activity_l2: float = 0.0
    seed: int = 0
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    dtype: str = "float32"           # arithmetic inside the shard trainers
    sparse: bool = False             # inputs are places and values, see ``train_sparse_step``


# ---------------------------------------------------------------------------
# NumPy kernels (run inside tasks)
# ---------------------------------------------------------------------------

def _loss_and_grad(z_out: np.ndarray, y: np.ndarray, loss: str) -> tuple[float, np.ndarray]:
    """Summed loss over the batch rows and the gradient of the *mean* loss."""
    n, k = z_out.shape[-2:]
    if loss == "cce":
        zs = z_out - z_out.max(axis=-1, keepdims=True)
        logp = zs - np.log(np.exp(zs).sum(axis=-1, keepdims=True))
        total = float(-(y * logp).sum())
        return total, (np.exp(logp) - y) / n
    if loss == "bce":
        # Stable softplus form of sigmoid cross-entropy, averaged over outputs.
        per = np.maximum(z_out, 0) - z_out * y + np.log1p(np.exp(-np.abs(z_out)))
        total = float(per.mean(axis=-1).sum())
        p = 1.0 / (1.0 + np.exp(-z_out))
        return total, (p - y) / (n * k)
    if loss == "mse":
        d = z_out - y
        return float((d * d).mean(axis=-1).sum()), 2.0 * d / (n * k)
    raise ValueError(f"unknown loss {loss}")


def train_step(weights: Weights, x: np.ndarray, y: np.ndarray, cfg: TrainConfig,
               rng: np.random.Generator, state: dict) -> float:
    """One mini-batch update in place; returns the batch's summed loss.

    With a leading axis on inputs, targets and weights, so many networks of one shape each
    learn from their own mini-batch at once.
    """
    n = x.shape[-2]
    hs, zs, masks = [x], [], []
    h = x
    last = len(weights) - 1
    for i, (w, b) in enumerate(weights):
        z = h @ w + b[..., None, :]
        zs.append(z)
        if i == last:
            break
        a = activate(z, cfg.spec.hidden)
        if cfg.dropout > 0:
            keep = 1.0 - cfg.dropout
            m = (rng.random(a.shape) < keep).astype(a.dtype) * a.dtype.type(1.0 / keep)
            a = a * m
        else:
            m = None
        masks.append(m)
        hs.append(a)
        h = a
    total, dz = _loss_and_grad(zs[-1], y, cfg.loss)
    if cfg.activity_l2:
        total += cfg.activity_l2 * sum(float((z * z).sum()) for z in zs[:-1])
    grads = []
    for i in range(last, -1, -1):
        w, _ = weights[i]
        grads.append((hs[i].swapaxes(-1, -2) @ dz, dz.sum(axis=-2)))
        if i == 0:
            break
        dh = dz @ w.swapaxes(-1, -2)
        if masks[i - 1] is not None:
            dh = dh * masks[i - 1]
        z_prev = zs[i - 1]
        dz = dh * (z_prev > 0)
        if cfg.activity_l2:
            dz = dz + 2.0 * cfg.activity_l2 * z_prev / n
    grads.reverse()
    if cfg.optimizer == "sgd":
        for (w, b), (gw, gb) in zip(weights, grads):
            w -= cfg.learning_rate * gw
            b -= cfg.learning_rate * gb
    elif cfg.optimizer == "adam":
        t = state["t"] = state.get("t", 0) + 1
        lr_t = cfg.learning_rate * np.sqrt(1 - cfg.beta2 ** t) / (1 - cfg.beta1 ** t)
        # One array for all parameters: small networks spend their time on calls, not numbers.
        g = np.concatenate([part.reshape(*gb.shape[:-1], -1) for gw, gb in grads for part in (gw, gb)], axis=-1)
        if "m" not in state:
            state["m"], state["v"] = np.zeros_like(g), np.zeros_like(g)
        m, v = state["m"], state["v"]
        m *= cfg.beta1
        m += (1 - cfg.beta1) * g
        v *= cfg.beta2
        v += (1 - cfg.beta2) * g * g
        change = weights_from_flat(lr_t * m / (np.sqrt(v) + cfg.epsilon), cfg.spec)
        for (w, b), (dw, db) in zip(weights, change):
            w -= dw
            b -= db
    else:
        raise ValueError(f"unknown optimizer {cfg.optimizer}")
    return total


class SquaredErrorSteps:
    """``train_step`` with Adam on the squared error, for small ReLU networks with linear outputs.

    Such networks spend their time on calls and new arrays, not on arithmetic. So all parameters
    lie in one array, the arrays between them are made once, and a last input that is always 1
    lets one product serve a layer's weights and its biases. Rows are columns in here.
    """

    def __init__(self, weights: Weights, cfg: TrainConfig):
        lead = weights[0][1].shape[:-1]
        self.cfg, self.t, self.rows = cfg, 0, None
        self.params = np.concatenate([part.reshape(*lead, -1) for layer in weights for part in layer], axis=-1)
        self.first, self.second = np.zeros_like(self.params), np.zeros_like(self.params)

    @staticmethod
    def fits(cfg: TrainConfig) -> bool:
        return (cfg.loss, cfg.optimizer, cfg.spec.hidden, cfg.dropout, cfg.activity_l2, cfg.sparse) \
            == ("mse", "adam", "relu", 0, 0, False)

    @property
    def weights(self) -> Weights:
        return weights_from_flat(self.params, self.cfg.spec)

    def only(self, i: int) -> SquaredErrorSteps:
        """One of the networks trained side by side; its further steps change it in place."""
        one = copy(self)
        one.params, one.first, one.second, one.rows = self.params[i], self.first[i], self.second[i], None
        return one

    def _make_room(self, rows: int) -> None:
        lead, sizes, empty = self.params.shape[:-1], self.cfg.spec.sizes, partial(np.empty, dtype=self.params.dtype)
        self.rows, self.grads, self.spare = rows, np.empty_like(self.params), np.empty_like(self.params)
        ins = [np.ones((*lead, a + 1, rows), self.params.dtype) for a in sizes[:-1]]
        outs = [empty((*lead, b, rows)) for b in sizes[1:]]
        self.inputs, self.targets, self.layers, at = ins[0][..., :-1, :], outs[-1], [], 0
        for k, (a, b) in enumerate(zip(sizes, sizes[1:])):
            w, g = (p[..., at:at + (a + 1) * b].reshape(*lead, a + 1, b) for p in (self.params, self.grads))
            at += (a + 1) * b
            self.layers.append((w.swapaxes(-1, -2), w[..., :-1, :], g, ins[k], ins[k][..., :-1, :], outs[k],
                                outs[k].swapaxes(-1, -2), np.empty((*lead, a, rows), bool)))

    def step(self, x: np.ndarray, y: np.ndarray) -> float:
        """One mini-batch; returns its summed loss."""
        if x.shape[-2] != self.rows:
            self._make_room(x.shape[-2])
        cfg, layers, last = self.cfg, self.layers, len(self.layers) - 1
        self.inputs[...] = x.swapaxes(-1, -2)
        for k, (w, _, _, full, _, out, _, _) in enumerate(layers):
            np.matmul(w, full, out=out)
            if k < last:
                np.maximum(out, 0.0, out=layers[k + 1][4])
        error = self.targets
        error -= y.swapaxes(-1, -2)
        flat = error.reshape(-1)
        loss = float(flat @ flat) / y.shape[-1]
        error *= 2.0 / (self.rows * y.shape[-1])
        for k in range(last, -1, -1):
            _, w, g, full, units, out, turned, on = layers[k]
            np.matmul(full, turned, out=g)
            if k:
                below = np.matmul(w, out, out=layers[k - 1][5])
                below *= np.greater(units, 0.0, out=on)
        # Both moments without their constant factors, which the rate and epsilon take in.
        self.t += 1
        part = sqrt(1 - cfg.beta2)
        rate = cfg.learning_rate * sqrt(1 - cfg.beta2 ** self.t) / (1 - cfg.beta1 ** self.t) * (1 - cfg.beta1) / part
        g, spare = self.grads, self.spare
        self.first *= cfg.beta1
        self.first += g
        self.second *= cfg.beta2
        g *= g
        self.second += g
        np.sqrt(self.second, out=spare)
        spare += cfg.epsilon / part
        np.divide(self.first, spare, out=spare)
        spare *= rate
        self.params -= spare
        return loss


def train_sparse_step(weights: Weights, x: np.ndarray, y: np.ndarray, cfg: TrainConfig,
                      rng: np.random.Generator, state: dict) -> float:
    """``train_step`` for inputs given as places, ``x[:, 0]``, and values, ``x[:, 1]``.

    An input that is 0 in the whole mini-batch leaves its weights as they are, so only the
    others take part. That holds for plain gradient descent, not for moments.
    """
    if cfg.optimizer != "sgd":
        raise ValueError("sparse inputs are trained by plain gradient descent")
    places, column = np.unique(x[:, 0].astype(np.int64), return_inverse=True)
    inputs = np.zeros((len(x), len(places)), cfg.dtype)
    np.add.at(inputs, (np.arange(len(x))[:, None], column.reshape(len(x), -1)), x[:, 1])
    (first, bias), *others = weights
    used = first[places]
    total = train_step([(used, bias), *others], inputs, y, cfg, rng, state)
    first[places] = used
    return total


def weight_batch(shard: int, count: int, loss_sum: float, aux_sum: float,
                 weights: Weights) -> pa.RecordBatch:
    cells = []
    for layer, (w, b) in enumerate(weights):
        cells += [(layer, "weight", i, w[i]) for i in range(w.shape[0])]
        cells.append((layer, "bias", 0, b))
    return cell_batch(shard, count, loss_sum, aux_sum, cells)


def wide_weight_batches(shard: int, count: int, loss_sum: float, aux_sum: float,
                        weights: Weights) -> Iterator[pa.RecordBatch]:
    """``weight_batch`` for a first layer with very many inputs: ``BLOCK`` of them share a row,
    and a batch holds a few such rows."""
    (first, bias), *others = weights
    cells = [(0, "bias", 0, bias)]
    for layer, (w, b) in enumerate(others, 1):
        cells += [(layer, "weight", i, w[i]) for i in range(w.shape[0])]
        cells.append((layer, "bias", 0, b))
    for at in range(0, len(first), BLOCK):
        cells.append((0, "weight", at // BLOCK, first[at:at + BLOCK].reshape(-1)))
        if len(cells) >= 256:
            yield cell_batch(shard, count, loss_sum, aux_sum, cells)
            cells = []
    if cells:
        yield cell_batch(shard, count, loss_sum, aux_sum, cells)


def cell_batch(shard: int, count: int, loss_sum: float, aux_sum: float, cells: list[tuple]) -> pa.RecordBatch:
    """Rows of ``SHARD_OUTPUT`` from ``(layer, kind, row, values)``."""
    layers, kinds, rows, vals = map(list, zip(*cells))
    n = len(layers)
    flat = np.concatenate(vals).astype(np.float64)
    lengths = np.array([len(v) for v in vals], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([shard] * n, pa.int32()), pa.array([count] * n, pa.int64()),
        pa.array([loss_sum] * n, pa.float64()), pa.array([aux_sum] * n, pa.float64()),
        pa.array(layers, pa.int32()),
        pa.array(kinds, pa.string()), pa.array(rows, pa.int32()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float64()))],
        names=SHARD_OUTPUT.fieldNames())


# Turns an Arrow batch into (inputs, targets, per-row auxiliary values); it gets the
# weights frozen at the start of the pass (Q-learning computes its targets with them).
TargetFn = Callable[[pa.RecordBatch, Weights], tuple[np.ndarray, np.ndarray, np.ndarray]]


def shard_trainer(cfg: TrainConfig, bc, epoch: int, batch_xy: TargetFn):
    """The per-partition function: rows arrive sorted by (shard, order, id)."""

    step = train_sparse_step if cfg.sparse else train_step
    told = wide_weight_batches if cfg.sparse else lambda *shard: [weight_batch(*shard)]
    input_type = "float64" if cfg.sparse else cfg.dtype  # places must stay exact

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = bc.value
        shard = None
        weights = None
        small = None
        rng = None
        state: dict = {}
        count = 0
        loss_sum = 0.0
        aux_sum = 0.0
        carry_x = carry_y = None

        def flush(final: bool):
            nonlocal carry_x, carry_y, loss_sum
            while carry_x is not None and (len(carry_x) >= cfg.batch_size or (final and len(carry_x) > 0)):
                bx, by = carry_x[:cfg.batch_size], carry_y[:cfg.batch_size]
                carry_x, carry_y = carry_x[cfg.batch_size:], carry_y[cfg.batch_size:]
                loss_sum += small.step(bx, by) if small else step(weights, bx, by, cfg, rng, state)
            if carry_x is not None and len(carry_x) == 0:
                carry_x = carry_y = None

        for batch in batches:
            if batch.num_rows == 0:
                continue
            shards = batch.column(0).to_numpy(zero_copy_only=False)
            x_all, y_all, aux_all = batch_xy(batch, start)
            # Split the Arrow batch where the shard changes.
            edges = np.flatnonzero(np.diff(shards)) + 1
            for lo, hi in zip(np.concatenate([[0], edges]), np.concatenate([edges, [len(shards)]])):
                s = int(shards[lo])
                if s != shard:
                    if shard is not None:
                        flush(True)
                        yield from told(shard, count, loss_sum, aux_sum, weights)
                    shard = s
                    weights = None  # frees the last shard's before the next are read
                    weights = start.read(cfg.dtype) if isinstance(start, StoredWeights) \
                        else [(w.astype(cfg.dtype), b.astype(cfg.dtype)) for w, b in start]
                    if SquaredErrorSteps.fits(cfg):
                        small = SquaredErrorSteps(weights, cfg)
                        weights = small.weights  # change with every step
                    rng = np.random.default_rng([cfg.seed, epoch, s])
                    state = {}
                    count, loss_sum, aux_sum = 0, 0.0, 0.0
                    carry_x = carry_y = None
                # Reshuffle within the slice every epoch: memory-bounded (one Arrow
                # batch), repeatable (seeded by seed, epoch and shard).
                perm = lo + rng.permutation(hi - lo)
                x, y = x_all[perm].astype(input_type), y_all[perm].astype(cfg.dtype)
                count += hi - lo
                aux_sum += float(aux_all[lo:hi].sum())
                carry_x = x if carry_x is None else np.concatenate([carry_x, x])
                carry_y = y if carry_y is None else np.concatenate([carry_y, y])
                flush(False)
        if shard is not None:
            flush(True)
            yield from told(shard, count, loss_sum, aux_sum, weights)

    return run


# ---------------------------------------------------------------------------
# Spark side
# ---------------------------------------------------------------------------

def assign_shards(df: DataFrame, id_col: str, workers: int, seed: int) -> DataFrame:
    """Add ``shard`` (0 .. workers-1) and a repeatable within-shard ``order``."""
    shard = F.least(F.floor(keyed_uniform("shard", seed, id_col) * workers).cast("int"), F.lit(workers - 1))
    return df.withColumn("shard", shard).withColumn("order", keyed_uniform("order", seed, id_col))


def prepare_shards(df: DataFrame, id_col: str, cols: Sequence[str], workers: int, seed: int) -> DataFrame:
    """Rows laid out for training: one partition for each shard, sorted by
    (shard, order, id).

    Many tasks sort a part of a shard's orders each, since one task could not hold a large
    shard. The sorted parts are written once to the shared checkpoint folder (cutting the
    lineage, so a lost executor re-reads them instead of recomputing the features), strung
    together and cached, so every epoch or round streams them without another shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // workers)
    part = F.least(F.floor(F.col("order") * parts).cast("int"), F.lit(parts - 1))
    out = assign_shards(df.select(id_col, *cols), id_col, workers, seed) \
        .repartitionById(workers * parts, F.col("shard") * parts + part).sortWithinPartitions("shard", "order", id_col) \
        .select("shard", id_col, *cols).checkpoint(eager=True)
    shards = [out.where(F.col("shard") == s).coalesce(1) for s in range(workers)]
    if workers > 1:  # Spark unites single partitions in one task unless another input, here an empty one, has more
        shards.append(out.where(F.col("shard") < 0).coalesce(2))
    return reduce(DataFrame.unionAll, shards).persist(StorageLevel.MEMORY_AND_DISK)


def merge_weights(copies: DataFrame) -> DataFrame:
    """Row-count-weighted mean of every parameter across workers' copies.

    ``copies`` has ``(layer, kind, row, vals, count)``; the result has
    ``(layer, kind, row, vals)`` with ``vals[j] = sum(count * v[j]) / sum(count)``
    over the copies holding that key, in double precision.
    """
    cells = copies.select("layer", "kind", "row", "count",
                          F.posexplode(F.col("vals").cast("array<double>")).alias("pos", "v"))
    means = cells.groupBy("layer", "kind", "row", "pos").agg(
        (F.sum(F.col("v") * F.col("count")) / F.sum("count")).alias("v"))
    # Each key gathers at most one layer width of values.
    return means.groupBy("layer", "kind", "row").agg(
        F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("pv")) \
        .select("layer", "kind", "row", F.transform("pv", lambda s: s["v"]).alias("vals"))


def merge_shards(trained: DataFrame) -> DataFrame:
    """``merge_weights`` for the shards of one pass, with their summed statistics, in one
    shuffle. Shards hold the same keys, and a key gathers one short array from each."""
    part = F.struct("shard", F.col("count").cast("double").alias("n"), F.col("vals").cast("array<double>").alias("v"))
    parts = trained.groupBy("layer", "kind", "row").agg(
        F.sort_array(F.collect_list(part)).alias("p"), F.sum("count").alias("n"),
        F.sum("loss_sum").alias("ls"), F.sum("aux_sum").alias("xs"))
    first = F.transform(F.col("p")[0]["v"], lambda v: v * 0.0)
    total = F.aggregate("p", first, lambda acc, s: F.zip_with(acc, s["v"], lambda a, v: a + v * s["n"]),
                        lambda acc: F.transform(acc, lambda v: v / F.col("n")))
    return parts.select("layer", "kind", "row", total.alias("vals"), "n", "ls", "xs")


def run_epoch(prepared: DataFrame, cfg: TrainConfig, weights: Weights | StoredWeights, epoch: int,
              batch_xy: TargetFn) -> tuple[Weights | StoredWeights, dict]:
    """One data-parallel pass; returns the merged weights and pass statistics
    (rows trained on, their summed training loss and summed auxiliary value). With sparse
    inputs the merged weights stay in files."""
    spark = prepared.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)
    try:
        shard_out = prepared.mapInArrow(shard_trainer(cfg, bc, epoch, batch_xy), SHARD_OUTPUT)
        merged = merge_shards(shard_out.where(F.col("count") > 0))
        if cfg.sparse:
            return _store_merged(merged, cfg, weights)
        rows = merged.collect()
    finally:
        bc.unpersist()
    if not rows:
        return weights, {"rows": 0, "loss_sum": 0.0, "aux_sum": 0.0}
    new = weights_from_rows(rows, cfg.spec)
    first = [r for r in rows if r["layer"] == 0 and r["kind"] == "bias"]
    info = {"rows": first[0]["n"], "loss_sum": first[0]["ls"], "aux_sum": first[0]["xs"]}
    return new, info


def _store_merged(merged: DataFrame, cfg: TrainConfig, before: Weights | StoredWeights) -> tuple[Weights | StoredWeights, dict]:
    spark = merged.sparkSession
    folder = scratch_path(spark, "weights")
    merged.write.parquet(folder)
    finite = F.forall("vals", lambda v: ~F.isnan(v) & (F.abs(v) < float("inf")))
    info = spark.read.schema(merged.schema).parquet(folder).agg(
        F.max("n").alias("rows"), F.max("ls").alias("loss_sum"), F.max("xs").alias("aux_sum"), F.bool_and(finite).alias("finite")).first()
    if info["rows"] is None:
        return before, {"rows": 0, "loss_sum": 0.0, "aux_sum": 0.0, "finite": True}
    return stored_weights(spark, folder, cfg.spec, cfg.seed), info.asDict()


def train_alone(start: Weights, x: np.ndarray, y: np.ndarray, cfg: TrainConfig) -> Weights:
    """All passes over rows that one task holds in memory, in a new order each. Moments carry on
    from pass to pass."""
    weights = [(w.astype(cfg.dtype), b.astype(cfg.dtype)) for w, b in start]
    state: dict = {}
    with np.errstate(over="ignore", invalid="ignore"):  # weights that grow without bound are the caller's to judge
        for epoch in range(1, cfg.epochs + 1):
            rng = np.random.default_rng([cfg.seed, epoch])
            order = rng.permutation(len(x))
            for at in range(0, len(x), cfg.batch_size):
                rows = order[at:at + cfg.batch_size]
                train_step(weights, x[rows], y[rows], cfg, rng, state)
    return weights


def train_side_by_side(start: Weights, x: np.ndarray, y: np.ndarray, orders: Sequence[np.ndarray],
                       cfg: TrainConfig) -> tuple[Weights, float]:
    """One pass in which every shard trains its own copy of ``start`` on the rows that its
    order names. Returns the mean of the copies by row count, and the summed loss.

    The shards take their steps at once, as stacked matrix products, as long as each of
    them has a whole mini-batch; the few that are left follow one shard at a time.
    """
    weights = [tuple(np.repeat(part[None].astype(cfg.dtype), len(orders), axis=0) for part in layer) for layer in start]
    size, state, loss = cfg.batch_size, {}, 0.0
    steps = SquaredErrorSteps(weights, cfg) if SquaredErrorSteps.fits(cfg) else None
    common = min(len(o) for o in orders) // size * size
    shared = np.stack([o[:common] for o in orders])
    xs, ys = x[shared], y[shared]
    for at in range(0, common, size):
        batch = xs[:, at:at + size], ys[:, at:at + size]
        loss += steps.step(*batch) if steps else train_step(weights, *batch, cfg, None, state)
    if steps:
        weights = steps.weights
    for i, order in enumerate(orders):
        if steps:
            one = steps.only(i)
            for at in range(common, len(order), size):
                loss += one.step(x[order[at:at + size]], y[order[at:at + size]])
            continue
        own = [(w[i], b[i]) for w, b in weights]
        moments = {k: v if k == "t" else v[i] for k, v in state.items()}
        for at in range(common, len(order), size):
            rows = order[at:at + size]
            loss += train_step(own, x[rows], y[rows], cfg, None, moments)
    share = np.array([len(o) for o in orders]) / sum(len(o) for o in orders)
    return [tuple(np.tensordot(share, part.astype(np.float64), 1) for part in layer) for layer in weights], loss


def run_epochs_together(prepared: DataFrame, cfg: TrainConfig, weights: Weights, epochs: Sequence[int],
                        batch_xy: TargetFn) -> list[tuple[int, Weights, dict]]:
    """Several passes in one Spark job, with the results of as many calls of ``run_epoch``.

    One task holds all rows, trains the shards side by side and merges them after every
    pass. For tables so small that starting a job would take longer than a pass; the caller
    bounds the rows. Dropout needs a generator for each shard and is not offered here.
    """
    if cfg.dropout:
        raise ValueError("passes that share a job cannot use dropout")
    spark, spec = prepared.sparkSession, cfg.spec
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)
    size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows, merged = pa.Table.from_batches(held).combine_chunks().to_batches()[0], bc.value
        shards = rows.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for epoch in epochs:
            told = [batch_xy(rows.slice(at, size), merged) for at in range(0, len(shards), size)]  # small arrays stay in the processor's cache
            x, y, aux = map(np.concatenate, zip(*told))
            orders = []
            for lo, hi in zip(bounds, bounds[1:]):  # shuffled batch by batch, as when a shard streams through its task
                rng = np.random.default_rng([cfg.seed, epoch, int(shards[lo])])
                orders.append(np.concatenate([at + rng.permutation(min(size, hi - at)) for at in range(lo, hi, size)]))
            merged, loss = train_side_by_side(merged, x.astype(cfg.dtype), y.astype(cfg.dtype), orders, cfg)
            yield weight_batch(epoch, len(shards), loss, float(aux.sum()), merged)

    try:
        told = prepared.coalesce(1).mapInArrow(run, SHARD_OUTPUT).collect()
    finally:
        bc.unpersist()
    by_epoch: dict[int, list] = {e: [] for e in epochs}
    for row in told:
        by_epoch[row["shard"]].append(row)
    none = weights, {"rows": 0, "loss_sum": 0.0, "aux_sum": 0.0}
    return [(e, *((weights_from_rows(rows, spec), {"rows": rows[0]["count"], "loss_sum": rows[0]["loss_sum"],
                                                   "aux_sum": rows[0]["aux_sum"]}) if rows else none))
            for e, rows in by_epoch.items()]


def classification_xy(features_idx: int, label_idx: int, in_width: int, classes: int) -> TargetFn:
    def xy(batch: pa.RecordBatch, _w: Weights):
        x = list_matrix(batch.column(features_idx), in_width)
        labels = batch.column(label_idx).to_numpy(zero_copy_only=False).astype(np.int64)
        y = np.zeros((len(labels), classes))
        y[np.arange(len(labels)), labels] = 1.0
        return x, y, np.zeros(len(labels))
    return xy


def sparse_xy(features_idx: int, label_idx: int, most: int, classes: int) -> TargetFn:
    """Inputs as places and values, padded with the value 0 to ``most`` for each row."""
    def xy(batch: pa.RecordBatch, _w: Weights):
        places, values = batch.column(features_idx), batch.column(features_idx + 1)
        filled = np.arange(most) < places.value_lengths().to_numpy()[:, None]
        x = np.zeros((batch.num_rows, 2, most))
        x[:, 0][filled] = places.flatten().to_numpy()
        x[:, 1][filled] = values.flatten().to_numpy()
        labels = batch.column(label_idx).to_numpy(zero_copy_only=False).astype(np.int64)
        return x, np.eye(classes)[labels], np.zeros(len(labels))
    return xy


def fit_classifier(df: DataFrame, id_col: str, features: str | tuple[str, str], label: str, cfg: TrainConfig,
                   initial: Weights | None = None,
                   on_epoch: Callable[[int, Weights, dict], None] | None = None) -> Weights | StoredWeights:
    """Train a classifier on ``(id, features array, label index)`` rows. Two feature columns hold
    the places and the values of sparse inputs; the weights then stay in files, see ``wide``."""
    weights = initial or (glorot_weights if isinstance(features, str) else StoredWeights)(cfg.spec, cfg.seed)
    df = df.where(F.col(label).between(0, cfg.spec.sizes[-1] - 1))  # other labels name no class
    if isinstance(features, str):
        prepared = prepare_shards(df, id_col, [features, label], cfg.workers, cfg.seed)
        xy = classification_xy(2, 3, cfg.spec.sizes[0], cfg.spec.sizes[-1])
    else:
        cfg = replace(cfg, sparse=True)
        prepared = prepare_shards(df, id_col, [*features, label], cfg.workers, cfg.seed)
        most = prepared.agg(F.max(F.size(features[0]))).first()[0] or 0
        xy = sparse_xy(2, 4, most, cfg.spec.sizes[-1])
    try:
        for epoch in range(1, cfg.epochs + 1):
            weights, info = run_epoch(prepared, cfg, weights, epoch, xy)
            if not (info["finite"] if cfg.sparse else all(np.isfinite(w).all() and np.isfinite(b).all() for w, b in weights)):
                raise FloatingPointError(f"non-finite weights after epoch {epoch}")
            if on_epoch is not None:
                on_epoch(epoch, weights, info)
    finally:
        prepared.unpersist()
    return weights
