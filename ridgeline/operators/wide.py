"""Weights of networks with so many inputs that the Spark driver should not hold them.

They stay in the files in which an epoch's merge leaves them. Spark hands the files to the
executors, and each task reads them into arrays. Before the first epoch there are no files:
tasks then draw the initial weights themselves, equal ones from the same seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ridgeline.operators.network import NetworkSpec, Weights, glorot_weights

BLOCK = 256  # inputs whose first-layer weights share a row


@dataclass(frozen=True)
class StoredWeights:
    """A network's weights by the names of their files, or by a seed while there are none.
    Iterating reads all of them."""

    spec: NetworkSpec
    seed: int
    files: tuple[str, ...] = ()

    def __len__(self) -> int:
        return self.spec.layers

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return iter(self.read("float64"))

    def read(self, dtype: str) -> Weights:
        """New arrays with the weights."""
        if not self.files:
            return glorot_weights(self.spec, self.seed, dtype)
        out = [(np.full((a, b), np.nan, dtype), np.full(b, np.nan, dtype)) for a, b in zip(self.spec.sizes[:-1], self.spec.sizes[1:])]
        for name in self.files:
            for batch in pq.ParquetFile(SparkFiles.get(name)).iter_batches(64, columns=["layer", "kind", "row", "vals"]):
                layers, kinds, rows, vals = batch.columns
                for layer, kind, row, values in zip(layers.to_pylist(), kinds.to_pylist(), rows.to_pylist(), vals):
                    values, (w, b) = values.values.to_numpy(), out[layer]
                    if kind == "bias":
                        b[:] = values
                    else:
                        at = row * (BLOCK if layer == 0 else 1)
                        w[at:at + len(values) // w.shape[1]] = values.reshape(-1, w.shape[1])
        return out


@lru_cache(maxsize=1)
def shared_weights(stored: StoredWeights, dtype: str) -> Weights:
    """The weights for reading only, kept for the next task of the same Python worker."""
    return stored.read(dtype)


def stored_weights(spark: SparkSession, folder: str, spec: NetworkSpec, seed: int) -> StoredWeights:
    """Hand the weights that a merge wrote to ``folder`` to all executors."""
    paths = sorted(spark.read.parquet(folder).inputFiles())
    for path in paths:
        spark.sparkContext.addFile(path)
    return StoredWeights(spec, seed, tuple(path.rsplit("/", 1)[1] for path in paths))
