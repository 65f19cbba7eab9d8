"""Sparse features: equal to a plain computation, and trained on with very many values."""

import numpy as np
from ridgeline.operators.network import NetworkSpec, glorot_weights
from ridgeline.operators.training import TrainConfig, fit_classifier, train_sparse_step, train_step
from ridgeline.operators.wide import StoredWeights
SCHEMA = "id int, a double, b int, c string, d long, y string"


def test_sparse_step_equals_dense_step():
    spec = NetworkSpec((50, 6, 3), "relu", "softmax")
    cfg = TrainConfig(spec=spec, learning_rate=0.1, dtype="float64")
    rng = np.random.default_rng(1)
    x = np.stack([[rng.choice(50, 4, replace=False), rng.normal(size=4)] for _ in range(8)])
    wide = np.zeros((8, 50))
    np.put_along_axis(wide, x[:, 0].astype(int), x[:, 1], axis=1)
    y = np.eye(3)[rng.integers(0, 3, 8)]
    one, two = glorot_weights(spec, 5), glorot_weights(spec, 5)
    assert np.isclose(train_sparse_step(one, x, y, cfg, None, {}), train_step(two, wide, y, cfg, None, {}))
    assert all(np.allclose(a, b) for p, q in zip(one, two) for a, b in zip(p, q))


def test_weights_of_sparse_networks_stay_out_of_the_driver(spark):
    rows = spark.range(900).selectExpr("id", "array(CAST(id AS INT)) AS indices", "array(1.0D) AS `values`", "CAST(id % 2 AS INT) AS label")
    spec = NetworkSpec((900, 4, 2), "relu", "softmax")
    weights = fit_classifier(rows, "id", ("indices", "values"), "label", TrainConfig(spec=spec, epochs=2, workers=2))
    assert isinstance(weights, StoredWeights) and weights.files
    assert all(np.isfinite(w).all() and np.isfinite(b).all() for w, b in weights)
