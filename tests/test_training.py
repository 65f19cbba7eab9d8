import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import sampling, training
from ridgeline.operators.network import NetworkSpec, forward, glorot_weights
from tests.helpers import step


def _loss(weights, x, y, cfg):
    state: dict = {}
    copy = [(w.copy(), b.copy()) for w, b in weights]
    plain = training.TrainConfig(**{**cfg.__dict__, "learning_rate": 0.0})
    return training.train_step(copy, x, y, plain, np.random.default_rng(0), state) / len(x)


@pytest.mark.parametrize("loss,output,l2", [("bce", "sigmoid", 0.0), ("cce", "softmax", 0.0),
                                            ("mse", "linear", 0.0), ("bce", "sigmoid", 0.01)])
def test_gradients_match_finite_differences(loss, output, l2):
    spec = NetworkSpec((3, 5, 4, 2), "relu", output)
    cfg = training.TrainConfig(spec=spec, loss=loss, optimizer="sgd", learning_rate=1.0, activity_l2=l2)
    rng = np.random.default_rng(1)
    w0 = glorot_weights(spec, 2)
    x = rng.normal(size=(6, 3))
    y = np.eye(2)[rng.integers(0, 2, 6)] if loss != "mse" else rng.normal(size=(6, 2))
    stepped = [(w.copy(), b.copy()) for w, b in w0]
    training.train_step(stepped, x, y, cfg, np.random.default_rng(0), {})
    for layer in range(3):
        analytic = w0[layer][0] - stepped[layer][0]  # lr 1: the gradient
        for (i, j) in [(0, 0), (1, 1), (2, 0)]:
            if i >= analytic.shape[0] or j >= analytic.shape[1]:
                continue
            eps = 1e-6
            plus = [(w.copy(), b.copy()) for w, b in w0]
            minus = [(w.copy(), b.copy()) for w, b in w0]
            plus[layer][0][i, j] += eps
            minus[layer][0][i, j] -= eps
            numeric = (_loss(plus, x, y, cfg) - _loss(minus, x, y, cfg)) / (2 * eps)
            assert analytic[i, j] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def _blobs(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, n)
    centres = np.array([[2.0, 0.0], [-2.0, 0.0], [0.0, 2.5]])
    x = centres[labels] + rng.normal(scale=0.6, size=(n, 2))
    return spark.createDataFrame([(i, [float(v) for v in x[i]], int(labels[i])) for i in range(n)],
                                 "id long, features array<double>, label int"), x, labels


def test_one_full_batch_step_same_on_one_and_four_shards(spark):
    df, _, _ = _blobs(spark, 64)
    spec = NetworkSpec((2, 8, 3), "relu", "softmax")
    start = glorot_weights(spec, 3)
    out = []
    for workers in (1, 4):
        cfg = training.TrainConfig(spec=spec, loss="cce", learning_rate=0.1, epochs=1, batch_size=10_000,
                                   workers=workers, seed=4, dtype="float64")
        out.append(training.fit_classifier(df, "id", "features", "label", cfg, initial=start))
    for (a, b), (c, d) in zip(*out):
        np.testing.assert_allclose(a, c, rtol=1e-10, atol=1e-12)
        np.testing.assert_allclose(b, d, rtol=1e-10, atol=1e-12)


@pytest.mark.parametrize("lead", [(), (3,)])
def test_squared_error_steps_equal_plain_steps(lead):
    spec = NetworkSpec((4, 6, 5, 2), "relu", "linear")
    cfg = training.TrainConfig(spec=spec, loss="mse", optimizer="adam", learning_rate=0.01)
    rng = np.random.default_rng(2)
    plain = [tuple(np.broadcast_to(part, (*lead, *part.shape)).copy() for part in layer) for layer in glorot_weights(spec, 1)]
    quick, state = training.SquaredErrorSteps(plain, cfg), {}
    for rows in (8, 8, 8, 3, 8):
        x, y = rng.normal(size=(*lead, rows, 4)), rng.normal(size=(*lead, rows, 2))
        assert quick.step(x, y) == pytest.approx(training.train_step(plain, x, y, cfg, rng, state), rel=1e-9)
    for got, want in zip(quick.weights, plain):
        for g, w in zip(got, want):
            np.testing.assert_allclose(g, w, rtol=1e-7, atol=1e-10)


def test_training_learns_and_is_repeatable(spark):
    df, x, labels = _blobs(spark)
    spec = NetworkSpec((2, 16, 16, 3), "relu", "softmax")
    cfg = training.TrainConfig(spec=spec, loss="cce", learning_rate=0.05, epochs=8, batch_size=16,
                               workers=2, dropout=0.1, seed=9)
    w1 = training.fit_classifier(df, "id", "features", "label", cfg)
    w2 = training.fit_classifier(df.repartition(5), "id", "features", "label", cfg)
    for (a, b), (c, d) in zip(w1, w2):
        np.testing.assert_allclose(a, c)
    acc = (forward(w1, x, spec).argmax(axis=1) == labels).mean()
    majority = np.bincount(labels).max() / len(labels)
    assert acc > majority + 0.3


def test_shard_merge_is_the_mean_by_row_count(spark):
    copies = [(0, "weight", 0, [1.0, 2.0], 3), (1, "weight", 0, [5.0, -2.0], 1), (0, "bias", 0, [0.5, 0.0], 3),
              (1, "bias", 0, [0.1, 4.0], 1)]
    df = spark.createDataFrame([(s, 0, k, r, v, n, float(n), 2.0) for s, k, r, v, n in copies],
                               "shard int, layer int, kind string, row int, vals array<double>, count long, "
                               "loss_sum double, aux_sum double")
    got = {r["kind"]: r for r in training.merge_shards(df).collect()}
    want = {r["kind"]: r["vals"] for r in training.merge_weights(df).collect()}
    np.testing.assert_allclose(got["weight"]["vals"], [2.0, 1.0])
    for kind, vals in want.items():
        np.testing.assert_allclose(got[kind]["vals"], vals, rtol=1e-12)
        assert (got[kind]["n"], got[kind]["ls"], got[kind]["xs"]) == (4, 4.0, 4.0)


@pytest.mark.parametrize("workers", [2, 4, 8])
def test_each_shard_has_its_own_task(spark, workers):
    df = spark.range(400).select("id", F.lit(1.0).alias("x"))
    rows = training.prepare_shards(df, "id", ["x"], workers, seed=3)
    used = rows.select("shard", F.spark_partition_id().alias("p")).distinct().collect()
    assert len(used) == len({r["p"] for r in used}) == workers
    rows.unpersist()


def test_labels_outside_the_classes_are_not_learnt(spark):
    df = spark.createDataFrame([(i, [float(i % 2), 1.0], i % 2) for i in range(40)] + [(90, [0.0, 0.0], 7), (91, [0.0, 0.0], -1)],
                               "id long, features array<double>, label long")
    spec = NetworkSpec((2, 3, 2), "relu", "softmax")
    cfg = training.TrainConfig(spec=spec, loss="cce", learning_rate=0.1, epochs=1, batch_size=8, workers=1, seed=1)
    seen = []
    training.fit_classifier(df, "id", "features", "label", cfg, on_epoch=lambda e, w, info: seen.append(info["rows"]))
    assert seen == [40]


def test_split_invariants(spark):
    df = spark.range(5000).withColumn("v", F.col("id") * 2)
    split = sampling.random_split(df, [0.8, 0.2], ["train", "test"], 1234, F.col("id"))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 5000
    share = counts["train"] / 5000
    assert abs(share - 0.8) <= 3 * (0.16 / 5000) ** 0.5
    again = sampling.random_split(df.repartition(3), [0.8, 0.2], ["train", "test"], 1234, F.col("id"))
    assert sorted(split.collect()) == sorted(again.collect())


def test_shuffle_positions_dense_and_repeatable(spark):
    df = spark.range(3000).withColumn("k", F.col("id").cast("string"))
    a = sampling.shuffle_rows(df, 1, F.col("k"))
    rows = a.collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 3001))
    b = sampling.shuffle_rows(df.repartition(5), 1, F.col("k"))
    assert sorted((r["id"], r["pos"]) for r in rows) == sorted((r["id"], r["pos"]) for r in b.collect())
    c = sampling.shuffle_rows(df, 2, F.col("k"))
    assert sorted((r["id"], r["pos"]) for r in rows) != sorted((r["id"], r["pos"]) for r in c.collect())


def test_shard_batches_law(spark):
    df = spark.range(1000).withColumnRenamed("id", "image_id")
    out = sampling.shard_batches(df, "image_id", 2, 32, 7)
    sizes = {}
    for r in out.groupBy("shard", "batch").count().collect():
        sizes.setdefault(r["shard"], {})[r["batch"]] = r["count"]
    for batches in sizes.values():
        last = max(batches)
        assert all(batches[b] == 32 for b in batches if b != last) and 1 <= batches[last] <= 32
    assert out.count() == 1000


def _chain(copies=1):
    """A logged chain: action 1 moves A -> B (or B -> B) with reward 1; action 0 ends."""
    a, b = [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0]
    rows = []
    for k in range(copies):
        base = k * 10
        rows.append(step(base + 1, 1, k * 3 + 1, 0, state=a, action=1))
        rows.append(step(base + 2, 1, k * 3 + 1, 1, state=b, action=1))
        rows.append(step(base + 3, 1, k * 3 + 1, 2, state=b, action=0, done=True))
        rows.append(step(base + 4, 1, k * 3 + 2, 0, state=a, action=0, done=True))
    return rows


def test_q_rounds_converge_on_chain():
    # The fitted-Q recursion itself, on the chain's transitions, without Spark.
    a, b = np.array([1.0, 0, 0, 0]), np.array([0, 1.0, 0, 0])
    s = np.array([a, b, b, a])
    nxt = np.array([b, b, b, a])
    act = np.array([1, 1, 0, 0])
    rew = np.array([1.0, 1.0, 1.0, 1.0])
    done = np.array([False, False, True, True])
    spec = NetworkSpec((4, 24, 24, 2), "relu", "linear")
    cfg = training.TrainConfig(spec=spec, loss="mse", optimizer="adam", learning_rate=0.001, batch_size=4)
    w = glorot_weights(spec, 0)
    for _ in range(600):
        # Targets under the weights frozen at the round's start; Adam restarts per round.
        q = forward(w, s, spec)
        target = q.copy()
        best = forward(w, nxt, spec).max(axis=1)
        target[np.arange(4), act] = np.where(done, -10.0, rew + 0.95 * best)
        state: dict = {}
        for _ in range(32):
            training.train_step(w, s, target, cfg, np.random.default_rng(0), state)
    q = forward(w, np.array([a, b]), spec)
    np.testing.assert_allclose(q[:, 0], -10.0, atol=0.2)
    np.testing.assert_allclose(q[:, 1], 20.0, atol=0.3)


def test_many_tasks_sort_a_shard(spark):
    df = spark.range(0, 4000, 1, 1).select("id", F.lit(1.0).alias("x"))
    spark.sparkContext.setJobGroup("shard-layout", "sort the shards")
    training.prepare_shards(df, "id", ["x"], 2, seed=3).unpersist()
    spark.sparkContext.setJobGroup("tests", "other tests")
    told = spark.sparkContext.statusTracker()
    stages = [told.getStageInfo(s) for j in told.getJobIdsForGroup("shard-layout") for s in told.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == 8
