import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators import digits
from ridgeline.operators.network import NetworkSpec, add_prediction, forward, score, score_columns
from ridgeline.plans import checkpoints as checkpoint_jobs
from ridgeline.plans import digits as digit_jobs
from ridgeline.sources import checkpoints
from ridgeline.sources.tables import read_table
from tests.oracle import assert_same

IMAGE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.ArrayType(T.ShortType()))),
])


def image(value=0, rows=28, last=28):
    grid = [[value] * 28 for _ in range(rows - 1)] + [[value] * last]
    return grid


def fixed_weights(sizes):
    """The weight from input i to unit j is ((7 i + 3 j) % 11 - 5) / 8, biases 0."""
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = np.array([[((7 * i + 3 * j) % 11 - 5) / 8 for j in range(b)] for i in range(a)])
        out.append((w, np.zeros(b)))
    return out


@pytest.mark.parametrize("name,sql", [("dataset_shape", digits.DATASET_SHAPE_SQL),
                                      ("class_distribution", digits.CLASS_DISTRIBUTION_SQL),
                                      ("validate_digit_images", digits.VALIDATE_DIGIT_IMAGES_SQL)])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(digit_jobs, name)(spark, folder), sql, folder)


def test_checkpoint_catalog_matches_reference_sql(spark, sf001):
    assert_same(checkpoint_jobs.checkpoint_catalog(spark, sf001), checkpoints.CHECKPOINT_CATALOG_SQL, sf001)


def test_flatten_rescale_and_shape_checks(spark):
    # Made-up images, two of them ragged on purpose.
    rows = [(1, "train", 3, image(255)), (2, "train", 4, image(0, rows=27)), (3, "test", 5, image(0, last=27)),
            (1, "train", 3, image(255)), (4, "test", None, image(51))]
    df = spark.createDataFrame(rows, IMAGE_SCHEMA)
    flat = {r["image_id"]: r["flat"] for r in digits.flatten_tensor(df).collect()}
    assert sorted(flat) == [1, 4] and len(flat[1]) == 784
    feats = {r["image_id"]: r["features"] for r in digits.rescale_values(df).collect()}
    assert set(feats[1]) == {1.0} and feats[4][0] == pytest.approx(np.float32(51 / 255))
    ex = digits.digit_examples(df).collect()
    assert [r["image_id"] for r in ex] == [1]
    shape = {r["split"]: r for r in digits.dataset_shape(df).collect()}
    assert shape["train"]["ragged"] == 1 and shape["test"]["ragged"] == 1 and shape["test"]["unlabeled"] == 1
    assert shape["train"]["min_width"] == 756 and shape["test"]["min_width"] == 783


def test_label_one_hot_is_full_width(spark):
    df = spark.createDataFrame([(1, "train", 0, image()), (2, "train", 9, image()), (3, "train", 12, image())],
                               IMAGE_SCHEMA)
    got = {r["image_id"]: r["target"] for r in digits.label_one_hot(df).collect()}
    assert got[1] == [1.0] + [0.0] * 9 and got[2] == [0.0] * 9 + [1.0] and 3 not in got


def test_validate_images(spark):
    # Made-up images: a copy, a ragged unlabeled one with an unknown split, an out-of-range pixel.
    bad = image(7)
    bad[0][0] = 300
    rows = [(1, "train", 3, image()), (1, "train", 3, image()), (2, "dev", None, image(rows=27)),
            (3, "test", 11, bad)]
    got = {(r["image_id"], r["problem"]): r["copies"]
           for r in digits.validate_images(spark.createDataFrame(rows, IMAGE_SCHEMA)).collect()}
    assert got == {(1, "repeated_row"): 2, (2, "bad_split"): 1, (2, "no_label"): 1, (2, "ragged"): 1,
                   (3, "bad_label"): 1, (3, "bad_pixel"): 1}


def test_scoring_matches_numpy(spark):
    spec = NetworkSpec((6, 4, 3), "relu", "softmax")
    weights = fixed_weights(spec.sizes)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 6))
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(50)], "id long, f array<double>")
    out = sorted(score(df.repartition(3), "f", weights, spec, ["id"], "p").collect())
    want = forward(weights, x, spec)
    np.testing.assert_allclose(np.array([r["p"] for r in out]), want, rtol=1e-12)


def test_score_columns_nulls_give_nulls(spark):
    spec = NetworkSpec((2, 2), "relu", "linear")
    weights = fixed_weights(spec.sizes)
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0])], "id long, s array<double>")
    out = {r["id"]: r["q"] for r in score_columns(df, [("s", "q")], weights, spec, ["id"]).collect()}
    assert out[2] is None and out[3] is None
    np.testing.assert_allclose(out[1], forward(weights, np.array([[1.0, 2.0]]), spec)[0])


def test_first_best_wins(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "probability array<double>")
    assert add_prediction(df).first()["prediction"] == 1.0


def test_stored_network_reports_agree(spark, sf001):
    acc = {r["split"]: r for r in digit_jobs.accuracy(spark, sf001).collect()}
    cm = digit_jobs.confusion_matrix(spark, sf001).collect()
    per = digit_jobs.class_metrics(spark, sf001).collect()
    loss = digit_jobs.evaluate_loss(spark, sf001).first()
    report = digit_jobs.digit_checkpoint_report(spark, sf001).first()
    diag = sum(r[f"c{r['label']}"] for r in cm)
    assert diag == acc["test"]["correct"] == sum(r["correct"] for r in per)
    assert sum(sum(r[f"c{k}"] for k in range(10)) for r in cm) == acc["test"]["rows"] == loss["rows"]
    assert report["rows"] == loss["rows"] and report["loss"] == pytest.approx(loss["loss"])
    assert report["accuracy"] == pytest.approx(acc["test"]["accuracy"])


def test_predict_batch_matches_numpy(spark, sf001):
    stored = read_table(spark, sf001, "model_checkpoints")
    _, weights = checkpoints.load_weights(stored, "digits")
    ex = digits.digit_examples(read_table(spark, sf001, "digit_images")).orderBy("image_id").limit(40).collect()
    x = np.array([r["features"] for r in ex], dtype=np.float64)
    want = forward(weights, x, digits_spec())
    got = {r["image_id"]: r for r in digit_jobs.predict_batch(spark, sf001).collect()}
    for r, p in zip(ex, want):
        np.testing.assert_allclose(got[r["image_id"]]["probability"], p, rtol=1e-9)
        assert got[r["image_id"]]["prediction"] == float(np.argmax(p))


def digits_spec():
    from ridgeline.operators.network import DIGITS
    return DIGITS


def test_checkpoint_read_picks_latest_complete(spark, sf001):
    rounds = {r["model"]: r["round"] for r in checkpoint_jobs.checkpoint_read(spark, sf001)
              .select("model", "round").distinct().collect()}
    assert rounds == {"cart_q": 950, "digits": 10}
    cat = {(r["model"], r["round"]): r for r in checkpoint_jobs.checkpoint_catalog(spark, sf001).collect()}
    assert not cat[("cart_q", 1000)]["complete"] and cat[("cart_q", 300)]["rewritten"]


def test_checkpoint_write_round_trip(spark, sf001, scratch):
    stored = read_table(spark, sf001, "model_checkpoints")
    report = checkpoints.write_every(stored, scratch, 50, "cart_q").collect()
    assert {r["round"] for r in report} == set(range(0, 1000, 50))
    assert all(r["rows"] == 55 and r["params"] == 770 for r in report)
    assert all(r["name"] == f"weights_{r['round']:04d}" for r in report)
    back = checkpoints.read_saved(spark, scratch, 300)
    want = checkpoints.read_checkpoint(stored, 300, ["cart_q"]).select("layer", "kind", "row", "vals")
    assert sorted(back.collect()) == sorted(want.collect())
    # A rewrite of a round replaces its folder whole.
    checkpoints.write_every(stored, scratch, 50, "cart_q")
    assert checkpoints.read_saved(spark, scratch, 300).count() == 55


def test_merge_weights_weighted_mean(spark):
    from ridgeline.operators.training import merge_weights
    copies = spark.createDataFrame([(0, "bias", 0, [1.0, 2.0], 1), (0, "bias", 0, [5.0, 6.0], 3)],
                                   "layer int, kind string, row int, vals array<double>, count long")
    assert merge_weights(copies).first()["vals"] == [4.0, 5.0]


def test_merge_weights_job_equal_counts_is_mean(spark, sf001):
    got = {(r["layer"], r["kind"], r["row"]): r["vals"] for r in checkpoint_jobs.merge_weights(spark, sf001).collect()}
    stored = checkpoints.latest_rows(read_table(spark, sf001, "model_checkpoints")).where(
        (F.col("model") == "cart_q") & F.col("round").isin(800, 850, 900, 950)).collect()
    acc = {}
    for r in stored:
        k = (r["layer"], r["kind"], r["row"])
        s, n = acc.get(k, (0.0, 0))
        acc[k] = (s + r["round"] * np.asarray(r["vals"], dtype=np.float64), n + r["round"])
    for k, (s, n) in acc.items():
        np.testing.assert_allclose(got[k], s / n, rtol=1e-12)
