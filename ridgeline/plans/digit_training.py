"""The digit classifier: examples, validation hold-out, shard layout, two-worker
training with per-epoch merging, training history and the final evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.arrays import clipped_log_loss
from ridgeline.operators import digits, sampling, training
from ridgeline.operators.network import DIGITS, add_prediction, score, weights_frame
from ridgeline.session import ensure_checkpoint_dir
from ridgeline.sources.tables import read_table

SEED = 11
DIGIT_CONFIG = dict(loss="cce", optimizer="sgd", learning_rate=0.01, epochs=10, batch_size=32,
                    workers=2, dropout=0.2, seed=SEED)

HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("role", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("loss", T.DoubleType(), True),
    T.StructField("accuracy", T.DoubleType(), True),
])


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return digits.digit_examples(read_table(spark, folder, "digit_images"))


def with_roles(train: DataFrame, share: float = 0.1, seed: int = SEED) -> DataFrame:
    """Each training image gets role ``validation`` with probability ``share``."""
    return sampling.random_split(train, [1.0 - share, share], ["fit", "validation"], seed,
                                 F.col("image_id"), tag="validation", out="role")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """The role of every training image: about 10% held out as validation, the rest fit."""
    train = _examples(spark, folder).where(F.col("split") == "train")
    return with_roles(train).select("image_id", "role")


def shard_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, mini-batch and position of every fit image in the two-worker training layout."""
    fit = with_roles(_examples(spark, folder).where(F.col("split") == "train")).where(F.col("role") == "fit")
    return sampling.shard_batches(fit, "image_id", DIGIT_CONFIG["workers"], DIGIT_CONFIG["batch_size"], SEED)


def evaluate(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Rows, mean clipped cross-entropy and accuracy of scored images per group."""
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(clipped_log_loss("probability", "label")).alias("loss"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"))


def train(spark: SparkSession, folder: str, history: list | None = None, **overrides):
    """Train on the fit rows of split 'train'; optionally record per-epoch loss and
    accuracy of fit and validation rows under each epoch's merged weights."""
    cfg = training.TrainConfig(spec=DIGITS, **{**DIGIT_CONFIG, **overrides})
    # Training, per-epoch history and the final scoring all read the examples: write them once.
    ensure_checkpoint_dir(spark)
    examples = _examples(spark, folder).checkpoint(eager=True)
    roles = with_roles(examples.where(F.col("split") == "train"), 0.1, cfg.seed)
    fit = roles.where(F.col("role") == "fit")

    def on_epoch(epoch: int, weights, _info):
        if history is None:
            return
        scored = add_prediction(score(roles, "features", weights, DIGITS, ["image_id", "role", "label"],
                                      "probability"))
        for r in evaluate(scored, ["role"]).collect():
            history.append((epoch, r["role"], r["rows"], r["loss"], r["accuracy"]))

    weights = training.fit_classifier(fit, "image_id", "features", "label", cfg, on_epoch=on_epoch)
    return examples, weights


def train_digits(spark: SparkSession, folder: str) -> DataFrame:
    """The digit network's weights after two-worker training with per-epoch averaging."""
    _, weights = train(spark, folder)
    return weights_frame(spark, weights)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per epoch and role: rows, mean loss and accuracy with dropout off."""
    history: list = []
    train(spark, folder, history)
    return spark.createDataFrame(history, HISTORY_SCHEMA)


def digit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then report rows, loss and accuracy on the train and test images."""
    examples, weights = train(spark, folder)
    scored = add_prediction(score(examples, "features", weights, DIGITS, ["image_id", "split", "label"],
                                  "probability"))
    return evaluate(scored, ["split"]).select("split", "rows", "loss", "accuracy")


