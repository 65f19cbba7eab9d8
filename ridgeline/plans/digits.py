"""Digit-image jobs over a folder of tables: preparation, profiling, checks, and
scoring and evaluation with the stored digit network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.arrays import clipped_log_loss
from ridgeline.operators import digits, metrics
from ridgeline.operators.network import DIGITS, add_prediction, score
from ridgeline.sources.checkpoints import load_weights
from ridgeline.sources.tables import read_table, write_table


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digit_images")


def flatten_tensor(spark: SparkSession, folder: str) -> DataFrame:
    """Row-major 784 grey levels of every 28 x 28 image; other shapes are left out."""
    return digits.flatten_tensor(_images(spark, folder))


def rescale_values(spark: SparkSession, folder: str) -> DataFrame:
    """Grey levels divided by 255 as 32-bit floats, for every 28 x 28 image."""
    return digits.rescale_values(_images(spark, folder))


def label_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The full-width 10-slot indicator of every label 0 to 9."""
    return digits.label_one_hot(_images(spark, folder))


def digit_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test examples: id, split, 784 rescaled features and the label, for labelled 28 x
    28 images."""
    return digits.digit_examples(_images(spark, folder))


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, pixel-count range, ragged and unlabeled images per split, checked before training."""
    return digits.dataset_shape(_images(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Images per split and label with their share of the split, so skewed or missing classes show
    early."""
    return digits.class_distribution(_images(spark, folder))


def validate_digit_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Images that cannot serve as examples, one row per problem found.
    They are written as the table ``image_quarantine``."""
    return write_table(digits.validate_images(_images(spark, folder)), "image_quarantine", out)


def scored_examples(spark: SparkSession, folder: str, split: str | None = None,
                    round: int | None = None) -> DataFrame:
    """``(image_id, split, label, probability, prediction)`` under the stored digit
    network (latest complete round by default), dropout off."""
    _, weights = load_weights(read_table(spark, folder, "model_checkpoints"), "digits", round)
    examples = digits.digit_examples(_images(spark, folder))
    if split is not None:
        examples = examples.where(F.col("split") == split)
    scored = score(examples, "features", weights, DIGITS, ["image_id", "split", "label"], "probability")
    return add_prediction(scored)


def predict_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted class of every example image."""
    return scored_examples(spark, folder).select("image_id", "probability", "prediction")


def evaluate_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clipped cross-entropy of the stored network on the test images."""
    scored = scored_examples(spark, folder, "test")
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg(clipped_log_loss("probability", "label")).alias("loss"))


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support, predicted, correct, precision and recall per class of the stored network on the test
    images."""
    scored = scored_examples(spark, folder, "test")
    out = metrics.per_class(scored, "label", "prediction", list(range(digits.CLASSES)))
    return out.select(F.col("class").cast("int").alias("class"), "support", "predicted", "correct",
                      "precision", "recall")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, correct predictions and accuracy of the stored network per split."""
    scored = scored_examples(spark, folder)
    return metrics.accuracy(scored, "label", "prediction", ["split"]).select(
        "split", "rows", "correct", "accuracy")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test images per true label (down) and predicted class (across) under the stored network."""
    scored = scored_examples(spark, folder, "test")
    return metrics.confusion_matrix(scored, "label", "prediction", digits.CLASSES)


def digit_checkpoint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test images with the stored network: rows scored, quarantined
    (ragged or unlabeled) images, mean loss and accuracy, in one row."""
    images = digits.distinct_images(_images(spark, folder)).where(F.col("split") == "test")
    quarantined = images.agg(F.count_if(~digits.is_square() | F.col("label").isNull()).alias("quarantined"))
    scored = scored_examples(spark, folder, "test")
    summary = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(clipped_log_loss("probability", "label")).alias("loss"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"))
    # Two one-row aggregates combined by a union and a max, not a join.
    nothing = F.lit(None)
    both = summary.select("rows", nothing.cast("bigint").alias("quarantined"), "loss", "accuracy") \
        .unionByName(quarantined.select(nothing.cast("bigint").alias("rows"), "quarantined",
                                        nothing.cast("double").alias("loss"),
                                        nothing.cast("double").alias("accuracy")))
    return both.agg(*[F.max(c).alias(c) for c in ("rows", "quarantined", "loss", "accuracy")])
