"""Digit scans: shape checks, flattening, rescaling, label encoding and profiling.

An image is stored as 28 rows of 28 grey levels (``array<array<smallint>>``).
Everything here is a projection or a grouped count built from Spark's array
functions (``flatten``, ``transform``, ``forall``, ``aggregate``), so images are
never unpacked in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDE = 28
PIXELS = SIDE * SIDE
CLASSES = 10


def distinct_images(images: DataFrame) -> DataFrame:
    """Exact repeats once: rows sharing an image_id are copies of one image."""
    return images.dropDuplicates(["image_id"])


def is_square(pixels: str | Column = "pixels", side: int = SIDE) -> Column:
    """True for exactly ``side`` rows holding ``side`` values each."""
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.coalesce((F.size(p) == side) & F.forall(p, lambda r: F.size(r) == side), F.lit(False))


def pixel_count(pixels: str | Column = "pixels") -> Column:
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.aggregate(p, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0)))


def rescaled(flat: Column) -> Column:
    """Grey levels 0..255 as 32-bit floats in [0, 1]."""
    return F.transform(flat, lambda v: (v.cast("double") / F.lit(255.0)).cast("float"))


def flatten_tensor(images: DataFrame) -> DataFrame:
    """Row-major 784 values of every 28 x 28 image; other shapes are left out."""
    return distinct_images(images).where(is_square()) \
        .select("image_id", F.flatten("pixels").alias("flat"))


def rescale_values(images: DataFrame) -> DataFrame:
    return flatten_tensor(images).select("image_id", rescaled(F.col("flat")).alias("features"))


def label_one_hot(images: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Full-width indicator of each label 0..classes-1 (no slot is dropped)."""
    rows = distinct_images(images).where(F.col("label").between(0, classes - 1))
    target = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                         lambda p: F.when(p == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
    return rows.select("image_id", "label", target.alias("target"))


def digit_examples(images: DataFrame) -> DataFrame:
    """``(image_id, split, features, label)`` for every 28 x 28 labelled image."""
    return distinct_images(images).where(is_square() & F.col("label").isNotNull()).select(
        "image_id", "split", rescaled(F.flatten("pixels")).alias("features"), "label")


def dataset_shape(images: DataFrame) -> DataFrame:
    """Rows, smallest and largest pixel count, ragged and unlabeled images per split."""
    rows = distinct_images(images)
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(pixel_count()).alias("min_width"),
        F.max(pixel_count()).alias("max_width"),
        F.count_if(~is_square()).alias("ragged"),
        F.count_if(F.col("label").isNull()).alias("unlabeled"))


def class_distribution(images: DataFrame) -> DataFrame:
    """Images per (split, label) and their share of the split; a null label is a group."""
    counts = distinct_images(images).groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    # The window runs over the aggregated counts (splits x labels), not input rows.
    total = F.sum("images").over(Window.partitionBy("split"))
    return counts.select("split", "label", "images", (F.col("images") / total).alias("share"))


def validate_images(images: DataFrame, classes: int = CLASSES) -> DataFrame:
    """One row per (image_id, problem): ragged, no_label, bad_label, bad_pixel,
    bad_split, repeated_row; ``copies`` is the number of rows with that image_id."""
    bad_pixel = F.coalesce(F.exists("pixels", lambda r: F.coalesce(
        F.exists(r, lambda v: v.isNull() | (v < 0) | (v > 255)), r.isNull())), F.lit(True))
    problems = F.filter(F.array(
        F.when(~is_square(), F.lit("ragged")),
        F.when(F.col("label").isNull(), F.lit("no_label")),
        F.when(~F.col("label").between(0, classes - 1), F.lit("bad_label")),
        F.when(bad_pixel, F.lit("bad_pixel")),
        F.when(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False)), F.lit("bad_split")),
    ), lambda p: p.isNotNull())
    per_row = images.select("image_id", F.explode(problems).alias("problem")).distinct()
    copies = images.groupBy("image_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.where(F.col("copies") > 1).select("image_id", F.lit("repeated_row").alias("problem"))
    found = per_row.unionByName(repeated)
    return found.join(copies, "image_id").select("image_id", "problem", "copies")


DATASET_SHAPE_SQL = """
WITH d AS (SELECT * FROM digit_images QUALIFY row_number() OVER (PARTITION BY image_id) = 1),
s AS (SELECT split, label,
             coalesce(len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) <> 28)) = 0, false) AS square,
             CAST(coalesce(list_sum(list_transform(pixels, lambda r: coalesce(len(r), 0))), 0) AS INTEGER) AS width
      FROM d)
SELECT split, count(*) AS rows, min(width) AS min_width, max(width) AS max_width,
       count(*) FILTER (WHERE NOT square) AS ragged, count(*) FILTER (WHERE label IS NULL) AS unlabeled
FROM s GROUP BY split
"""

CLASS_DISTRIBUTION_SQL = """
WITH d AS (SELECT * FROM digit_images QUALIFY row_number() OVER (PARTITION BY image_id) = 1),
c AS (SELECT split, label, count(*) AS images FROM d GROUP BY ALL)
SELECT split, label, images, images / sum(images) OVER (PARTITION BY split) AS share FROM c
"""

VALIDATE_DIGIT_IMAGES_SQL = """
WITH c AS (SELECT image_id, count(*) AS copies FROM digit_images GROUP BY image_id),
f AS (SELECT image_id, split, label, pixels,
             coalesce(len(pixels) = 28
                      AND len(list_filter(pixels, lambda r: r IS NULL OR len(r) <> 28)) = 0, false) AS square,
             coalesce(len(list_filter(pixels, lambda r: r IS NULL OR
                      len(list_filter(r, lambda v: v IS NULL OR v < 0 OR v > 255)) > 0)) > 0, true) AS bad_pixel
      FROM digit_images),
p AS (SELECT DISTINCT image_id, problem FROM (
        SELECT image_id, 'ragged' AS problem FROM f WHERE NOT square
        UNION ALL SELECT image_id, 'no_label' FROM f WHERE label IS NULL
        UNION ALL SELECT image_id, 'bad_label' FROM f WHERE NOT (label BETWEEN 0 AND 9)
        UNION ALL SELECT image_id, 'bad_pixel' FROM f WHERE bad_pixel
        UNION ALL SELECT image_id, 'bad_split' FROM f WHERE NOT coalesce(split IN ('train', 'test'), false)
        UNION ALL SELECT image_id, 'repeated_row' FROM c WHERE copies > 1))
SELECT p.image_id, p.problem, c.copies FROM p JOIN c ON p.image_id = c.image_id
"""
