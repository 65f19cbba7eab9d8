"""Checkpoint jobs: catalog, restore, write every 50th round, merge workers' copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import training
from ridgeline.session import scratch_path
from ridgeline.sources import checkpoints
from ridgeline.sources.tables import read_table


def _checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_checkpoints")


def checkpoint_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored checkpoint with its rows, parameters, completeness, last write and whether it
    was rewritten."""
    return checkpoints.catalog(_checkpoints(spark, folder))


def checkpoint_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's latest complete checkpoint, values as doubles."""
    return checkpoints.read_checkpoint(_checkpoints(spark, folder))


def checkpoint_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every complete cart_q round divisible by 50 to ``weights_NNNN`` folders
    in a fresh folder under the shared checkpoint location, and report what was
    read back."""
    out = scratch_path(spark, "checkpoint-write")
    return checkpoints.write_every(_checkpoints(spark, folder), out, 50, "cart_q")


def merge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count-weighted mean of the cart_q checkpoints of rounds 800 to 950, each
    standing for one worker whose row count is its round number."""
    latest = checkpoints.latest_rows(_checkpoints(spark, folder)).where(
        (F.col("model") == "cart_q") & F.col("round").isin(800, 850, 900, 950))
    copies = latest.select(F.col("round").alias("worker"), "layer", "kind", "row",
                           F.col("vals").cast("array<double>").alias("vals"),
                           F.col("round").cast("bigint").alias("count"))
    return training.merge_weights(copies)
