"""Stable assignment of rows to output shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no ring table
is kept, reruns agree, and adding a shard at the end moves only the share of rows
that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import ship_package
from ridgeline.sources.tables import read_table

STEP = 2862933555777941757  # multiplier of the published generator
SLOT_BUCKETS = 4096


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, 0 to ``shards`` - 1.

    Each key draws a rising series of jump targets from its own generator; the last
    target below ``shards`` is its shard. All keys of a batch advance together.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    target = np.zeros(len(state), np.int64)
    while len(live):
        shard[live] = target
        with np.errstate(over="ignore"):
            state = state * np.uint64(STEP) + np.uint64(1)
        draw = (state >> np.uint64(33)).astype(np.float64) + 1.0
        target = np.floor((target + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        stay = target < shards
        live, state, target = live[stay], state[stay], target[stay]
    return shard


def with_shard(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard of each row's integer ``key``. Equal keys share a shard, a null
    key counts as one key of its own, and an existing column ``name`` is replaced."""
    ship_package(df.sparkSession)

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return df.withColumn(name, place(F.xxhash64(F.col(f"`{key}`").cast("bigint"))))


def with_slot(df: DataFrame, group: str, spread: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large it is.

    Rows are dealt to hashed buckets by the columns ``spread``; a small table of
    bucket counts gives each bucket its first number, so no task holds a whole
    group. Rows that agree in ``spread`` are numbered in an arbitrary order.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in spread]), F.lit(SLOT_BUCKETS)).cast("int")
    dealt = df.withColumn("_bucket", bucket)
    counts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket")
    first = counts.select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                          (F.sum("_n").over(before) - F.col("_n")).alias("_first"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*[F.col(f"`{c}`") for c in spread])
    numbered = dealt.withColumn("_at", F.row_number().over(inside) - 1)
    joined = numbered.join(first, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, (F.col("_first") + F.col("_at")).cast("bigint")) \
        .drop("_bucket", "_at", "_group", "_b", "_first")


def write_shards(df: DataFrame, path: str, name: str = "shard") -> None:
    """Write one folder of Parquet files for each shard into ``path``, which must not exist yet.
    Every task writes what it holds of a shard, so a large shard has several files."""
    df.write.partitionBy(name).parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Where each document goes when the corpus is written in ``shards`` parts.

    One row for each row of ``documents``: its size in bytes plus one, a checksum of
    its text, its shard, its place in the shard and its shard if one more is added.
    A null text has size 1 and checksum 0. Repeated documents share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_slot(with_shard(docs, "doc_id", shards), "shard", ["doc_id", "text_crc32"])
    return with_shard(placed, "doc_id", shards + 1, "grown_shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
