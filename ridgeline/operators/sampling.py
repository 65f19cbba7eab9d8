"""Repeatable shuffles, splits and mini-batch layouts.

Every random decision is a keyed hash of (purpose, seed, row key), so results do
not depend on partitioning, execution order or retries: a lost executor recomputes
exactly the same split. Positions over a whole table are numbered without a
global window: rows are range-partitioned by the sort key, numbered inside each
partition, and shifted by the counts of the partitions before them (a table with
one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.keyed import keyed_uniform
from ridgeline.session import ensure_checkpoint_dir


def row_key(*cols: str) -> Column:
    """A text key made of a row's values, for rows without a unique id."""
    return F.to_json(F.struct(*cols))


def _sorted_with_ids(df: DataFrame, cols: list, partitions: int) -> DataFrame:
    """Range-partition and sort by ``cols``; tag rows with their partition and a
    per-partition consecutive id. Written to the checkpoint folder so that the
    numbering is computed once and every later use sees the same ids."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def grouped_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, ... within each group of ``keys`` in the given total order,
    without sending a group to one task.

    Rows are range-partitioned by (keys, order), so a hot group spans many
    partitions. A row's position is the count of its group's rows in earlier
    partitions plus its offset inside its own partition; both come from a table
    with one row per (partition, group), and the prefix sum runs over that table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _sorted_with_ids(df, cols, n)
    blocks = tagged.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # At most one row per partition for any group, so these windows are small.
    before = Window.partitionBy(*keys).orderBy("_pid")
    offsets = blocks.withColumn("_off", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    out = tagged.join(offsets, ["_pid", *keys]) \
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
    return out.drop("_pid", "_mid", "_off", "_first")


def dense_positions(df: DataFrame, order: Sequence[str | Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in the given total order, distributed (no single-task window)."""
    keyed = df.withColumn("_all", F.lit(0))
    out = grouped_positions(keyed, ["_all"], order, name, partitions)
    return out.withColumn(name, F.col(name) + 1).drop("_all")


def shuffle_rows(rows: DataFrame, seed: int, key: Column) -> DataFrame:
    """Rows in a random but repeatable order, numbered ``pos`` 1..n."""
    keyed = rows.withColumn("_u", keyed_uniform("shuffle", seed, key)).withColumn("_k", key)
    return dense_positions(keyed, ["_u", "_k"]).drop("_u", "_k")


def random_split(rows: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
                 key: Column, tag: str = "split", out: str = "split") -> DataFrame:
    """Assign each row to one split with probability proportional to its weight."""
    total = float(sum(weights))
    u = keyed_uniform(tag, seed, key)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, nm in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(b), F.lit(nm)).otherwise(expr)
    return rows.withColumn(out, expr)


def shard_batches(rows: DataFrame, id_col: str, workers: int, batch_size: int, seed: int) -> DataFrame:
    """Deal rows to ``workers`` shards and cut each shard into mini-batches in a
    repeatable order, keeping the last short batch. This is the trainer's base
    layout (same shard and order hashes); during training each epoch also
    reshuffles rows within every Arrow batch of a shard."""
    shard = F.least(F.floor(keyed_uniform("shard", seed, id_col) * workers).cast("int"), F.lit(workers - 1))
    order = keyed_uniform("order", seed, id_col)
    laid = rows.select(id_col, shard.alias("shard"), order.alias("_o"))
    numbered = grouped_positions(laid, ["shard"], ["_o", id_col], "pos")
    return numbered.select(id_col, "shard", F.floor(F.col("pos") / batch_size).cast("int").alias("batch"),
                           F.col("pos").cast("int").alias("pos"))
