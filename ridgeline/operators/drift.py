"""How far the contacts of new exports differ from those that a model learned from.

Both sides are first counted by value, so a file's distance to the earlier contacts rests on
distinct values only, and only on those that the file has: between two of its values its share
does not move, so the largest difference lies at one of them or just before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.text import normalized
from ridgeline.operators import bank
from ridgeline.session import ensure_checkpoint_dir

BLOCK = 1024  # neighbouring whole numbers that one window adds up


def value_counts(rows: DataFrame, keys: Sequence[str], numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Rows by keys, column and value, nulls included: ``text`` or ``number`` holds the value."""
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("column"), none.cast("string").alias("text"), F.col(c).cast("long").alias("number")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column"), normalized(c).alias("text"), none.cast("long").alias("number")) for c in texts]
    return rows.select(*keys, F.inline(F.array(*cells))).groupBy(*keys, "column", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def running_counts(counts: DataFrame, keys: Sequence[str], n: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``n`` over all numbers up to this one within the keys. Blocks of
    numbers are added up on their own, then shifted by the blocks before them."""
    blocked = counts.withColumn("_block", F.floor(F.col("number") / BLOCK))
    before = Window.partitionBy(*keys).orderBy("_block")
    blocks = blocked.groupBy(*keys, "_block").agg(F.sum(n).alias("_n")) \
        .select(*keys, "_block", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    within = Window.partitionBy(*keys, "_block").orderBy("number")
    return blocked.withColumn(out, F.sum(n).over(within)).join(blocks, [*keys, "_block"]) \
        .withColumn(out, F.col(out) + F.col("_before")).drop("_block", "_before")


def contact_drift(new: DataFrame, earlier: DataFrame, numbers: Sequence[str] = bank.NUMERIC,
                  texts: Sequence[str] = bank.TEXT_COLUMNS) -> DataFrame:
    """Per file and column of the new contacts: rows, nulls, rows whose text no earlier contact has,
    and the distance between the two distributions, from 0 (equal) to 1. For numbers that is the
    largest difference between the shares up to a value, for texts half the sum of the differences
    between the values' shares. It is null if either side has no values."""
    key = ["file_name", "column"]
    ensure_checkpoint_dir(new.sparkSession)
    # Written once: every comparison below would otherwise parse and count all contacts again.
    fresh = value_counts(new, ["file_name"], numbers, texts).checkpoint(eager=True)
    known = value_counts(earlier.distinct(), [], numbers, texts).checkpoint(eager=True)
    valued = F.col("text").isNotNull() | F.col("number").isNotNull()
    sizes = fresh.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(valued, F.col("n")).otherwise(0)).alias("filled"))
    totals = known.where(valued).groupBy("column").agg(F.sum("n").alias("all"))
    # One row for each file and column.
    sizes = sizes.join(totals, "column", "left")
    p, q = F.col("n") / F.col("filled"), F.coalesce("m", F.lit(0)) / F.col("all")

    words = fresh.where(F.col("text").isNotNull()).select(*key, "text", "n") \
        .join(known.where(F.col("text").isNotNull()).select("column", "text", F.col("n").alias("m")), ["column", "text"], "left")
    by_text = words.join(sizes, key).groupBy(*key).agg(
        F.sum(F.when(F.col("m").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        ((F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2).alias("distance"))

    amounts = fresh.where(F.col("number").isNotNull()).select(*key, "number", "n")
    both = known.where(F.col("number").isNotNull()).select("column", "number", F.col("n").alias("m")) \
        .unionByName(amounts.select("column", "number", F.lit(0).cast("long").alias("m"))).groupBy("column", "number").agg(F.sum("m").alias("m"))
    paired = running_counts(amounts, key, "n", "upto").join(running_counts(both, ["column"], "m", "known_upto"), ["column", "number"])
    at = F.abs(F.col("upto") / F.col("filled") - F.col("known_upto") / F.col("all"))
    just_before = F.abs((F.col("upto") - F.col("n")) / F.col("filled") - (F.col("known_upto") - F.col("m")) / F.col("all"))
    by_number = paired.join(sizes, key).groupBy(*key).agg(F.lit(None).cast("long").alias("unseen"), F.max(F.greatest(at, just_before)).alias("distance"))

    unseen = F.when(F.col("column").isin(list(texts)), F.coalesce("unseen", F.lit(0)))
    distance = F.least(F.greatest("distance", F.lit(0.0)), F.lit(1.0))  # rounding may leave the range
    return sizes.join(by_text.unionByName(by_number), key, "left").select(
        *key, "rows", (F.col("rows") - F.col("filled")).alias("nulls"), unseen.alias("unseen"),
        F.when(F.col("distance").isNotNull(), distance).alias("distance"))
