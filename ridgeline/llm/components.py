"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node of
    ``links`` (columns ``a`` and ``b``, integers) except the roots themselves.

    Every round hangs each node's larger neighbours, then its smaller ones, under the
    smallest it knows, until nothing moves; long chains halve each time. Only minima are
    gathered for a node, so one with very many links is no burden to a single task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b") \
        .distinct().checkpoint()
    last = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").where("a != b").distinct().checkpoint()
        now = state(edges)
        if now == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = now
