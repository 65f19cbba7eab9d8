"""Choosing documents so that a corpus has the mixture wanted for training.

Weights hang on a tree, by default domain, language, source. A budget of tokens is
divided from the top down by weight. A node that has too little leaves its shortage to
its siblings; only what a whole branch lacks goes to the branches beside it. Each leaf
then reads its documents in a random but repeatable order, epoch after epoch, and stops
when the next document would exceed its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.rows import join_small
from ridgeline.session import ensure_checkpoint_dir
from ridgeline.sources.tables import read_table

LEVELS = ["_domain", "_lang", "_source"]
WEIGHTS = {"_lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}  # others weigh 1 among their siblings
SHARE = 0.8  # of the corpus's tokens
EPOCHS = 4
SLOTS = 4096  # parts of a leaf's order that are added up before the exact end is sought


def estimated_tokens(text: Column) -> Column:
    """Four bytes to a token, rounded up; 0 for a null or empty text."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("bigint")


def source_family(source: Column) -> Column:
    """A source's name without the number it ends in: the parts of one crawl are a domain."""
    return F.regexp_replace(source, "[0-9]+$", "")


def divide(children: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Divide each parent's ``_budget`` among its children by weight, none getting more
    than its ``_room``; what one cannot use goes to the others by weight.

    Children fill up in order of room over weight. The level at which the first one is
    not filled is the level that all larger ones reach."""
    w = children.withColumn("_w", weight).withColumn("_fill", F.col("_room") / F.col("_w"))
    order = Window.partitionBy(*parent).orderBy("_fill", *[c for c in LEVELS if c in children.columns])
    whole = Window.partitionBy(*parent)
    filled = F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_room")
    open_weight = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("_budget") - filled) / open_weight
    w = w.withColumn("_level", level)
    reached = F.max(F.when(F.col("_level") < F.col("_fill"), F.col("_level"))).over(whole)
    share = F.coalesce(F.least(F.col("_room"), F.col("_w") * reached), F.col("_room"))
    return w.withColumn("_budget", F.greatest(share, F.lit(0.0))).drop("_w", "_fill", "_level")


def leaf_budgets(leaves: DataFrame, budget: float | None, share: float, epochs: int,
                 weights: dict[str, dict[str, float]]) -> DataFrame:
    """The tokens that each leaf gives: whole epochs (``_full``) and the rest (``_rest``)."""
    room = leaves.withColumn("_room", F.col("_tokens") * float(epochs))
    top = room.agg((F.lit(float(budget)) if budget is not None else F.sum("_tokens") * share).alias("_budget"))
    given = top.withColumn("_root", F.lit(0))
    for depth, level in enumerate(LEVELS):
        parent = ["_root", *LEVELS[:depth]]
        nodes = room.withColumn("_root", F.lit(0)).groupBy(*parent, level).agg(F.sum("_room").alias("_room"))
        weight = F.lit(1.0)
        for value, own in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(own))).otherwise(weight)
        given = divide(nodes.join(given.select(*parent, "_budget"), parent), parent, weight)
    tokens = F.greatest(F.col("_tokens"), F.lit(1))
    return leaves.join(given.select(*LEVELS, "_budget"), LEVELS) \
        .withColumn("_full", F.floor(F.col("_budget") / tokens + 1e-9)) \
        .withColumn("_rest", F.col("_budget") - F.col("_full") * F.col("_tokens"))


def mix_sources(docs: DataFrame, domain: Column, lang: Column, source: Column, tokens: Column,
                key: str = "doc_id", seed: int = 7, budget: float | None = None, share: float = SHARE,
                epochs: int = EPOCHS, weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The chosen documents with all their columns and ``epoch`` (from 0), once for each
    epoch that has them.

    ``budget`` is in tokens, or else ``share`` of what there is; ``epochs`` limits how often
    a document may come. Null and empty names of a level are one node. Documents of no
    tokens come with the first epoch that is not cut short. Rows that share a ``key`` are
    chosen together. A column ``epoch`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    own = [c for c in docs.columns if c.lower() != "epoch"]
    rows = docs.select(*[F.col(f"`{c}`") for c in own], name(domain).alias("_domain"), name(lang).alias("_lang"),
                       name(source).alias("_source"), tokens.alias("_size"))
    leaves = rows.groupBy(*LEVELS).agg(F.sum("_size").alias("_tokens"))
    plan = leaf_budgets(leaves, budget, share, epochs, weights or WEIGHTS) \
        .select(*LEVELS, "_full", "_rest").checkpoint()
    placed = join_small(rows, plan, LEVELS) \
        .withColumn("_at", F.xxhash64(F.lit(seed), F.col("_full"), F.col(f"`{key}`"))) \
        .withColumn("_slot", F.shiftright(F.col("_at"), 52))

    # Where the last epoch ends: first the part of the order, then the place inside it.
    before = Window.partitionBy(*LEVELS).orderBy("_slot")
    parts = placed.groupBy(*LEVELS, "_slot", "_rest").agg(F.sum("_size").alias("_sum")) \
        .withColumn("_before", F.sum("_sum").over(before) - F.col("_sum"))
    last = parts.where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest"))) \
        .select(*LEVELS, "_slot", "_before").checkpoint()
    inside = Window.partitionBy(*LEVELS).orderBy("_at")  # equal places are summed together
    edge = join_small(placed.select(*LEVELS, "_slot", "_at", "_size", "_rest"), last, [*LEVELS, "_slot"]) \
        .withColumn("_upto", F.col("_before") + F.sum("_size").over(inside)) \
        .where(F.col("_upto") > F.col("_rest")).groupBy(*LEVELS).agg(F.min("_at").alias("_end")).checkpoint()

    chosen = join_small(placed, edge, LEVELS, "left")
    times = F.col("_full") + F.when(F.col("_end").isNull() | (F.col("_at") < F.col("_end")), 1).otherwise(0)
    times = F.least(times, F.lit(epochs)).cast("int")
    return chosen.withColumn("_times", times).where(F.col("_times") > 0) \
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))) \
        .select(*[F.col(f"`{c}`") for c in own], "epoch")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``mix_sources`` for a table with ``doc_id``, ``text``, ``lang`` and ``source``."""
    return mix_sources(docs, source_family(F.col("source")), F.col("lang"), F.col("source"),
                       estimated_tokens(F.col("text")), **options)


def choose_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents make up the training mixture, and in which epochs they come."""
    docs = read_table(spark, folder, "documents")
    return mix_documents(docs).select("doc_id", "lang", "source", estimated_tokens(F.col("text")).alias("n_tokens"), "epoch")
