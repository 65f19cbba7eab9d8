"""Scoring contacts with a stored network, by the layout that was stored with it.

A layout table says where each column enters the network: a number at a place and divided
by something, a category as 1 at its value's place. An input that is 0 adds nothing to the
first layer, so only the rows of its weights that a contact selects are added up and no
wide input vector is built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.arrays import clipped_binary_log_loss, first_argmax
from ridgeline.functions.text import normalized
from ridgeline.operators.network import NetworkSpec, Weights, activate, forward, matrix_list
from ridgeline.session import ship_package

DEPOSIT_NET = NetworkSpec((31, 256, 256, 2), "relu", "sigmoid")
STEPS = 1000  # score ranges whose totals are summed on their own


def read_slots(contacts: DataFrame, slots: DataFrame) -> DataFrame:
    """Distinct contacts as ``places`` and ``amounts`` of the inputs that they set, and the
    ``label``'s place among the outputs. All three are null for a contact with a missing value
    or one that the layout does not know. The layout has a row for each input of the network."""
    by_source: dict[str, list] = {}
    for row in slots.orderBy("source", "value").collect():
        by_source.setdefault(row["source"], []).append(row)

    def place(source: str, rows: list) -> Column:
        known = F.create_map(*[F.lit(x) for r in rows for x in (r["value"], r["pos"])])
        return F.try_element_at(known, normalized(F.col(f"`{source}`")))

    places, amounts, label = [], [], F.lit(None).cast("int")
    for source, rows in by_source.items():
        if rows[0]["kind"] == "label":
            label = place(source, rows)
        elif rows[0]["kind"] == "one_hot":
            places.append(place(source, rows))
            amounts.append(F.lit(1.0))
        else:
            places.append(F.lit(rows[0]["pos"]))
            amounts.append(F.col(f"`{source}`").cast("double") / F.lit(rows[0]["divisor"]))
    whole = label.isNotNull()
    for c in [*places, *amounts]:
        whole = whole & c.isNotNull()
    return contacts.distinct().select(F.when(whole, F.array(*places)).alias("places"),
                                      F.when(whole, F.array(*amounts)).alias("amounts"), F.when(whole, label).alias("label"))


def score_slots(read: DataFrame, weights: Weights, spec: NetworkSpec = DEPOSIT_NET) -> DataFrame:
    """``label`` and the network's ``output`` for contacts that the layout could read."""
    ship_package(read.sparkSession)
    bc = read.sparkSession.sparkContext.broadcast(weights)
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("output", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, bias), *others = bc.value
        first = np.vstack([first, np.zeros(first.shape[1])])  # place -1 sets no input
        for batch in batches:
            if batch.num_rows:
                place, amount = (batch.column(i).flatten().to_numpy().reshape(batch.num_rows, -1) for i in (1, 2))
                z = np.tile(bias, (batch.num_rows, 1))
                for k in range(place.shape[1]):
                    z += amount[:, k, None] * first[place[:, k]]
                out = forward(others, activate(z, spec.hidden), spec)
                yield pa.RecordBatch.from_arrays([batch.column(0), matrix_list(out)], names=schema.names)

    return read.where(F.col("places").isNotNull()).select("label", "places", "amounts").mapInArrow(run, schema)


def score_report(scored: DataFrame, read: DataFrame) -> DataFrame:
    """Contacts scored and quarantined, mean clipped binary cross-entropy, and accuracy."""
    loss = clipped_binary_log_loss("output", "label", DEPOSIT_NET.sizes[-1])
    right = (first_argmax("output") == F.col("label")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"), F.avg(right).alias("accuracy")).crossJoin(
        read.agg(F.count_if(F.col("places").isNull()).alias("quarantined"))).select("rows", "quarantined", "loss", "accuracy")


def _sum_where(rows: str, value: str, chosen: Callable[[Column], Column]) -> Column:
    """The sum of a field over those structs of a short array that are chosen."""
    return F.aggregate(F.filter(rows, chosen), F.lit(0).cast("bigint"), lambda total, row: total + row[value])


def gains(scores: DataFrame) -> DataFrame:
    """Per tenth of the ranking by ``score`` (from 0 to 1), how many have ``hit``.

    A rank is the number of higher scores, so equal scores share a tenth. Rows are first counted
    by score, rounded to 6 decimals; ranks come from running totals within narrow ranges of
    scores and the totals of the ranges above, so no task sorts the whole table.
    """
    rounded = scores.select(F.round("score", 6).alias("score"), F.col("hit").cast("bigint").alias("hit"))
    counts = rounded.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits")) \
        .withColumn("step", F.floor(F.col("score") * STEPS))
    held = counts.groupBy("step").agg(F.sum("n").alias("n")).agg(F.collect_list(F.struct("step", "n")).alias("steps"))  # at most STEPS + 1
    steps = held.select(F.inline(F.transform("steps", lambda s: F.struct(
        s["step"].alias("step"), _sum_where("steps", "n", lambda other: other["step"] > s["step"]).alias("before")))))
    within = Window.partitionBy("step").orderBy(F.desc("score"))
    total = counts.agg(F.sum("n").alias("all"), F.sum("hits").alias("all_hits"))
    ranked = counts.withColumn("higher", F.sum("n").over(within) - F.col("n")).join(F.broadcast(steps), "step").crossJoin(F.broadcast(total))
    rank = F.col("before") + F.col("higher")
    tenths = ranked.groupBy((F.floor(rank * 10 / F.col("all")) + 1).cast("int").alias("tenth"), "all", "all_hits").agg(
        F.sum("n").alias("contacts"), F.sum("hits").alias("deposits"), F.min("score").alias("min_score"))
    rate = F.col("deposits") / F.col("contacts")
    some = F.col("all_hits") > 0
    rows = tenths.select(F.struct("*").alias("row")).agg(F.collect_list("row").alias("tenths"))  # at most 10
    reached = rows.select(F.inline(F.transform("tenths", lambda t: F.struct(
        t.alias("row"), _sum_where("tenths", "deposits", lambda other: other["tenth"] <= t["tenth"]).alias("reached"))))) \
        .select("row.*", "reached")
    return reached.select("tenth", "contacts", "deposits", "min_score", rate.alias("rate"),
                          F.when(some, rate / (F.col("all_hits") / F.col("all"))).alias("lift"),
                          F.when(some, F.col("reached") / F.col("all_hits")).alias("gain"))
