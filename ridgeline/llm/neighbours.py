"""Nearest neighbours by cosine, found with a forest of random-projection trees.

A sample of the vectors grows the trees: each node splits its vectors at the median of
their projections on the line between two of them. All vectors then go to their leaf in
every tree. A query searches the whole forest through one priority queue, nearest
splits first, and is compared exactly with the vectors of the leaves it reaches.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import ensure_checkpoint_dir, ship_package
from ridgeline.sources.tables import read_table

TREES = 8
SAMPLE = 20_000  # vectors, about, that grow the trees
LEAF = 512  # vectors that a leaf should hold
MAX_DEPTH = 7
VISITED = 0.2  # share of all leaves that a query reaches, besides one for each tree
GROUP = 16_384  # vectors of a leaf that one task compares at a time


class Forest:
    """Balanced trees as arrays: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        inner = 2 ** depth - 1
        self.line = np.zeros((trees, inner, sample.shape[1]))
        self.middle = np.zeros((trees, inner))
        for t in range(trees):
            inside = {0: np.arange(len(sample))}
            for node in range(inner):
                own = inside.pop(node)
                if len(own) < 2:
                    own = np.arange(len(sample))
                one, other = sample[rng.choice(own, 2, replace=len(own) < 2)]
                line = one - other
                self.line[t, node] = line = line / (np.linalg.norm(line) or 1.0)
                at = sample[own] @ line
                self.middle[t, node] = np.median(at)
                right = at > self.middle[t, node]
                inside[2 * node + 1], inside[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(vectors), self.trees), np.int64)
        for t in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                at = np.einsum("ij,ij->i", vectors, self.line[t, node])
                node = 2 * node + 1 + (at > self.middle[t, node])
            out[:, t] = node - (2 ** self.depth - 1)
        return out

    def search(self, query: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The ``most`` (tree, leaf) pairs nearest to a query. One queue holds the open
        branches of all trees by the largest distance to a split on the wrong side."""
        inner = 2 ** self.depth - 1
        side = self.line @ query - self.middle
        queue = [(0.0, t, 0) for t in range(self.trees)]
        found = []
        while queue and len(found) < most:
            far, t, node = heapq.heappop(queue)
            while node < inner:
                away = side[t, node]
                near = 2 * node + 1 + (away > 0)
                heapq.heappush(queue, (max(far, abs(away)), t, 4 * node + 3 - near))
                node = near
            found.append((t, node - inner))
        return found


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of length one, as rows in double precision."""
    x = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def best_in_leaf(k: int):
    """Compare the queries that reach a leaf with its vectors; the ``k`` best ids of each."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            q, x = unit(queries.column("vector").combine_chunks()), unit(rows.column("vector").combine_chunks())
            ids, own = rows.column("ids").to_pylist(), queries.column("query").to_pylist()
            for at in range(0, len(q), 256):
                near = q[at:at + 256] @ x.T
                some = min(2 * k, len(x))
                top = np.argpartition(-near, some - 1, axis=1)[:, :some]
                for i, places in enumerate(top):
                    exact = (q[at + i] * x[places]).sum(1)  # in the same order of terms everywhere
                    ranked = sorted((-s, v) for s, p in zip(exact.tolist(), places) for v in ids[p])[:k]
                    out["query"] += [own[at + i]] * len(ranked)
                    out["vec_id"] += [v for _, v in ranked]
                    out["score"] += [-s for s, _ in ranked]
        return pa.table({"query": pa.array(out["query"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return run


def nearest(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 5,
            trees: int = TREES, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest rows of every row for which ``is_query`` holds: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine. Equal scores rank by id.

    Vectors that are null, zero or not finite take no part, nor do those whose length is
    not the usual one, nor rows without an id. Equal vectors are searched once, however
    many rows have them. Repeated rows count once; of an id with several vectors the best
    score counts.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    limit = F.lit(float("inf"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit)) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])
    if usual is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == usual["n"]).withColumn("same", F.xxhash64("vector")).distinct()

    # Of equal vectors the k + 1 smallest ids are enough: one of them may be the query's own.
    order = Window.partitionBy("same", "vector").orderBy("id")
    few = rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    kinds = few.groupBy("same", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    count = kinds.count()
    depth = min(MAX_DEPTH, max(0, int(math.log2(count / LEAF)))) if count > LEAF else 0
    trees = trees if depth else 1
    part = min(1.0, SAMPLE / count)
    drawn = kinds.where(F.pmod(F.xxhash64("same"), F.lit(1_000_000)) < max(1, int(part * 1_000_000))).select("vector")
    sample = drawn.toArrow().column(0).combine_chunks()
    forest = Forest(unit(sample) if len(sample) else np.eye(2, usual["n"]), trees, depth)
    held = spark.sparkContext.broadcast(forest)
    most = min(trees * 2 ** depth, math.ceil(visited * trees * 2 ** depth) + trees)
    salts = math.ceil(count / 2 ** depth / GROUP)

    def spread(batches: Iterator[pa.RecordBatch], asks: bool) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                x = unit(batch.column("vector"))
                if asks:
                    reached = [held.value.search(v, most) for v in x]
                    pairs = [(i, t, leaf, s) for i, r in enumerate(reached) for t, leaf in r for s in range(salts)]
                else:
                    at, same = held.value.leaves(x), batch.column("same").to_pylist()
                    pairs = [(i, t, leaf, same[i] % salts) for i, r in enumerate(at) for t, leaf in enumerate(r)]
                i, t, leaf, salt = (pa.array(np.array(c, np.int64)) for c in zip(*pairs))
                rest = batch.column("same" if asks else "ids").take(i)
                yield pa.RecordBatch.from_arrays([t, leaf, salt, batch.column("vector").take(i), rest],
                                                 names=["tree", "leaf", "salt", "vector", "query" if asks else "ids"])

    place = "tree bigint, leaf bigint, salt bigint, vector array<double>, "
    leaf_rows = kinds.mapInArrow(lambda b: spread(b, False), place + "ids array<bigint>")
    asking = rows.where("asks").select("same", "id").distinct()
    askers = kinds.join(asking.select("same").distinct(), "same", "left_semi").select("same", "vector") \
        .mapInArrow(lambda b: spread(b, True), place + "query bigint")
    by = ["tree", "leaf", "salt"]
    scored = askers.groupBy(*by).cogroup(leaf_rows.groupBy(*by)).applyInArrow(
        best_in_leaf(k + 1), "query bigint, vec_id bigint, score double")
    found = scored.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
    lists = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("near"))
    answers = asking.join(lists, asking["same"] == lists["query"]) \
        .select("id", F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("id")), 1, k).alias("near"))
    if_repeated = answers.groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near"))
    ranked = if_repeated.select("id", F.posexplode(F.slice(F.sort_array(F.array_distinct("near")), 1, k)))
    return ranked.select(F.col("id").alias("query_id"), (F.col("pos") + 1).alias("rank"),
                         F.col("col.vec_id").alias("vec_id"), (-F.col("col.s")).alias("score"))


def search_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest vectors for each one whose id is divisible by ``every``: a regular
    probe of the whole table that shows copies and near copies."""
    return nearest(read_table(spark, folder, "embeddings"), F.pmod(F.col("vec_id"), F.lit(every)) == 0)
