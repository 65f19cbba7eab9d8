"""A tamper-evident manifest of a table: one hash tree for each group, and one over them.

Every row is a leaf. Two neighbours at a time become their parent's hash until one root
stands for the group, and the roots of all groups combine likewise. The built levels are
stored as node rows that link to an ancestor ``STRIDE`` levels further up and hold the
hashes met on the way there. A recursive query climbs from each leaf along these links,
so one row can be checked against the root without the rest of the table.

Null values count as ``-``. Rows that share a key, or have none, are leaves of their own,
ordered by their hash. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.rows import join_small
from ridgeline.operators.sampling import dense_positions, grouped_positions
from ridgeline.session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STRIDE = 10  # levels between a node and the ancestor it links to, so three links lead up a billion rows
TOP = 0  # the tree over all groups

# Folds a hash upwards: each step joins its sibling, on the side where that stands. A node
# without a sibling is hashed alone. Digests are stored as bytes and hashed as hex text.
FOLD = """aggregate({steps}, {hash}, (h, s) -> unhex(sha2(lower(hex(
    CASE WHEN s.sibling IS NULL THEN h WHEN s.left THEN s.sibling || h ELSE h || s.sibling END)), 256)))"""
APPEND = "aggregate({steps}, {proof}, (p, s) -> p || coalesce(s.sibling, X''))"
CLIMB_SQL = f"""
WITH RECURSIVE climb (key, leaf, folded, proof, subroot, root, tree, stratum, pos) AS (
    SELECT key, leaf, {FOLD.format(steps="steps", hash="given")}, {APPEND.format(steps="steps", proof="X''")},
           CAST(NULL AS BINARY), CAST(NULL AS BINARY), up_tree, up_stratum, up_pos
    FROM {{leaves}}
    UNION ALL
    SELECT c.key, c.leaf, {FOLD.format(steps="n.steps", hash="c.folded")}, {APPEND.format(steps="n.steps", proof="c.proof")},
           coalesce(c.subroot, n.subroot), n.root, n.up_tree, n.up_stratum, n.up_pos
    FROM climb c JOIN {{nodes}} n ON n.tree = c.tree AND n.stratum = c.stratum AND n.pos = c.pos
)
SELECT key, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root
FROM climb WHERE root IS NOT NULL LIMIT ALL
"""


class Manifest(NamedTuple):
    """``leaves``: key, copy, leaf and its ``steps`` (sibling, left) up to the linked ancestor
    ``up_tree, up_stratum, up_pos``. ``nodes``, the ancestors: tree, stratum, pos, steps and link
    likewise, the ``subroot`` of a group where the node is one, and the ``root`` where the climb
    ends."""

    leaves: DataFrame
    nodes: DataFrame


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of the fields in order, each as byte count, ``:`` and value, so that no two rows
    with different values read the same."""
    values = [F.col(f"`{c}`").cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def keyed_leaves(docs: DataFrame, key: str, fields: Sequence[str], *more: Column) -> DataFrame:
    """Key, leaf hash and which of the rows with this key it is, counted from 1."""
    hashed = docs.select(F.col(f"`{key}`").alias("key"), F.unhex(leaf_hash(fields)).alias("leaf"), *more)
    return hashed.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("leaf")))


def pair_up(hashes: Column) -> Column:
    """The next level: the hash of every two neighbours, of a last odd one alone."""
    both = lambda i: F.concat(F.get(hashes, i * 2), F.coalesce(F.get(hashes, i * 2 + 1), F.lit(b"")))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int")),
                       lambda i: F.unhex(F.sha2(F.lower(F.hex(both(i))), 256)))


def rise(items: DataFrame) -> DataFrame:
    """Take all trees up to ``STRIDE`` levels higher. ``items`` holds tree, pos, hash, the levels
    ``left`` up to the tree's root, and the row's key and copy at the lowest level; at most
    2^STRIDE neighbours gather in one row. Returns each item with its ``steps``, and the ``top``
    that its neighbours combine to."""
    block = F.floor(F.col("pos") / 2 ** STRIDE).cast("bigint")
    near = items.groupBy("tree", "left", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "hash", "key", "copy"))).alias("near"))
    count = F.least("left", F.lit(STRIDE))
    grown = F.when(count == 0, F.array("hashes")).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.array("hashes"),
        lambda built, _: F.concat(built, F.array(pair_up(F.element_at(built, -1))))))
    built = near.withColumn("hashes", F.transform("near", lambda s: s["hash"])).withColumn("levels", grown)
    one = built.select("tree", "left", "block", "levels", F.posexplode("near").alias("at", "item"))
    level = lambda k: F.floor(F.col("at") / F.pow(F.lit(2), k)).cast("int")
    step = lambda hashes, k: F.struct(F.get(hashes, level(k).bitwiseXOR(F.lit(1))).alias("sibling"),
                                      (level(k) % 2 == 1).alias("left"))
    steps = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), step)
    return one.select("tree", "left", "item.*", steps.alias("steps"), "block", F.element_at("levels", -1)[0].alias("top"))


def build_trees(items: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``items`` (tree, pos, hash, key, copy), writing each stratum below
    ``path``; returns the strata, and tree and hash of every root."""
    spark = items.sparkSession
    sizes = items.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    depth = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    items = join_small(items, sizes, ["tree"]).select("tree", "pos", "hash", "key", "copy", depth.alias("left"))
    strata: list[DataFrame] = []
    while not strata or not items.isEmpty():
        target = f"{path}/{len(strata)}"
        rise(items).write.parquet(target)
        strata.append(spark.read.parquet(target).withColumn("stratum", F.lit(len(strata))))
        items = strata[-1].where((F.col("pos") % 2 ** STRIDE == 0) & (F.col("left") > STRIDE)).select(
            "tree", F.col("block").alias("pos"), F.col("top").alias("hash"), F.lit(None).cast(items.schema["key"].dataType).alias("key"),
            F.lit(None).cast("int").alias("copy"), (F.col("left") - STRIDE).alias("left"))
    roots = [s.where((F.col("pos") == 0) & (F.col("left") <= STRIDE)).select("tree", F.col("top").alias("hash")) for s in strata]
    return strata, reduce(DataFrame.union, roots)


def seal(docs: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS) -> Manifest:
    """Build the manifest of a table and store it below the shared checkpoint folder.

    Leaves ascend by ``key`` within a group; groups ascend by name, a null one first. Positions
    are counted over ranges of rows, so a group may hold most of the table.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "manifest")
    # A null group sorts first and joins like any other.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("name")
    keyed_leaves(docs, key, fields, name).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    trees = dense_positions(rows.select("name").distinct(), ["name"], "tree")
    placed = grouped_positions(join_small(rows, trees, ["name"]).drop("name"), ["tree"], ["key", "leaf", "copy"])
    groups, subroots = build_trees(placed.withColumnRenamed("leaf", "hash"), f"{path}/groups")
    top, _ = build_trees(subroots.select(
        F.lit(TOP).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("pos"), "hash",
        F.lit(None).cast("int").alias("key"), F.lit(None).cast("int").alias("copy")), f"{path}/top")

    last = F.col("left") <= STRIDE
    within = [F.when(~last, F.col(c)).alias(up) for c, up in (("tree", "up_tree"), ("next", "up_stratum"), ("block", "up_pos"))]
    onward = [F.when(last, end).otherwise(F.col(c)).alias(up) for end, c, up in (
        (F.lit(TOP).cast("bigint"), "tree", "up_tree"), (F.lit(0), "next", "up_stratum"), (F.col("tree") - 1, "block", "up_pos"))]
    following = (F.col("stratum") + 1).alias("next")
    nothing = F.lit(None).cast("binary")
    lower = [s.select("*", following).select("tree", "stratum", "pos", "steps", nothing.alias("subroot"), nothing.alias("root"), *onward)
             for s in groups[1:]]
    upper = [s.select("*", following).select("tree", "stratum", "pos", "steps", F.when(F.col("stratum") == 0, F.col("hash")).alias("subroot"),
                                             F.when(last, F.col("top")).alias("root"), *within) for s in top]
    leaves = groups[0].select("*", following).select("key", "copy", F.col("hash").alias("leaf"), "steps", *onward)
    return Manifest(leaves, reduce(DataFrame.union, lower + upper))


def verify(docs: DataFrame, manifest: Manifest, key: str = "doc_id", fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check the rows of ``docs``, perhaps changed since, against a manifest.

    One row for each leaf of the manifest: ``key``, the recorded ``leaf``, ``subroot`` and
    ``root``, ``proof_sha256`` over the siblings on the way up, ``folded_root`` that the given
    row leads to, and whether it is ``verified``. A missing row is not verified; a row that the
    manifest does not know is left out. Rows that share a key are compared in order of hash.
    """
    given = keyed_leaves(docs, key, fields).select(F.col("key").alias("k"), F.col("copy").alias("c"), F.col("leaf").alias("given"))
    climbers = manifest.leaves.join(given, F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c")), "left").drop("k", "c")
    found = docs.sparkSession.sql(CLIMB_SQL, leaves=climbers, nodes=manifest.nodes)
    return found.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
