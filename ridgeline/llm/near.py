"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

A set that is similar enough to another lacks few of the other's elements. Each element is a
segment of its own, and all segments have one fixed order. A set enters as many of its first
segments as it may differ in, and a few more; then two similar sets share one of these.

* Equal sets count as one from the start.
* The order puts segments found to be common last, by how common they are. It decides how much
  work is done, never what is found. Most sets enter only segments that few others have.
* A segment that many sets share all the same (a large family of copies) is set
  aside. Families are first tied to the sets at their centres. Sets that are left with too
  few other segments then meet by their rarest shingles, unless they are connected by now.
* Every remaining pair is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.components import connected
from ridgeline.llm.rows import append_struct, join_small, slices
from ridgeline.llm.words import forget_words
from ridgeline.session import ensure_checkpoint_dir, ship_package
from ridgeline.sources.tables import read_table

WORDS = 5
PERCENT = 75
SHARED = 8  # sets in one segment up to which all pairs are looked at directly
ORDERS = 4  # sort orders in which alike sets are looked for side by side; saves work only
COMMON = 400_000  # segments whose place in the order is measured, at most; saves work only
RANK = 20  # bits that hold such a place

SLICE = 1_000_000  # bytes of text worked on at once

U = np.uint64
_BYTE = np.random.default_rng(20240229).integers(0, 2 ** 63, 256, dtype=np.uint64) * U(2) + U(1)
_BYTE[65:91] = _BYTE[97:123]  # A to Z count as a to z
_POWER, _UNPOWER = U(0x9E3779B97F4A7C15), U(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where the words of each text end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, U), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(data, np.uint8, ends[-1])[ends[0]:]
    ends = ends - ends[0]
    word = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = word.copy()
    edge[1:] &= ~word[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    edge[first] = word[first]
    starts = np.flatnonzero(edge)
    stop = np.append(word[1:] <= False, True) & word
    last = first[1:] - 1
    stop[last] = word[last]
    stops = np.flatnonzero(stop) + 1
    # Sums of byte values times rising powers give each word's own sum by subtraction.
    power = np.full(len(raw), _POWER)
    power[0] = 1
    power = np.cumprod(power)
    total = np.append(U(0), np.cumsum(_BYTE[raw] * power))
    back = np.full(len(raw), _UNPOWER)
    back[0] = 1
    back = np.cumprod(back)
    hashes = mix((total[stops] - total[starts]) * back[starts] + (stops - starts).astype(U))
    return hashes, np.searchsorted(starts, ends[1:])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: every five words in a row, or all
    words of a shorter text as one."""
    words, ends = word_hashes(texts)
    odd = U(0xD6E8FEB86659FD93)
    n = len(words) - WORDS + 1
    runs = np.zeros(max(n, 0), U)
    for k in range(WORDS if n > 0 else 0):
        runs = runs * odd + words[k:k + n]
    runs = mix(runs)
    out, start = [], 0
    for end in ends:
        if end - start >= WORDS:
            out.append(np.unique(runs[start:end - WORDS + 1]))
        elif end > start:
            short = int(end - start)
            for w in words[start:end]:
                short = (short * int(odd) + int(w)) % 2 ** 64
            out.append(mix(np.array([short], U)))
        else:
            out.append(words[:0])
        start = end
    return out


def set_nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A positive 63-bit hash of each whole set; 0 for an empty one."""
    size = np.array([len(s) for s in sets], np.int64)
    some = size > 0
    value = mix(np.concatenate([*sets, np.zeros(0, U)]) ^ U(0x5851F42D4C957F2D))
    node = np.zeros(len(sets), U)
    if some.any():
        node[some] = np.add.reduceat(value, (np.cumsum(size) - size)[some])
    return np.where(some, mix(node + size.astype(U)) >> U(1), U(0)).astype(np.int64)


def may_lack(size: np.ndarray, percent: int) -> np.ndarray:
    """How many items of a set may be missing in another that is similar enough."""
    return size * (100 - percent) // 100


def spare_segments(size: np.ndarray, percent: int) -> np.ndarray:
    """In how many more segments than it may differ in each set is entered."""
    lack = may_lack(size, percent)
    return np.minimum(size - lack, 4 + lack // 16)


def segment_keys(sets: list[np.ndarray], common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The segments that each set enters, as the set's ``row`` and the segment's ``key``.
    ``common`` lists the segments that come last, sorted, and the place of each among them."""
    size = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate([*sets, np.zeros(0, U)]).astype(np.int64)
    row = np.repeat(np.arange(len(sets)), size)
    place = np.zeros(len(flat), np.int64)
    known, places = common
    if len(known):
        at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
        place = np.where(known[at] == flat, places[at] + 1, 0)
    flat = flat[np.argsort(row << RANK | place, kind="stable")]  # all others stay in the order of their hashes
    want = may_lack(size, percent) + spare_segments(size, percent)
    use = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size) < want[row]
    return row[use], flat[use]


def repeated_items(sets: list[np.ndarray]) -> np.ndarray:
    """The items that are in two or more of the sets."""
    flat = np.sort(np.concatenate([*sets, np.zeros(0, U)]))
    return np.unique(flat[1:][flat[1:] == flat[:-1]]).astype(np.int64)


def parity_sketch(items: np.ndarray) -> bytes:
    """One bit for each of two to four times as many places as there are items: whether an
    odd number of items falls there. Each bit in which two sketches differ stands for at
    least one item that only one of the sets has."""
    places = 1 << max(6, int(np.ceil(np.log2(max(len(items), 1)))) + 1)
    odd = np.bincount((items & U(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def most_different(size_a, size_b, percent: int):
    """How many items may stand in only one of two sets that are similar enough."""
    return np.floor((100 - percent) / (100 + percent) * (size_a + size_b) + 1e-9)


def least_hashes(items: np.ndarray) -> list[int]:
    """The smallest value among the items under each of a few hash functions. Two sets agree
    in each with a chance equal to their similarity."""
    return [int(mix(items ^ U(0x9FB21C651E98DF25 >> k)).min() >> U(1)) if len(items) else 0 for k in range(ORDERS)]


def describe_sets(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """For every row: ``key``, its number of shingles and the set's ``node``, which equal
    sets share (0: no words), with its ``spare_segments``, ``parity_sketch`` and ``least_hashes``.
    ``risk`` is the number of spare segments of the smallest set that may be similar to it.
    ``often`` holds, on some rows, the items that several sets close by have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for part in slices(batch, SLICE) if batch.num_rows else ():
                sets = shingle_sets(part.column(1))
                node = set_nodes(sets)
                size = np.array([len(s) for s in sets], np.int64)
                often = repeated_items([sets[i] for i in np.unique(node, return_index=True)[1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), pa.array(node), pa.array(spare_segments(size, percent)),
                     pa.array(spare_segments(-(-size * percent // 100), percent)),
                     pa.array([parity_sketch(s) for s in sets], pa.binary()),
                     pa.array([least_hashes(s) for s in sets], pa.list_(pa.int64())),
                     pa.array([often, *[None] * (len(sets) - 1)], pa.list_(pa.int64()))],
                    names=["id", "size", "node", "spare", "risk", "sketch", "least", "often"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"id {kind}, size bigint, node bigint, spare bigint, risk bigint, sketch binary, least array<bigint>, often array<bigint>")


def common_segments(sets: DataFrame, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The items found ``often`` in most places, sorted, and the place of each when the most
    common comes last. If they are more than ``most``, the less common ones are left out."""
    counts = sets.select(F.explode("often").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("level", F.floor(F.log2("n"))).checkpoint()
    least, total = None, 0
    for r in sorted(counts.groupBy("level").agg(F.count(F.lit(1)).alias("items")).collect(), reverse=True):
        total += r["items"]
        if total > most:
            break
        least = r["level"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = counts.where(F.col("level") >= least).select("item", "n").toArrow()
    item, n = (found.column(i).to_numpy() for i in (0, 1))
    place = np.empty(len(item), np.int64)
    place[np.lexsort((item, n))] = np.arange(len(item))
    order = np.argsort(item)
    return item[order], place[order]


def side_by_side(nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that stand next to each other when sorted by their least
    hashes, in several orders, and agree in two or more of them. Large families of alike sets
    come together this way at the cost of a few pairs a set, and sorting splits them over
    as many tasks as they need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((0, ORDERS + 1), np.int64)
        for batch in batches:
            rows = np.concatenate([last, np.column_stack([c.to_numpy() for c in batch.columns])])
            one, other = rows[:-1], rows[1:]
            ok = (one[:, 1:] == other[:, 1:]).sum(axis=1) >= 2
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one[ok, 0], other[ok, 0])),
                                              pa.array(np.maximum(one[ok, 0], other[ok, 0]))], names=["a", "b"])
            last = rows[-1:]

    found = []
    for k in range(ORDERS):
        order = [f"h{(k + i) % ORDERS}" for i in range(ORDERS)]
        rows = nodes.select("node", *[F.col("least")[i].alias(f"h{i}") for i in range(ORDERS)])
        found.append(rows.repartitionByRange(*order, "node").sortWithinPartitions(*order, "node").mapInArrow(run, "a bigint, b bigint"))
    return reduce(DataFrame.union, found)


def enter_segments(docs: DataFrame, text: str, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``key`` and ``node`` of every segment entered. Sets met before in the same task are not
    entered again."""
    held = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, SLICE) if batch.num_rows else ():
                sets = shingle_sets(part.column(0))
                node = set_nodes(sets)
                first = np.unique(node, return_index=True)[1]
                first = first[~np.isin(node[first], met)]
                met = np.append(met, node[first]) if len(met) < 1_000_000 else node[first]
                row, key = segment_keys([sets[i] for i in first], held.value, percent)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node[first][row])], names=["key", "node"])

    return docs.select(text).mapInArrow(run, "key bigint, node bigint")


def meet(key: np.ndarray, node: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of sets in the runs of equal ``key`` that aren't ``hot``."""
    parts = []
    for gap in range(1, SHARED):
        ok = (key[:-gap] == key[gap:]) & ~hot[gap:]
        parts.append((node[:-gap][ok], node[gap:][ok]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def pair_up(entries: DataFrame) -> DataFrame:
    """Bring the entries of each segment together. ``kind`` 0: sets ``a`` and ``b`` meet in a
    segment. ``kind`` 1: set ``b`` is in the crowded segment ``a``. The rows of one segment are
    never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(kind, a, b):
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int64)), pa.array(a), pa.array(b)],
                                              names=["kind", "a", "b"])

        key, node, told = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            # The last segment so far comes again in front: its sets, or enough to know it's crowded.
            key = np.append(key, batch.column(0).to_numpy())
            node = np.append(node, batch.column(1).to_numpy())
            if not len(key):
                continue
            same = np.append(False, (key[1:] == key[:-1]) & (node[1:] == node[:-1]))
            key, node = key[~same], node[~same]
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            length = np.diff(np.append(start, len(key)))
            hot = np.repeat(length > SHARED, length)
            open_run = np.arange(len(key)) >= start[-1]
            done = ~open_run
            yield out(0, *meet(key[done], node[done], hot[done]))
            full = hot.copy()
            full[:told] = False
            yield out(1, key[full], node[full])
            key, node = key[open_run], node[open_run]
            told = 0
            if length[-1] > SHARED:  # told already; the first ones and the last stay to know the run
                key, node = np.append(key[:SHARED], key[-1:]), np.append(node[:SHARED], node[-1:])
                told = len(key)
        if len(key) and not told:
            yield out(0, *meet(key, node, np.zeros(len(key), bool)))

    sorted_rows = entries.repartition("key").sortWithinPartitions("key", "node")
    return sorted_rows.mapInArrow(run, "kind bigint, a bigint, b bigint")


def to_centres(nodes: DataFrame, crowd: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each set in a ``crowd`` and the centres of the sets that it shares a
    least hash with. The centre is the set with most crowded segments: the one closest to what
    a family of copies was made from, and so the one that most of them are similar to."""
    crowded = crowd.groupBy("node").agg(F.count(F.lit(1)).alias("full"))
    rows = nodes.select("node", "least").join(crowded, "node").select("node", "full", "least", F.posexplode("least").alias("k", "h"))
    centre = rows.groupBy("k", "h").agg(F.max(F.struct("full", "node", "least")).alias("c"))
    return rows.join(centre, ["k", "h"]) \
        .where((F.col("node") != F.col("c.node")) & (F.size(F.array_intersect("least", "c.least")) >= 2)) \
        .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b"))


def load_sets(docs: DataFrame, key: str, text: str, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its whole set, ``items``, for the ``wanted`` nodes."""
    chosen = nodes.join(wanted.distinct(), "node").select(F.col("id").alias(key), "node")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, SLICE) if batch.num_rows else ():
                sets = shingle_sets(part.column(1))
                # A repeated id may have brought other texts than the one asked for.
                right = set_nodes(sets) == part.column(0).to_numpy()
                items = pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), items], names=["node", "items"]).filter(pa.array(right))

    texts = join_small(docs.select(key, text), chosen, [key]).select("node", text)
    return texts.mapInArrow(load, "node bigint, items array<bigint>")


def verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough. Pairs whose
    sketches already differ in too many places are not looked at further."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y, m, n in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                x, y = (np.unpackbits(np.frombuffer(v, np.uint8)) for v in (x, y))
                while len(x) != len(y):  # fold the longer one
                    x, y = (x, y) if len(x) > len(y) else (y, x)
                    x = x[:len(x) // 2] ^ x[len(x) // 2:]
                ok.append(bool((x != y).sum() <= most_different(m, n, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                ok.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    one = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("x"), F.col("size").alias("m"))
    other = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("y"), F.col("size").alias("n"))
    likely = pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y", "m", "n") \
        .mapInArrow(sketched, "a bigint, b bigint").checkpoint()
    sets = load_sets(docs, key, text, nodes, likely.select(F.explode(F.array("a", "b")).alias("node")))
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    rows = likely.join(right, "b").join(left, "a").select("a", "b", "x", "y")
    return rows.mapInArrow(compare, "a bigint, b bigint").checkpoint()


def rarest_items(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``node`` for the rarest items of each set, so many that two similar sets
    have at least one of these in common. ``at`` is the item's place among the set's ``size``
    items, rarest first. Items of one set only come first of all and are left out."""
    items = sets.select("node", F.size("items").alias("size"), F.explode("items").alias("key"))
    common = items.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    last = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("key"))
    return items.join(common, "key").withColumn("at", F.col("size") - F.row_number().over(last) + 1) \
        .where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1) \
        .select("key", "node", "size", "at")


def enough(pairs: DataFrame, left: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that meet in fewer segments (``n``) than similar sets must, or whose sizes are
    too different. ``left`` says for each ``node`` in how many at least, and its ``size``."""
    side = lambda s: left.select(F.col("node").alias(s), F.col("left").alias(f"_{s}"), F.col("size").alias(f"size_{s}"))
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return pairs.join(side("a"), "a").join(side("b"), "b").where((F.col("n") >= F.least("_a", "_b")) & fits).select("a", "b")


def crowded_pairs(rare: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share one of their ``rarest_items`` and are not connected yet.
    Sets under the key's most frequent root never meet each other, so a family that is already
    connected costs as many rows as it has members.

    The first item that two sets share bounds what they have in common by what follows it
    in either, and in the smaller set it stands further in front than in the larger one.
    """
    rows = rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    by_root = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = by_root.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots")) \
        .where("roots > 1")
    rows = rows.join(mixed, "key").withColumn("rest", F.col("size") - F.col("at") + 1).checkpoint()
    one = rows.where("root != main").select("key", *[F.col(c).alias(f"{c}_x") for c in ("node", "root", "size", "rest")])
    other = rows.select("key", "main", *[F.col(c).alias(f"{c}_y") for c in ("node", "root", "size", "rest")])
    once = (F.col("root_y") == F.col("main")) | (F.col("node_x") < F.col("node_y"))
    needed = F.ceil((F.col("size_x") + F.col("size_y")) * percent / (100 + percent))
    alike = F.least("rest_x", "rest_y") >= needed
    return one.join(other, (one.key == other.key) & (F.col("root_x") != F.col("root_y")) & once & alike) \
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` and ``component_id`` for every row of ``docs``.

    Rows are linked when 100 times the shingles they share is at least ``percent`` times
    all that they have; ``component_id`` is the smallest key that links lead to. Rows
    without a word have no shingle and stand alone, and so do rows without a key. Case
    counts only outside A to Z. Rows with equal texts are linked, repeated keys included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(key, text)
    sets = describe_sets(docs, key, text, percent).checkpoint()
    nodes = sets.where("node != 0 and id is not null").groupBy("node").agg(
        F.min("id").alias("id"), *[F.max(c).alias(c) for c in ("size", "spare", "risk", "sketch", "least")]).checkpoint()
    found = pair_up(enter_segments(docs, text, common_segments(sets), percent)).checkpoint()
    crowd = found.where("kind = 1").select(F.col("a").alias("key"), F.col("b").alias("node"))
    met = found.where("kind = 0").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))

    full = crowd.groupBy("node").agg(F.count(F.lit(1)).alias("full"))
    left = nodes.select("node", "size", "spare", "risk").join(full, "node", "left").select(
        "node", "size", (F.col("spare") - F.coalesce("full", F.lit(0))).alias("left"),
        (F.col("full") >= F.col("risk")).alias("risky")).checkpoint()
    pairs = enough(met, left, percent).union(to_centres(nodes, crowd)).union(side_by_side(nodes)).distinct()
    links = verified(pairs, docs, key, text, nodes, percent)
    roots = connected(links)

    # A set short of uncrowded segments may have missed another: all that they share is crowded
    # then, and that is at least as many segments as the smallest similar set has to spare. Such sets are brought together by
    # their rarest items.
    short = left.where("left <= 0").select("node")
    keys = crowd.join(short, "node", "left_semi").select("key").distinct()
    unsure = crowd.join(left.where("risky").select("node"), "node").join(keys, "key", "left_semi") \
        .select("node").distinct().checkpoint()
    if not unsure.isEmpty():
        rare = rarest_items(load_sets(docs, key, text, nodes, unsure), percent).checkpoint()
        links = links.union(verified(crowded_pairs(rare, roots, percent), docs, key, text, nodes, percent))
        roots = connected(links)

    member = nodes.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    smallest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    component = member.join(smallest, "root").select("node", "component_id")
    return sets.join(component, "node", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), "node",
        F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component_id", "id")).alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, for deduplication."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, the one with the smallest key, and all
    others that stand alone, with the columns they came with. Rows repeated with key and
    text stay once; rows without a key all stay."""
    groups = near_duplicates(docs, key, text, percent).where(F.col(key).isNotNull()).checkpoint()
    ids = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max(F.col("component_id") != F.col(key)).alias("copy"))
    out = join_small(docs, ids.where("n > 1 or copy").select(key), [key], "left_anti")

    # A key that several rows have may stand for different texts: tell them apart by their sets.
    several = join_small(docs, ids.where("n > 1").select(key), [key])
    found = T.StructType([T.StructField("node", T.LongType())])

    def make():
        def work(texts: pa.Array) -> dict:
            return {"node": set_nodes(shingle_sets(texts))}
        return work

    first = groups.where(F.col("component_id") == F.col(key)).select(F.col(key).alias("_key"), F.col("node").alias("_node")).distinct()
    marked = append_struct(several, "_set", found, [text], make)
    kept = marked.join(first, (F.col(key) == F.col("_key")) & (F.col("_set.node") == F.col("_node")), "left_semi")
    once = kept.dropDuplicates([key, "_set"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return out.select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(once)
