"""Packing documents into as few training sequences of a fixed length as possible.

How many pieces there are of each length is all that a plan needs, so it is made from a
table with at most one row for each length, however large the corpus:

1. long pieces are sorted and cut into groups of about equal count, and each is rounded up
   to the longest of its group;
2. a linear program over all ways to combine these few sizes in one sequence finds how often
   to use each way;
3. actual lengths take the places of the rounded ones;
4. what is left, and all short pieces, go where they leave the least room, longest first.

Sequences that hold the same lengths are planned together as one run. Each piece then finds
its place from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridgeline.llm.rows import append_struct
from ridgeline.llm.words import Lists, Memory, cut
from ridgeline.operators.sampling import grouped_positions
from ridgeline.session import scratch_path
from ridgeline.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
GROUPS = (12, 48, 200)  # numbers of rounded sizes to try: few leave room for short pieces, many waste less without them
LONG = 3  # a piece longer than capacity / LONG is long, so fewer than LONG of them share a sequence
PIVOTS = 5000  # steps of the linear program; any of them is a valid plan

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> Memory:
    """The ids of each word. A worker keeps what it has learnt for later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    library = Tokenizer.from_str(vocabulary)

    def learn(words: list[str]) -> dict[str, Lists]:
        lengths, flat = [], []
        for at in range(0, len(words), 10_000):
            coded = [e.ids for e in library.encode_batch(words[at:at + 10_000], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            flat.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        return {"ids": Lists(np.concatenate(lengths), np.concatenate(flat))}

    return Memory(learn)


def token_pieces(df: DataFrame, text: str = "text", capacity: int = CAPACITY, vocabulary: str | None = None,
                 ids: bool = True) -> DataFrame:
    """Encode every whole text, add the end id, and return one row for each piece of at most
    ``capacity`` tokens: the columns of ``df`` without ``text``, then ``piece``, ``start``,
    ``length``, ``ids_crc32`` and ``ids`` (null if not asked for). They replace columns of these
    names. A null text counts as empty: one piece that holds the end id."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        held = df.sparkSession.sparkContext.broadcast(f.read())
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                               ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    def make():
        memory = word_ids(held.value)

        def work(texts: pa.Array) -> dict:
            words, counts = cut(texts)
            places = memory.find(words)
            coded = memory.known["ids"].take(places).join(counts) if len(words) else \
                Lists(np.zeros(len(texts), np.int64), np.zeros(0, np.uint32))
            flat = np.insert(coded.flat, coded.starts + coded.lengths, END_ID).astype("<u4")
            lengths = coded.lengths + 1
            pieces = -(-lengths // capacity)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(np.repeat(lengths, pieces) - start, capacity)
            bounds = np.append(0, np.cumsum(length))
            data = memoryview(flat).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
            coded_ids = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(flat.astype(np.int32))) if ids else \
                pa.nulls(len(length), pa.list_(pa.int32()))
            rows = pa.StructArray.from_arrays(
                [pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), coded_ids],
                fields=list(kind.value_type))
            return {"list": pa.ListArray.from_arrays(np.append(0, np.cumsum(pieces)).astype(np.int32), rows, type=kind)}
        return work

    new = {f.name for f in PIECE} | {"_pieces"}
    keep = [c for c in df.columns if c != text and c.lower() not in new]
    cut_up = append_struct(df.select(*[f"`{c}`" for c in keep], f"`{text}`"), "_pieces",
                           T.StructType([T.StructField("list", T.ArrayType(PIECE))]), [text], make)
    return cut_up.select(*[f"`{c}`" for c in keep], F.inline("_pieces.list"))


def rounded_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths, longest first, as [length, count] in groups of about equal count."""
    total, before, out = sum(counts.values()), 0, defaultdict(list)
    for length in sorted(counts, reverse=True):
        out[before * groups // total].append([length, counts[length]])
        before += counts[length]
    return list(out.values())


def use_of_ways(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each way to combine ``sizes`` in one sequence, so that few sequences
    hold ``counts`` of them: a linear program, solved by exchanging one way at a time and
    rounded down."""
    ways = [w for n in range(1, LONG) for w in combinations_with_replacement(range(len(sizes)), n)
            if sizes[list(w)].sum() <= capacity]
    held = np.zeros((len(ways), len(sizes)))
    for row, way in enumerate(ways):
        np.add.at(held[row], list(way), 1)
    used = [max((row for row, way in enumerate(ways) if set(way) == {i}), key=lambda r: len(ways[r]))
            for i in range(len(sizes))]
    amount = counts / held[used].max(1)
    for _ in range(PIVOTS):
        basis = held[used].T
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best = int((gain := held @ worth).argmax())
        if gain[best] <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, held[best])
        steps = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        amount = np.maximum(amount - steps[out] * change, 0)
        amount[out], used[out] = steps[out], best
    return [(ways[w], int(x + 1e-6)) for w, x in zip(used, amount) if x >= 1 - 1e-6]


def take(group: list[list[int]], wanted: int) -> list[tuple[int, int]]:
    """Remove the ``wanted`` longest pieces from a group; returns (length, count)."""
    out = []
    while wanted and group:
        length, there = group[0]
        out.append((length, min(there, wanted)))
        wanted -= out[-1][1]
        group[0][1] -= out[-1][1]
        if not group[0][1]:
            group.pop(0)
    return out


Runs = list[tuple[int, list[tuple[int, int]]]]  # how many sequences, and the (length, how many) in each


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: Sequence[int] = GROUPS) -> Runs:
    """Sequences for ``counts`` pieces of each length. Every piece has a place. Of the plans for
    each number of ``groups``, the one with the fewest sequences counts."""
    return min((fill(counts, capacity, n) for n in groups), key=lambda runs: sum(many for many, _ in runs))


def fill(counts: dict[int, int], capacity: int, groups: int) -> Runs:
    """The plan for one number of rounded sizes."""
    left = {length: n for length, n in counts.items() if n}
    room: dict[int, list] = defaultdict(list)  # what is free -> runs
    long = {length: n for length, n in left.items() if length * LONG > capacity}
    if long:
        sorted_groups = rounded_groups(long, groups)
        sizes = np.array([g[0][0] for g in sorted_groups])
        for way, times in use_of_ways(sizes, np.array([sum(n for _, n in g) for g in sorted_groups], float), capacity):
            slots = [take(sorted_groups[i], times) for i in way]
            cuts = sorted({int(e) for s in slots for e in np.cumsum([n for _, n in s])})
            for a, b in zip([0, *cuts], cuts):
                inside = []
                for slot in slots:
                    ends = np.cumsum([n for _, n in slot])
                    if a < ends[-1]:
                        inside.append((slot[int(np.searchsorted(ends, a, "right"))][0], 1))
                room[capacity - sum(length for length, _ in inside)].append((b - a, inside))
        left = {length: n for length, n in left.items() if length not in long} | \
               {length: n for g in sorted_groups for length, n in g}
    free = np.zeros(capacity + 1, bool)
    free[list(room)] = True
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = length + int(free[length:].argmax())
            if free[at]:
                many, inside = room[at].pop()
                free[at] = bool(room[at])
            else:
                at, many, inside = capacity, n, []
            each = at // length  # the tightest place stays the tightest while it has room
            full = min(many, n // each)
            rest = n - full * each if full < many and n - full * each < each else 0
            for runs, copies in ((full, each), (1 if rest else 0, rest), (many - full - bool(rest), 0)):
                if runs and (copies or inside):
                    gap = at - copies * length
                    room[gap].append((runs, [*inside, (length, copies)] if copies else inside))
                    free[gap] = True
            n -= full * each + rest
    return [run for runs in room.values() for run in runs]


def segments(runs: Runs) -> np.ndarray:
    """For every run and length: length, first piece number, first sequence, pieces of it in
    each sequence, and their offset there; sorted."""
    rows, number, sequence = [], defaultdict(int), 0
    for many, inside in runs:
        offset = 0
        for length, copies in inside:
            rows.append((length, number[length], sequence, copies, offset))
            number[length] += many * copies
            offset += length * copies
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str = "length", order: Sequence[str] = ("doc_id", "piece"),
         capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that are each ``length`` tokens long, from 1 to
    ``capacity``. Each sequence is filled from 0 without gaps. Rows equal in ``order`` may trade
    places. The plan's size depends on ``capacity``, not on the number of rows."""
    counts = {r[0]: r[1] for r in pieces.groupBy(F.col(length).cast("long")).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"a piece has 1 to {capacity} tokens")
    table = segments(plan(counts, capacity))
    held = pieces.sparkSession.sparkContext.broadcast(table)
    numbered = grouped_positions(pieces, [length], order, "_number")

    def make():
        rows = held.value
        width = 1 + (int(rows[:, 1].max()) if len(rows) else 0)
        keys = rows[:, 0] * width + rows[:, 1]

        def work(lengths: pa.Array, numbers: pa.Array) -> dict:
            size, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, numbers))
            found = rows[np.searchsorted(keys, size * width + np.minimum(number, width - 1), "right") - 1]
            past = number - found[:, 1]
            return {"sequence_id": found[:, 2] + past // found[:, 3], "offset": found[:, 4] + past % found[:, 3] * size}
        return work

    placed = append_struct(numbered, "_place", PLACE, [length, "_number"], make)
    keep = [f"`{c}`" for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.select(*keep, "_place.*")


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every token of the table ``documents`` goes when the corpus is packed into training
    sequences: one row for each piece, with a checksum of its ids to verify what is written."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = scratch_path(spark, "pieces")
    token_pieces(docs, vocabulary=vocabulary, ids=False).drop("ids").write.parquet(path)
    return pack(spark.read.parquet(path))
