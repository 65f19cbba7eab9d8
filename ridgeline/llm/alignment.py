"""Aligning the tokens that two tokenizers make of the same text.

Tokens of both cover the same bytes. Where both end a token, the text is cut into groups;
tokens of one group are linked. Both always end a token where a word ends, so each distinct
word is aligned once, with sparse matrices held as rows of columns and values:

* tokens x bytes of A times bytes x tokens of B gives the bytes that two tokens share;
* tokens x groups of A times groups x tokens of B gives the links of a group.

Both products go row by row: every entry of a row on the left takes up the row on the right
that its column names, and entries that meet are summed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridgeline.llm.pieces import SPACE, vocabulary_file
from ridgeline.llm.rows import SLICE_BYTES, append_struct
from ridgeline.llm.words import KEPT_BYTES, Lists, Memory, cut, spread, sums
from ridgeline.session import scratch_path
from ridgeline.sources.tables import read_table

COUNTED = ("n_a", "n_b", "n_groups", "n_overlaps", "n_links")
LINKED = T.StructType([*[T.StructField(c, T.LongType()) for c in COUNTED], T.StructField("groups_sha256", T.StringType()),
                       T.StructField("links", T.ArrayType(T.StructType([
                           T.StructField(c, T.IntegerType()) for c in ("a", "b", "times")])))])


class Sparse(NamedTuple):
    """A matrix by rows: the columns of each row and, for each of them, a value."""

    columns: Lists
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Sparse:
        """From single entries; those at the same place are summed."""
        places, which = np.unique(rows * shape[1] + columns, return_inverse=True)
        lengths = np.bincount(places // max(shape[1], 1), minlength=shape[0])
        return cls(Lists(lengths, places % max(shape[1], 1)), np.bincount(which, values, len(places)).astype(np.int64))

    def times(self, other: Sparse, width: int) -> Sparse:
        """The product with a matrix of ``width`` columns."""
        met = other.columns.lengths[self.columns.flat]
        at = spread(other.columns.starts[self.columns.flat], met)
        rows = np.repeat(np.repeat(np.arange(len(self.columns.lengths)), self.columns.lengths), met)
        return Sparse.of(rows, other.columns.flat[at], np.repeat(self.values, met) * other.values[at],
                         (len(self.columns.lengths), width))


def joined(ids: np.ndarray, sizes: np.ndarray, between: str) -> pa.Array:
    """The first ``sizes[0]`` numbers as one text, and so on."""
    return join_texts(pa.array(ids).cast(pa.string()), sizes, between)


def join_texts(texts: pa.Array, sizes: np.ndarray, between: str) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), texts), between)


class Aligner:
    """Aligns a byte-level vocabulary A (as JSON) with a piece vocabulary B (as a model's bytes)."""

    def __init__(self, vocabulary: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.a = Tokenizer.from_str(vocabulary)
        self.b = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = lib.get_piece_size()
        # Byte-level vocabularies write printable bytes as themselves, all others as U+0100 onwards.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = self.table([bytes(byte.get(c, 0) for c in e) for e in entries])
        self.b_bytes = self.table([bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode()
                                   for i in range(self.width) for p in [lib.id_to_piece(i)]])
        self.memory = Memory(self.align, KEPT_BYTES // 2)  # half as much, since more is known of each word

    @staticmethod
    def table(spelt: list[bytes]) -> Lists:
        return Lists(np.fromiter(map(len, spelt), np.int64, len(spelt)), np.frombuffer(b"".join(spelt), np.uint8))

    @staticmethod
    def lists(coded: Iterable[list[int]]) -> Lists:
        coded = list(coded)
        return Lists(np.fromiter(map(len, coded), np.int64, len(coded)), np.fromiter(chain.from_iterable(coded), np.int64))

    def align(self, words: list[str]) -> dict[str, Lists]:
        """For each word: the COUNTED numbers and 1 if both tokenizers give its bytes back, its
        groups as text, and its linked id pairs (a * width + b) with how often each occurs."""
        a = self.lists(e.ids for at in range(0, len(words), 10_000)
                       for e in self.a.encode_batch(words[at:at + 10_000], add_special_tokens=False))
        # The library puts a space in front of every text except an empty one.
        b = self.lists(ids or [self.b.piece_to_id(SPACE)] for ids in self.b.encode([w[1:] for w in words], num_threads=1))
        raw = self.table([w.encode() for w in words])
        whole = self.gives_back(a, self.a_bytes, raw) & self.gives_back(b, self.b_bytes, raw)
        kept = np.flatnonzero(whole)
        a, b, raw = a.take(kept), b.take(kept), raw.take(kept)

        a_size, b_size = self.a_bytes.lengths[a.flat], self.b_bytes.lengths[b.flat]
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        shared = np.intersect1d(a_end, b_end, assume_unique=True)  # every word ends at one of them
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        groups = np.diff(np.searchsorted(shared, np.append(0, np.cumsum(raw.lengths)), "right"))
        one = lambda x: np.ones(len(x), np.int64)

        over_bytes = Sparse(Lists(a_size, np.arange(len(raw.flat))), one(raw.flat))
        of_byte = np.repeat(np.arange(len(b.flat)), b_size)
        overlaps = over_bytes.times(Sparse(Lists(one(of_byte), of_byte), one(of_byte)), len(b.flat)).columns.lengths

        # One row for each word and A id, one column for each group.
        high = self.a.get_vocab_size()
        owner, row = np.unique(np.repeat(np.arange(len(kept)), a.lengths) * high + a.flat, return_inverse=True)
        links = Sparse.of(row, a_group, one(row), (len(owner), len(shared))).times(
            Sparse.of(b_group, b.flat, one(b.flat), (len(shared), self.width)), self.width)
        pairs = np.repeat(owner % high, links.columns.lengths) * self.width + links.columns.flat
        per_word = sums(links.columns.lengths, np.bincount(owner // high, minlength=len(kept)))

        text = pc.binary_join_element_wise(joined(a.flat, np.bincount(a_group, minlength=len(shared)), ","),
                                           joined(b.flat, np.bincount(b_group, minlength=len(shared)), ","), "|")
        text = pc.binary_join_element_wise(join_texts(text, groups, ";"), "", ";")
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int32, len(text) + 1, text.offset * 4)

        counted = np.zeros((len(words), len(COUNTED) + 1), np.int64)
        counted[kept] = np.stack([a.lengths, b.lengths, groups, sums(overlaps, a.lengths), sums(links.values, per_word),
                                  one(kept)], 1)
        size = lambda n: np.bincount(kept, n, len(words)).astype(np.int64)
        return {"counted": Lists(np.full(len(words), counted.shape[1]), counted.ravel()),
                "text": Lists(size(np.diff(ends)), np.frombuffer(data or b"", np.uint8, ends[-1])),
                "pairs": Lists(size(per_word), pairs), "times": Lists(size(per_word), links.values)}

    @staticmethod
    def gives_back(ids: Lists, spelt: Lists, raw: Lists) -> np.ndarray:
        """Whether the bytes of each word's tokens are the word's own."""
        tokens = spelt.take(ids.flat)
        own = tokens.join(ids.lengths)
        same = own.lengths == raw.lengths
        alike = np.flatnonzero(same)
        mine, theirs = own.take(alike), raw.take(alike)
        same[alike] = sums(mine.flat != theirs.flat, mine.lengths) == 0
        return same

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word's place in memory, the text that it belongs to, and the sums of the COUNTED
        numbers of each text. Texts that a tokenizer doesn't give back have no words."""
        words, sizes = cut(texts)
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((len(texts), len(COUNTED)), np.int64)
        places = self.memory.find(words)
        counted = self.memory.known["counted"].flat.reshape(-1, len(COUNTED) + 1)[places]
        total = np.stack([sums(c, sizes) for c in counted.T], 1)
        whole = total[:, -1] == sizes
        total[~whole] = 0
        owner = np.repeat(np.arange(len(texts)), sizes)
        return places[whole[owner]], owner[whole[owner]], total[:, :-1]

    def links(self, places: np.ndarray, owner: np.ndarray, rows: int) -> Sparse:
        """How often each text holds each linked pair, as texts x pairs."""
        high = self.a.get_vocab_size() * self.width
        if not len(places):
            return Sparse(Lists(np.zeros(rows, np.int64), places), places)
        held, often = np.unique(owner * (len(self.memory.place) + 1) + places, return_counts=True)
        text, place = np.divmod(held, len(self.memory.place) + 1)
        pairs, times = (self.memory.known[k].take(place) for k in ("pairs", "times"))
        return Sparse.of(np.repeat(text, pairs.lengths), pairs.flat, times.flat * np.repeat(often, pairs.lengths), (rows, high))

    def digests(self, places: np.ndarray, owner: np.ndarray, rows: int) -> list[str]:
        """SHA-256 of the groups of each text; empty for a text without tokens."""
        if not len(places):
            return [""] * rows
        text = self.memory.known["text"].take(places).join(np.bincount(owner, minlength=rows))
        data = memoryview(text.flat)
        return [hashlib.sha256(data[s:s + n - 1]).hexdigest() if n else "" for s, n in zip(text.starts, text.lengths)]


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """This worker's aligner; what it remembers outlives a task."""
    return Aligner(vocabulary, model)


def link_tokens(df: DataFrame, text: str = "text", name: str = "linked", vocabulary: str | None = None,
                model: str | None = None) -> DataFrame:
    """Add the struct ``name``: how many tokens of A and B, groups, overlapping tokens and links each
    whole text has, a digest of its groups, and its ``links``: id pairs and how often each occurs.
    A text has no tokens if it is null or empty, or if a tokenizer doesn't give its bytes back."""
    with open(vocabulary_file(vocabulary, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(vocabulary_file(model, "piece_bpe_32k.model"), "rb") as b:
        held = df.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def make():
        both = aligner(*held.value)

        def work(texts: pa.Array) -> dict:
            places, owner, total = both.texts(texts)
            found = both.links(places, owner, len(texts))
            a_id, b_id = np.divmod(found.columns.flat, both.width)
            rows = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a_id, b_id, found.values)], names=["a", "b", "times"])
            return dict(zip(COUNTED, total.T)) | {
                "groups_sha256": both.digests(places, owner, len(texts)),
                "links": pa.ListArray.from_arrays(np.append(0, np.cumsum(found.columns.lengths)).astype(np.int32), rows)}
        return work

    return append_struct(df, name, LINKED, [text], make, size=SLICE_BYTES // 4)  # links take more room than their text


def align_tokens(df: DataFrame, text: str = "text", name: str = "aligned", vocabulary: str | None = None,
                 model: str | None = None) -> DataFrame:
    """The columns of ``df`` without ``text``, and the struct ``name``: what ``link_tokens`` finds except
    the links themselves, how many links are the most common ones of their A id (``n_best``), and the sum over links of the
    number of texts that hold the pair (``count_sum``).

    Links are written once to the shared checkpoint folder. Their counts come from all texts; Spark
    sends them to every executor if they are few and joins by shuffling otherwise.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "links")
    linked = link_tokens(df, text, name, vocabulary, model).drop(text)
    linked.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    linked = spark.read.parquet(f"{path}/texts")
    each = linked.select("_row", F.inline(f"`{name}`.links"))
    each.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")).write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    # Written again, so that Spark knows how small it is when it plans the next join.
    counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a").write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    scores = each.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0)).alias("_best"),
        F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    none = F.lit(0).cast("bigint")
    # The links are many times larger than the rest and stay out of this join.
    rest = F.struct(*[F.col(f"`{name}`.`{f}`") for f in linked.schema[name].dataType.names if f != "links"])
    scored = F.col(name).withField("n_best", F.coalesce("_best", none)).withField("count_sum", F.coalesce("_sum", none))
    return linked.withColumn(name, rest).join(scores, "_row", "left").withColumn(name, scored).drop("_row", "_best", "_sum")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in each row of the table ``documents``,
    to judge how well what is learnt with one carries over to the other."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return align_tokens(docs).select("doc_id", "aligned.*")
