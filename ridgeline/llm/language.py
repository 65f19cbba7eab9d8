"""Language identification by prediction by partial matching.

For each language a byte context tree of variable order says how surprising the next
byte is after the two before it. An unseen byte costs an escape to the shorter
context, down to no context at all. Once learnt, the statistics are frozen, so the
exact code length of every (context, byte) is worked out once and a text's code
length under each language is a sum of table entries. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.rows import append_struct, slices
from ridgeline.session import ship_package
from ridgeline.sources.tables import read_table

UNKNOWN = "und"
LETTER = r"\p{L}"
GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

# Bytes as symbols: 0 is any blank, and stands between texts; 1 a digit; 2 other ASCII;
# then the letters regardless of case and the bytes of characters outside ASCII.
SYMBOL = np.full(256, 2, np.uint8)
SYMBOL[:33] = 0
SYMBOL[48:58] = 1
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(3, 29)
SYMBOL[128:] = np.arange(29, 157)
SIZE = 157


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the two before it, as one number, and the number of
    bytes in each text. A text starts after two blanks; runs of blanks stay as they are."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8, ends[-1])[ends[0]:] if data is not None else np.zeros(0, np.uint8)
    now = SYMBOL[raw].astype(np.int32)
    first = ends[:-1][np.diff(ends) > 0] - ends[0]
    one, two = np.roll(now, 1), np.roll(now, 2)
    one[first] = two[first] = 0
    second = first + 1
    two[second[second < len(now)]] = 0
    return (two * SIZE + one) * SIZE + now, np.diff(ends)


def count_trigrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each three-byte sequence occurs in each language: lang, gram, n.

    Every task adds up its own texts first, so the shuffle carries at most one row for
    each language and sequence from each task."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch) if batch.num_rows else ():
                for name in pc.unique(part.column(1)).to_pylist():
                    own = part.column(0).filter(pc.equal(part.column(1), name))
                    n = np.bincount(trigrams(own)[0], minlength=SIZE ** 3)
                    total[name] = total[name] + n if name in total else n
        for name, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                                             names=["lang", "gram", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    parts = rows.mapInArrow(run, "lang string, gram bigint, n bigint")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each (two bytes before, byte), from their counts ``[second, first, byte]``.

    A context that has seen n bytes, d of them different, gives a seen byte its count
    over n + d and keeps d over n + d for the escape to the next shorter context."""
    size = counts.shape[-1]
    chance = np.full(size, 1.0 / size)
    for order in (counts.sum((0, 1)), counts.sum(0), counts):
        seen = order.sum(-1, keepdims=True)
        kinds = (order > 0).sum(-1, keepdims=True)
        all_seen = np.maximum(seen + kinds, 1)
        left = np.where(order > 0, 0.0, np.broadcast_to(chance, order.shape))
        spare = left.sum(-1, keepdims=True)  # seen bytes are excluded below
        escape = np.where(seen > 0, kinds / all_seen, 1.0)
        none_left = spare <= 0
        lower = np.where(none_left, 0.0, left / np.where(none_left, 1.0, spare)) * escape
        chance = np.where(order > 0, order / np.where(none_left, np.maximum(seen, 1), all_seen), lower)
    return -np.log2(np.maximum(chance, 1e-12))


class LanguageModel:
    """Frozen code lengths of a few languages over the symbols seen in training."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.langs = sorted({r[0] for r in rows})
        gram = np.array([r[1] for r in rows], np.int64)
        parts = np.stack([gram // SIZE ** 2, gram // SIZE % SIZE, gram % SIZE]) if rows else np.zeros((3, 0), int)
        used = np.union1d(parts, [0])
        self.number = np.full(SIZE, len(used), np.int32)  # one further symbol for all unseen ones
        self.number[used] = np.arange(len(used))
        self.size = len(used) + 1
        self.bits = np.zeros((self.size ** 3, len(self.langs)), np.float32)
        which = np.array([self.langs.index(r[0]) for r in rows], int)
        n = np.array([r[2] for r in rows], float)
        for k in range(len(self.langs)):
            counts = np.zeros((self.size,) * 3)
            counts[tuple(self.number[p[which == k]] for p in parts)] = n[which == k]
            self.bits[:, k] = code_lengths(counts).ravel()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length in bits of each text under each language."""
        gram, sizes = trigrams(texts)
        at = self.number[gram // SIZE ** 2] * self.size + self.number[gram // SIZE % SIZE]
        at = at * self.size + self.number[gram % SIZE]
        out = np.zeros((len(sizes), len(self.langs)))
        some = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[some]
        for k in range(len(self.langs)):
            if len(starts):
                out[some, k] = np.add.reduceat(self.bits[at, k].astype(np.float64), starts)
        return out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all labelled rows. What is collected is one count for each language
    and three-byte sequence, which the number of languages bounds, not the corpus."""
    counts = count_trigrams(docs, text, lang).toArrow()
    return LanguageModel(list(zip(*(counts.column(c).to_pylist() for c in ("lang", "gram", "n")))))


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """Add the struct ``name`` with ``lang_pred`` and ``score``, the chance of that
    language against the others (equal at first). A text without a letter, a null text,
    and every text under a model that has learnt nothing get ``und`` and 0."""
    held = df.sparkSession.sparkContext.broadcast(model)

    def make():
        own = held.value

        def work(texts: pa.Array) -> dict:
            letters = pc.fill_null(pc.match_substring_regex(texts, LETTER), False).to_numpy(zero_copy_only=False)
            if not own.langs:
                return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
            bits = own.lengths(texts)
            best = bits.argmin(1)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            return {"lang_pred": [own.langs[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                    "score": np.where(letters, 1 / odds, 0.0)}
        return work

    return append_struct(df, name, GUESS, [text], make)


def held_out(doc_id: str = "doc_id") -> Column:
    """One quarter of the documents, by a checksum of their id, is never learnt from."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(4)) == 2


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the three quarters that are not held
    out, so that mislabelled documents and the accuracy on unseen ones show."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), "language.*")
