"""Rules that decide which documents are fit for training.

Text that a public vocabulary spells in very short tokens, in many single bytes or
in very few different tokens is seldom prose: it is noise, binary data, a foreign
script or the same phrase over and over. Bands for these three measures, one set
for each language or else for the main script, reject such texts. They are learnt from
documents labelled good. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.pieces import encoder, read_model, vocabulary_file
from ridgeline.llm.rows import SLICE_BYTES, append_struct
from ridgeline.sources.tables import read_table, write_table

BLANKS = " \t\n\v\f\r"  # what separates words
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Accepted ranges: characters per token (least, most), share of tokens that are single
# bytes (most), and token entropy (least). Languages come first, then scripts. Prose in
# these languages, invented words included, stays clear of the limits. They serve where
# there are too few labelled documents to learn from.
BANDS = {
    "en": (1.95, 8.0, 0.15, 0.70), "de": (1.95, 8.0, 0.15, 0.70), "fr": (1.70, 8.0, 0.15, 0.70),
    "es": (1.70, 8.0, 0.15, 0.70), "latin": (1.50, 8.0, 0.20, 0.70), "other": (0.30, 8.0, 0.80, 0.60),
}
FLOOR, CEILING = 0.005, 0.999  # shares of the good documents at which learnt ranges begin and end
LEAST_GOOD = 100  # good documents that a learnt range must rest on
FULL_BITS = 8.0  # prose reaches about this entropy, however long it is

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()), T.StructField("chars_per_token", T.DoubleType()),
    T.StructField("byte_share", T.DoubleType()), T.StructField("token_entropy", T.DoubleType())])
SCRIPT = T.StructField("script", T.StringType())


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    # Each window as one exact number, made by joining numbered halves: 1 word, 2, 4, 8.
    step = 1
    while step < WINDOW:
        pairs = codes[:-step] << np.uint64(32) | codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        step *= 2
    again = np.bincount(codes.astype(np.int64))[codes.astype(np.int64)] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += again
    edge[WINDOW:] -= again
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: str) -> int:
    """How many lines that have a word equal an earlier line."""
    if "\n" not in text:
        return 0
    seen = Counter(text.split("\n"))
    return sum(n - 1 for line, n in seen.items() if n > 1 and line.strip(BLANKS))


def token_measures(ids: np.ndarray, ends: np.ndarray, is_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the share of its tokens that are single bytes, and the entropy of
    its tokens over what prose of that length could reach (1 for fewer than two tokens)."""
    sizes = np.diff(np.append(0, ends))
    row = np.repeat(np.arange(len(ends)), sizes)
    bytes_in = np.bincount(row, is_byte[ids], len(ends))
    key, n = np.unique(row * len(is_byte) + ids, return_counts=True)
    own = np.bincount(key // len(is_byte), n * np.log2(n), len(ends))
    bits = np.log2(np.maximum(sizes, 1)) - own / np.maximum(sizes, 1)
    entropy = np.where(sizes > 1, bits / np.minimum(FULL_BITS, np.log2(np.maximum(sizes, 2))), 1.0)
    return bytes_in / np.maximum(sizes, 1), entropy


def measure(df: DataFrame, text: str = "text", name: str = "quality", model: str | None = None) -> DataFrame:
    """Measure every whole text; adds the struct ``name``, with the text's main script and
    ``kept`` still null. A null text has no words and fails the plain rules."""
    held = read_model(df.sparkSession, vocabulary_file(model, "piece_bpe_32k.model"))

    def make():
        enc = encoder(held.value)
        is_byte = np.zeros(enc.library.get_piece_size(), bool)
        is_byte[enc.byte] = True

        def work(texts: pa.Array) -> dict:
            ids, ends = enc.encode(texts)
            tokens = np.diff(np.append(0, ends))
            byte_share, entropy = token_measures(ids, ends, is_byte)
            chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            out: dict[str, list] = {f.name: [] for f in MEASURES}
            for text in texts.to_pylist():
                text = text or ""
                words = text.encode().split()
                repeats = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
                for key, value in (("n_words", len(words)), ("word_chars", len(text) - sum(map(text.count, BLANKS))),
                                   ("n_symbols", sum(map(text.count, SYMBOLS))),
                                   ("n_dup_lines", repeated_lines(text)), ("n_repeat_words", repeats),
                                   ("base_failed", failed), ("kept", None)):
                    out[key].append(value)
            return out | {"chars_per_token": chars / np.maximum(tokens, 1), "byte_share": byte_share,
                          "token_entropy": entropy, "script": np.where(size < 1.5 * chars, "latin", "other")}
        return work

    return append_struct(df, name, T.StructType([*MEASURES, SCRIPT]), [text], make, size=SLICE_BYTES // 4)


def fit_bands(measured: DataFrame, labels: DataFrame, lang: str = "lang", name: str = "quality") -> dict:
    """Learn the bands from all measured documents that ``labels`` (``doc_id``, ``quality``)
    calls good and that pass the plain rules.

    A language with fewer than ``LEAST_GOOD`` of them goes by its script, and a script with
    fewer by ``BANDS``.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("_good")).where("_good = 1")
    one = F.col(name)
    rows = measured.join(good, "doc_id", "left_semi").where(~one["base_failed"]).select(
        F.explode(F.array_distinct(F.array(F.col(lang), one["script"]))).alias("key"),
        one["chars_per_token"].alias("f"), one["byte_share"].alias("b"), one["token_entropy"].alias("e"))
    at = lambda c, share: F.percentile_approx(c, F.lit(share), F.lit(100_000))
    found = rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), at("f", FLOOR).alias("low"), at("f", CEILING).alias("high"),
        at("b", CEILING).alias("bytes"), at("e", FLOOR).alias("least")).where(F.col("n") >= LEAST_GOOD)
    learnt = {r["key"]: (r["low"], r["high"], r["bytes"], r["least"]) for r in found.collect()}  # a row for each language
    return ({"other": BANDS["other"]} if "latin" in learnt else BANDS) | learnt


def judge(measured: DataFrame, bands: dict | None = None, lang: str | None = "lang", name: str = "quality") -> DataFrame:
    """Set ``kept`` in the struct that ``measure`` added, and leave out the script."""
    ranges = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*[F.lit(float(v)) for v in x])
                            for pair in (bands or BANDS).items() for x in pair])
    one = F.col(name)

    def fits(band: Column) -> Column:
        return one["chars_per_token"].between(band[0], band[1]) & (one["byte_share"] <= band[2]) \
            & (one["token_entropy"] >= band[3])

    own = F.lit(None).cast("string") if lang is None else F.col(lang)
    kept = ~one["base_failed"] & fits(F.coalesce(F.try_element_at(ranges, own), F.try_element_at(ranges, one["script"])))
    return measured.withColumn(name, F.struct(*[
        (kept if f.name == "kept" else one[f.name]).alias(f.name) for f in MEASURES]))


def with_quality(df: DataFrame, text: str = "text", lang: str | None = "lang", name: str = "quality",
                 model: str | None = None, bands: dict | None = None) -> DataFrame:
    """Measure every whole text and judge it; adds the struct ``name``.

    ``kept`` is false for texts under 20 words, for those with more than 30 percent of
    their words in repeated passages, and for those outside the bands of their language
    or script. A null text has no words and fails.
    """
    return judge(measure(df, text, name, model), bands, lang, name)


def keep_fit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, by bands learnt from those labelled good. Texts are measured
    once: they are written with their measures before the bands are known."""
    measured = write_table(measure(docs, name="_quality"), "measured")
    judged = judge(measured, fit_bands(measured, labels, name="_quality"), name="_quality")
    return judged.where("_quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document, to see what a filter removes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = write_table(measure(docs).select("doc_id", "lang", "quality"), "measured")
    return judge(measured, fit_bands(measured, read_table(spark, folder, "labels"))).select("doc_id", "quality.*")
