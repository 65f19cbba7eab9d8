"""Encoding text with merge-type piece vocabularies, and decoding it again.

A word starts as single characters. Its agenda holds the adjacent pairs that form a
piece, by the score of that piece (ties: the leftmost pair); the best pair merges
until the agenda is empty. Short words advance together, one merge of each at a time;
a long one has a heap as its agenda. No piece of such a vocabulary runs from one word
into the next, so words encode on their own, and each worker remembers those it has met,
up to a number of bytes. New words are checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridgeline.llm.rows import SLICE_BYTES, append_struct
from ridgeline.llm.words import KEPT_BYTES, Lists, Memory, cut, spread
from ridgeline.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
LONG_WORD = 200  # characters from which a word has an agenda of its own
RAW = 1 << 20  # added to the code of a character that is no piece of its own
NEVER = np.iinfo(np.int32).max

ENCODED = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
    T.StructField("decoded", T.StringType())])
DIGESTS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType())])


def vocabulary_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        ids = {lib.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
            raise ValueError("this vocabulary has pieces that run across words")
        self.piece = np.array(sorted(plain, key=lambda i: -lib.get_score(i)), np.int32)  # by rank
        rank = np.full(lib.get_piece_size(), NEVER, np.int32)
        rank[self.piece] = np.arange(len(self.piece))
        symbols = {chr(c): RAW + c for p in ids for c in map(ord, p)} | ids
        self.char = np.arange(RAW, RAW + 0x110000, dtype=np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        pairs = sorted({(symbols[p[:k]] << 32 | symbols[p[k:]], int(rank[i])) for p, i in ids.items()
                        for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols})
        self.pair = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.pair_rank = np.array([r for _, r in pairs] + [NEVER], np.int32)
        self.rank_of = dict(pairs)
        self.byte = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.corrected = 0  # words for which the library's answer differed and was taken
        self.memory = Memory(self.learn, KEPT_BYTES // 2)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair forms, or NEVER."""
        key = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.searchsorted(self.pair, key)
        return np.where((self.pair[at] == key) & (left >= 0) & (right >= 0), self.pair_rank[at], NEVER)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1
        symbols = np.full((len(words), width), -1, np.int32)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols[np.repeat(np.arange(len(words)), sizes), spread(np.zeros(len(words), np.int64), sizes)] = \
            self.char[flat]
        agenda = self.ranks(symbols[:, :-1], symbols[:, 1:])
        merged = symbols.copy()
        live, cols = np.arange(len(words)), np.arange(width)
        while len(live):
            at = agenda.argmin(1)
            best = agenda[np.arange(len(live)), at]
            go = best != NEVER
            merged[live[~go]] = symbols[~go]
            live, symbols, agenda, at, best = live[go], symbols[go], agenda[go], at[go], best[go]
            row = np.arange(len(live))
            symbols[row, at] = self.piece[best]
            later = cols[None, :] > at[:, None]  # what stands right of the pair moves up
            symbols = np.take_along_axis(symbols, np.minimum(cols + later, width - 1), 1)
            symbols[:, -1] = -1
            agenda = np.take_along_axis(agenda, np.minimum(cols[:-1] + later[:, 1:], width - 2), 1)
            agenda[:, -1] = NEVER
            agenda[row, at] = self.ranks(symbols[row, at], symbols[row, np.minimum(at + 1, width - 1)])
            has = at > 0
            agenda[row[has], at[has] - 1] = self.ranks(symbols[row[has], at[has] - 1], symbols[row[has], at[has]])
        there = merged >= 0
        return self.spelled(merged[there], there.sum(1))

    def merge_long(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for one long word: a heap of pairs over linked symbols."""
        symbols = self.char[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        first = self.ranks(symbols[:-1], symbols[1:])
        agenda = [(r, i) for i, r in enumerate(first.tolist()) if r != NEVER]
        heapq.heapify(agenda)
        symbol, piece, rank = symbols.tolist(), self.piece.tolist(), self.rank_of.get
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        pair = lambda i, j: rank(symbol[i] << 32 | symbol[j], NEVER) if i >= 0 and j < len(symbol) else NEVER
        while agenda:
            best, at = heapq.heappop(agenda)
            right = after[at]
            if symbol[at] < 0 or pair(at, right) != best:
                continue  # one of the two has merged since
            symbol[at], symbol[right] = piece[best], -1
            after[at] = right = after[right]
            if right < len(symbol):
                before[right] = at
            for i, j in ((before[at], at), (at, right)):
                if (r := pair(i, j)) != NEVER:
                    heapq.heappush(agenda, (r, i))
        merged = np.array(symbol, np.int64)
        merged = merged[merged >= 0]
        return self.spelled(merged, np.array([len(merged)]))

    def spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their bytes."""
        raw = np.flatnonzero(symbols >= RAW)
        if not len(raw):
            return symbols, sizes
        spelt = [self.byte[list(chr(s - RAW).encode())] for s in symbols[raw]]
        more = np.ones(len(symbols), np.int64)
        more[raw] = [len(x) for x in spelt]
        out = np.repeat(symbols, more)
        out[np.repeat(symbols >= RAW, more)] = np.concatenate(spelt)
        return out, np.add.reduceat(more, np.cumsum(sizes) - sizes)

    def learn(self, words: list[str]) -> dict[str, Lists]:
        """Encode new words and check them against the library, whose answer stands."""
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        words = [words[i] for i in order]
        parts, at = [], 0
        while at < len(words):  # words of like length together, in blocks of a bounded size
            end, most = at + 1, len(words[at]) + len(words[at]) // 4 + 1
            if most > LONG_WORD:
                parts.append(self.merge_long(words[at].replace(" ", SPACE)))
            else:
                while end < len(words) and len(words[end]) <= most and (end - at) * most < 200_000:
                    end += 1
                parts.append(self.merge([w.replace(" ", SPACE) for w in words[at:end]]))
            at = end
        ids, sizes = (np.concatenate(x) for x in zip(*parts))
        # The library puts a space in front of every text except an empty one.
        inner = [w[1:] for w in words if len(w) > 1]
        lone = len(words) - len(inner)  # the word that is one space comes first
        want = self.library.encode(inner, num_threads=1)
        want_sizes = np.append(sizes[:lone], np.fromiter(map(len, want), np.int64, len(want)))
        want_ids = np.append(ids[:sizes[:lone].sum()], np.fromiter(chain.from_iterable(want), np.int32))
        if not (np.array_equal(sizes, want_sizes) and np.array_equal(ids, want_ids)):
            ends, want_ends = np.cumsum(sizes), np.cumsum(want_sizes)
            self.corrected += sum(not np.array_equal(ids[a - n:a], want_ids[b - m:b])
                                  for a, n, b, m in zip(ends, sizes, want_ends, want_sizes))
            ids, sizes = want_ids, want_sizes
        return {"ids": Lists(sizes, ids.astype(np.int32)).take(np.argsort(order))}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other and without end ids, and where
        each text's ids end."""
        words, counts = cut(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " "))
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        places = self.memory.find(words)
        coded = self.memory.known["ids"].take(places)
        return coded.flat, np.cumsum(coded.join(counts).lengths)


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a vocabulary; what it remembers outlives a task."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def read_model(spark: SparkSession, path: str):
    """The model file's bytes (a vocabulary, well under 1 MB) as a broadcast value."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(df: DataFrame, text: str = "text", model: str | None = None, name: str = "encoded",
                  digests: bool = False) -> DataFrame:
    """Add the struct ``name``: the ids of each whole text with the end id, their
    number, and the text decoded from them; with ``digests``, SHA-256 hex digests of
    ids and decoded text instead of both. A null text counts as empty: one end id."""
    held = read_model(df.sparkSession, vocabulary_file(model, "piece_bpe_32k.model"))

    def make():
        enc = encoder(held.value)
        last = enc.library.eos_id()
        digit = pa.array([str(i) for i in range(enc.library.get_piece_size())])

        def work(texts: pa.Array) -> dict:
            flat, ends = enc.encode(texts)
            flat = np.insert(flat, ends, last)
            ends = ends + np.arange(1, len(ends) + 1)
            bounds = np.append(0, ends)
            plain = [enc.library.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
            found = {"n_tokens": np.diff(bounds)}
            if not digests:
                return found | {"ids": pa.ListArray.from_arrays(bounds.astype(np.int32), flat), "decoded": plain}
            spelt = pc.binary_join(pa.LargeListArray.from_arrays(bounds, digit.take(pa.array(flat))), " ")
            return found | {"ids_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() for x in spelt],
                            "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in plain]}
        return work

    return append_struct(df, name, DIGESTS if digests else ENCODED, [text], make, size=SLICE_BYTES // 4)  # words take more room than their text


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document, to verify
    that an encoded corpus is complete and decodes to what it was made from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, model=model, digests=True).select("doc_id", "encoded.*")
