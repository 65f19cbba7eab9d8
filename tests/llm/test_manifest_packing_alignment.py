"""Manifest, packing and token alignment against plain versions."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm import alignment, manifest, packing, pieces, words

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts in awkward forms.
ODD = ["", None, " ", "  a  b \n", "x ", "▁x▁", "a\0b", "</s><s><|endoftext|> x", "日本語 🎉🎉 x y", "A" * 700,
       "ｈｅｌｌｏ ① ﬁ", "don't 　 a\xa0 b \n\n  c\t d", "123456 7890", "don't 123456", "x " * 5000]


# Manifest

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes):
    """The root, and for each leaf the siblings on its way up."""
    paths, own = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, at in enumerate(own):
            if at ^ 1 < len(hashes):
                paths[i].append(hashes[at ^ 1])
            own[i] = at // 2
        hashes = [sha(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0], paths


@pytest.mark.parametrize("stride", [1, 3, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, stride):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    rows = [(i, f"text {i}" if i % 5 else None, (None, "", "de", "en", "en", "en")[i % 6], "s", i if i % 4 else None) for i in range(45)]
    docs = spark.createDataFrame(rows, DOCS)
    sealed = manifest.seal(docs)
    changed = docs.where("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 9, "other").otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in manifest.verify(changed, sealed).collect()}
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, text, lang, source, n in rows:
        groups[lang].append((i, sha(*map(spell, (i, source, lang, n, text)))))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([h for _, h in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    for g, top in zip(names, tops):
        for (i, leaf), path in zip(groups[g], trees[g][1]):
            r = got.pop(i)
            assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf, trees[g][0], root, sha(*path, *top))
            assert r["verified"] == (i not in (7, 9)) and (r["folded_root"] == root) == r["verified"]
    assert not got


def test_manifest_of_odd_and_empty_tables(spark, odd_docs):
    got = manifest.verify(odd_docs, manifest.seal(odd_docs)).collect()
    assert len(got) == odd_docs.count() and all(r["verified"] for r in got)
    assert manifest.verify(odd_docs, manifest.seal(odd_docs.limit(0))).count() == 0


# Packing

@pytest.mark.parametrize("seed", range(6))
def test_plans_place_every_piece_and_come_near_the_bound(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 4096): draw.randint(1, 30) for _ in range(draw.choice([1, 10, 400]))}
    runs = packing.plan(counts)
    placed = Counter()
    for many, inside in runs:
        assert many > 0 and sum(length * n for length, n in inside) <= 4096
        for length, n in inside:
            placed[length] += many * n
    assert placed == counts
    free: list[int] = []  # best fit, longest first
    for length in sorted(Counter(counts).elements(), reverse=True):
        fits = [i for i, gap in enumerate(free) if gap >= length]
        at = min(fits, key=free.__getitem__) if fits else len(free)
        free[at:at + 1] = [(free[at] if fits else 4096) - length]
    assert sum(many for many, _ in runs) <= 1.01 * len(free) + 1


def test_packed_tokens_equal_the_library(spark):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(ODD)], "doc_id long, text string, piece string, `offset` string")
    cut_up = packing.token_pieces(docs, capacity=64).checkpoint()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(cut_up, capacity=64).collect():
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        found = sorted(by_doc[i], key=lambda r: r["piece"])
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for r in found for x in r["ids"]] == want
        assert [r["start"] for r in found] == list(range(0, len(want), 64))
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in found)
    for inside in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(inside)])]
        assert [o for o, _ in sorted(inside)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack(cut_up.limit(0)).count() == 0


def test_words_that_are_forgotten_encode_the_same():
    vocabulary = open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8").read()
    library, memory, draw = Tokenizer.from_str(vocabulary), packing.word_ids(vocabulary), random.Random(1)
    kept, memory.kept = memory.kept, 3000
    parts = [*"ab É.,'s19 \n\t\x0b\x1c\xa0　 Σς|<>日€", "<|endoftext|>", "don't", "  "]
    for _ in range(50):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(20)]
        found, sizes = words.cut(pa.array(texts))
        places = memory.find(found)
        ids = memory.known["ids"].take(places).join(sizes)
        assert [ids.flat[s:s + n].tolist() for s, n in zip(ids.starts, ids.lengths)] == \
            [library.encode(t, add_special_tokens=False).ids for t in texts]
    memory.kept = kept


def test_a_very_long_word_encodes_like_the_library():
    enc = pieces.encoder(open(f"{FOLDER}/piece_bpe_32k.model", "rb").read())
    word = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyzé日本語🎉", k=100_000))
    assert enc.merge_long("▁" + word)[0].tolist() == enc.library.encode(word)


# Token alignment

def plain_alignment(texts):
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    found, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        coded = a_side.encode(" " + (text or ""), add_special_tokens=False)
        b = b_side.encode(text or "")
        spelt = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(spelt) != raw:
            found.append(None)
            continue
        a_ends = np.cumsum([len(t) for t in coded.tokens]).tolist()  # one character stands for one byte
        b_ends = np.cumsum([len(s) for s in spelt]).tolist()
        groups, low = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append(([i for i, e in zip(coded.ids, a_ends) if low < e <= end], [i for i, e in zip(b, b_ends) if low < e <= end]))
            low = end
        links = [(x, y) for g, h in groups for x in g for y in h]
        counts.update({*links})
        found.append((len(coded.ids), len(b), groups, links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    text = lambda groups: ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
    return [(0,) * 6 + ("",) if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == most[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
             hashlib.sha256(text(f[2]).encode()).hexdigest()) for f in found]


def test_alignment_equals_a_plain_version(spark):
    texts = [t for t in ODD if len(t or "") < 1000] * 2 + ["the quick brown fox's éclair", "Donaudampfschifffahrt 12.345,67 €"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, aligned string, a int")
    got = alignment.align_tokens(docs).orderBy("doc_id").select("a", "aligned.*").collect()
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in got] == \
        plain_alignment(texts)
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_sparse_product_equals_a_dense_one():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))
    sparse = lambda m: alignment.Sparse.of(*np.nonzero(m), m[np.nonzero(m)], m.shape)
    product = sparse(a).times(sparse(b), 9)
    dense = np.zeros((7, 9), int)
    dense[np.repeat(np.arange(7), product.columns.lengths), product.columns.flat] = product.values
    assert (dense == a @ b).all()
