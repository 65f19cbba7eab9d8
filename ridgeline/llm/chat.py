"""Conversations as training text, with the tokens that the loss counts.

A whole conversation is rendered into one string and encoded once with character
offsets; a binary search of the assistant turns' spans in the sorted token spans
then marks the tokens to learn. Control strings inside a text are escaped, so that
no turn can forge another, and reading back undoes it exactly.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridgeline.llm.pieces import vocabulary_file
from ridgeline.llm.rows import append_struct

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"  # each is a token of its own
LEARNED = "assistant"

# What chat templates use as control strings: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("loss", T.ArrayType(T.BooleanType()))])
READ_BACK = T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType())])


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, and one more
    where backslashes stand there already."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray]:
    """One string for the conversation, and the spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = START + escape(turn["role"] or "") + TEXT
        body = escape(turn["text"] or "")
        if turn["role"] == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which of the sorted tokens overlap one of the spans."""
    first = np.searchsorted(ends, spans[:, 0], "right")
    last = np.searchsorted(starts, spans[:, 1], "left")
    edge = np.zeros(len(starts) + 1, np.int64)
    some = first < last
    np.add.at(edge, first[some], 1)
    np.add.at(edge, last[some], -1)
    return np.cumsum(edge[:-1]) > 0


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The unescaped texts under the mask, one for each run of marked characters."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts[loss], 1)
    np.add.at(edge, ends[loss], -1)
    inside = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
    turns = np.diff(inside)
    return [unescape(text[a:b]) for a, b in zip(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1))]


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the template's marks as tokens, and offsets that keep blanks."""
    spec = json.loads(definition)
    for part in ("pre_tokenizer", "post_processor"):
        if spec.get(part) and "trim_offsets" in spec[part]:
            spec[part]["trim_offsets"] = False
    tok = Tokenizer.from_str(json.dumps(spec))
    tok.add_special_tokens([START, TEXT, END])
    return tok


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", tokenizer: str | None = None, name: str = "formatted") -> DataFrame:
    """One row for each conversation: ``conv`` and the struct ``name`` with the rendered
    text, token ids, character offsets and the loss mask.

    Turns stand in order of ``turn``; repeated turns all stay, ordered by role and text.
    A null role or text counts as empty. Other columns are not carried.
    """
    with open(vocabulary_file(tokenizer, "byte_bpe_50k.json"), encoding="utf-8") as f:
        held = turns.sparkSession.sparkContext.broadcast(f.read())
    said = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    whole = turns.groupBy(F.col(conv)).agg(F.sort_array(F.collect_list(said)).alias("_turns"))

    def make():
        tok = load_tokenizer(held.value)

        def work(conversations: pa.Array) -> dict:
            out: dict[str, list] = {f.name: [] for f in FORMATTED}
            for each in conversations.to_pylist():
                rendered, spans = render(each)
                coded = tok.encode(rendered, add_special_tokens=False)
                at = np.array(coded.offsets, np.int64).reshape(-1, 2)
                loss = loss_mask(at[:, 0], at[:, 1], spans)
                for key, value in zip(out, (rendered, coded.ids, at[:, 0], at[:, 1], loss)):
                    out[key].append(value)
            return out
        return work

    return append_struct(whole, name, FORMATTED, ["_turns"], make).drop("_turns")


def read_back(formatted: DataFrame, name: str = "formatted") -> DataFrame:
    """Recover turns and learned text from ``format_conversations`` output, as counts and
    SHA-256 digests, to verify that nothing was lost, repeated or learnt by mistake."""
    def make():
        def work(rows: pa.Array) -> dict:
            out: dict[str, list] = {f.name: [] for f in READ_BACK}
            for row in rows.to_pylist():
                turns = [(unescape(r), unescape(t)) for r, t in TURN.findall(row["text"])]
                learned = "".join(learned_texts(row["text"], np.array(row["starts"], int), np.array(row["ends"], int),
                                                np.array(row["loss"], bool)))
                said = "".join(f"{r}\n{t}\n" for r, t in turns)
                for key, value in zip(out, (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                                            hashlib.sha256(learned.encode()).hexdigest(), len(row["text"]))):
                    out[key].append(value)
            return out
        return work

    return append_struct(formatted, "_read", READ_BACK, [name], make).drop(name)


def verify_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what reads back: one row for each ``conv_id``."""
    return read_back(format_conversations(turns)).select("conv_id", "_read.*")
