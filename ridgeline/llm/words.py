"""Texts as words that tokenizers treat on their own, each distinct one worked on once.

A word is a run of blanks and what follows, up to the next blank. It begins only where a
space follows something else than white space of any script, since tokenizers may join or
split runs of white space in their own ways.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_BYTES = 96_000_000  # what one worker remembers of words; beyond that, only those of the current batch
BLOCK = 50_000  # words worked on at once
WORD_BYTES = 150  # Python's own cost of a remembered word


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def after_white_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space, in UTF-8."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    short = (one == 32) | ((one >= 9) & (one <= 13)) | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
    general = (three == 0xE2) & (((two == 0x80) & ((one <= 0x8A) | np.isin(one, (0xA8, 0xA9, 0xAF)))) |
                                 ((two == 0x81) & (one == 0x9F)))
    return short | general | ((three == 0xE3) & (two == 0x80) & (one == 0x80)) | \
        ((three == 0xE1) & (two == 0x9A) & (one == 0x80))


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of every text with one space put in front, and how many each text has.
    Null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    front = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
    texts = pc.binary_join_element_wise(front, texts, pa.scalar("", pa.large_string()))
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if ends[-1] == ends[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    flat = np.frombuffer(data, np.uint8, ends[-1])
    spaces = np.flatnonzero(flat == 32)
    begins = ~after_white_space(flat, spaces)
    begins[np.searchsorted(spaces, ends[:-1][np.diff(ends) > 0])] = True  # every text begins with its space
    starts = spaces[begins]
    words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(np.append(starts, ends[-1])), data])
    return words, np.diff(np.searchsorted(starts, ends))


class Lists:
    """Many lists of numbers in one array."""

    def __init__(self, lengths: np.ndarray, flat: np.ndarray):
        self.lengths, self.flat = lengths.astype(np.int64), flat
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, at: np.ndarray) -> Lists:
        lengths = self.lengths[at]
        return Lists(lengths, self.flat[spread(self.starts[at], lengths)])

    def join(self, sizes: np.ndarray) -> Lists:
        """Join the first ``sizes[0]`` lists into one, the next ``sizes[1]`` into another, ..."""
        return Lists(sums(self.lengths, sizes), self.flat)

    def add(self, more: Lists) -> Lists:
        return Lists(np.append(self.lengths, more.lengths), np.append(self.flat, more.flat))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of the first ``sizes[0]`` values, of the next ``sizes[1]``, ..."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


_MEMORIES: WeakSet[Memory] = WeakSet()


def forget_words() -> None:
    """Free what this worker remembers of words from earlier jobs, before a job that needs the space."""
    for memory in _MEMORIES:
        memory.forget()
    pa.default_memory_pool().release_unused()


class Memory:
    """What ``make`` finds out about words: named ``Lists`` with one list for each word."""

    def __init__(self, make: Callable[[list[str]], dict[str, Lists]], kept: int = KEPT_BYTES):
        self.make, self.kept = make, kept
        self.forget()
        _MEMORIES.add(self)

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.known: dict[str, Lists] = {}
        self.held = 0

    def find(self, words: pa.Array) -> np.ndarray:
        """Where each word's lists stand in ``known``, after the new ones have been made."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > self.kept:
            kept = [w for w in distinct if w in self.place]
            at = np.fromiter(map(self.place.__getitem__, kept), np.int64, len(kept))
            self.place, self.held = {}, 0
            self.remember(kept, {k: v.take(at) for k, v in self.known.items()}, fresh=True)
        new = [w for w in distinct if w not in self.place]
        for at in range(0, len(new), BLOCK):
            block = new[at:at + BLOCK]
            self.remember(block, self.make(block), fresh=not self.place)
        place = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        return place[coded.indices.to_numpy()] if len(words) else place

    def remember(self, words: list[str], made: dict[str, Lists], fresh: bool) -> None:
        self.known = made if fresh else {k: self.known[k].add(v) for k, v in made.items()}
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.held += sum(map(len, words)) + WORD_BYTES * len(words) + sum(v.flat.nbytes for v in made.values())
