"""Fast encoding of whole texts with a tokenizer of the ``tokenizers`` library.

Tokenizers of this kind split a text into words before they look for merges.
A space before a visible character always starts a new word, and letters never
share one with punctuation but for contractions. So texts are cut there, each
distinct piece is encoded once per Python worker, and its ids are remembered in
flat arrays that whole blocks of text are looked up in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from wardline.llm.words import ALPHANUMERIC, Block, byte_class, byte_hashes
from wardline.llm.worker import kept_for_stage

#: Pieces whose ids a Python worker remembers, in about 35 bytes each.
REMEMBERED = 1_500_000

_VISIBLE = ~byte_class("".join(map(chr, range(33))) + "\x7f", beyond_ascii=False)
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False  # first bytes of white space beyond ASCII, and of other characters
_VISIBLE_ASCII = _VISIBLE & (np.arange(256) < 128)
_PLAIN = ALPHANUMERIC & _VISIBLE_ASCII

Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def gathered(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``values[start[i]:start[i] + count[i]]`` for all i, one after another."""
    ends = np.cumsum(count)
    return values[np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]


class _Known:
    """Places of pieces in a flat array of ids, by the hash of the piece."""

    def __init__(self) -> None:
        self.keys, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return (self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)), at

    def add(self, keys: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.count = (np.insert(a, at, b) for a, b in ((self.keys, keys), (self.start, start), (self.count, count)))


class Memory:
    """Ids of distinct pieces of text; pieces not met before go through ``encode``.

    ``encode`` takes the bytes of pieces and returns all their ids and the
    number of ids of each. With ``fold``, ASCII case makes no difference to
    it. When ``limit`` pieces are remembered, all are forgotten and learnt anew.
    """

    def __init__(self, encode: Encode, fold: bool = False, limit: int = REMEMBERED):
        self._encode, self._fold, self._limit = encode, fold, limit
        self._forget()

    def _forget(self) -> None:
        self._old, self._recent = _Known(), _Known()  # few entries move when a block adds some
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        ids, count = self._encode(pieces)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(self._used // 2 + len(ids), np.uint32)])
        self._ids[self._used : self._used + len(ids)] = ids
        self._recent.add(keys, self._used + np.cumsum(count) - count, count)
        self._used += len(ids)

    def ids(self, block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of a block, and the number of ids of each."""
        keys, first, same = np.unique(byte_hashes(block, start, end, self._fold), return_index=True, return_inverse=True)
        if len(self._old.keys) + len(self._recent.keys) + len(keys) > self._limit:
            self._forget()
        new = np.flatnonzero(~self._old.find(keys)[0] & ~self._recent.find(keys)[0])
        if len(new):
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            data = block.data.tobytes()
            self._learn(keys[new], [data[a:b] for a, b in spans])
        where, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for part in (self._old, self._recent):
            known, at = part.find(keys)
            where[known], count[known] = part.start[at[known]], part.count[at[known]]
        if 8 * len(self._recent.keys) > len(self._old.keys):
            self._old.add(self._recent.keys, self._recent.start, self._recent.count)
            self._recent = _Known()
        return gathered(self._ids, where[same], count[same]), count[same]


def ids_by_text(block: Block, start: np.ndarray, ids: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces in order, with the bounds of each text among them."""
    ends = np.append(0, np.cumsum(count))
    return ids, ends[np.searchsorted(start, block.bounds)]


def cut_between_words(block: Block, marks: np.ndarray) -> np.ndarray:
    """Where pieces of the texts of a block start.

    Cuts lie before spaces that touch a visible character, and between ASCII
    letters or digits and the punctuation ``marks``, but not after an
    apostrophe. All other characters stay together.
    """
    data, bounds = block
    left, right = data[:-1], data[1:]
    cut = np.zeros(len(data), bool)
    space = (right == 32) & _VISIBLE_ASCII[left]
    space[:-1] |= (right[:-1] == 32) & _VISIBLE[data[2:]]
    cut[1:] = space | _PLAIN[left] & marks[right] | marks[left] & _PLAIN[right] & (left != 39)
    ends = bounds[1:][np.diff(bounds) > 0]  # a space that ends a text has nothing visible after it
    last = ends[ends > 1]
    last = last[(data[last - 1] == 32) & ~_VISIBLE_ASCII[data[last - 2]]] - 1
    cut[last] = False
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Ids of texts by a tokenizer file, without special tokens of its own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = "".join(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._marks = _VISIBLE_ASCII & ~_PLAIN & ~byte_class(added, beyond_ascii=False)  # added tokens stay whole
        normalizer = self._tokenizer.normalizer
        self._memory = Memory(self._encode, fold=normalizer is not None and normalizer.normalize_str("AZ") == "az")

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self._tokenizer.encode([p.decode() for p in pieces], is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the bounds of each text among them."""
        start = cut_between_words(block, self._marks)
        return ids_by_text(block, start, *self._memory.ids(block, start, np.append(start[1:], len(block.data))))


@kept_for_stage
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, which every node holds at ``path``."""
    return Encoder(path)


def closed(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids with id 0 after those of each text, and their new bounds."""
    return np.insert(ids, bounds[1:], 0), bounds + np.arange(len(bounds))
