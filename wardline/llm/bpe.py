"""Byte-level BPE encoding and decoding of whole texts.

A word's parts lie side by side in an array, next to the ranks of adjacent
parts. The pair of lowest rank is merged by deleting the boundary between its
parts, and the two ranks beside it are looked up again, until no pair has one.
Many words take each step at once, as rows of a matrix. Words found before are
remembered by each Python worker.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.llm.tokens import Memory, gathered, ids_by_text
from wardline.llm.words import Block, per_text
from wardline.llm.worker import kept_for_stage

#: Longer words are merged with a heap, since each scan of an array takes time in proportion to its length.
SHORT_WORD = 128
DECODED_AT_ONCE = 200_000
_NONE = np.int32(2**31 - 1)
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    text = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    out = np.full(len(text), _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            out[found.start() : found.end()] = kind
    return out


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that start at ``at``."""
    code = data[at].astype(np.int32)
    for first, mask, size in ((0xC0, 0x1F, 2), (0xE0, 0x0F, 3), (0xF0, 0x07, 4)):
        these = np.flatnonzero((data[at] >= first) & (data[at] < (first | mask) + 1))
        value = code[these] & mask
        for i in range(1, size):
            value = value << 6 | data[at[these] + i] & 0x3F
        code[these] = value
    return code


def split_words(block: Block, whole: list[tuple[int, int]] = ()) -> np.ndarray:
    """Where the words of the texts start, as a byte-level tokenizer splits them.

    A word is a run of letters, of numbers or of other characters, with one
    space before it if there is one; further white space is a word of its own,
    and so are ``'s 't 're 've 'm 'll 'd``. Byte spans in ``whole`` are one word
    each, and texts end beside them.
    """
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = _code_points(data, at)
    kind = _classes()[code]
    edges = np.searchsorted(at, np.concatenate([block.bounds[block.bounds < len(data)], [x for span in whole for x in span if x < len(data)]]).astype(np.int64))
    edge = np.zeros(len(at) + 3, bool)
    edge[edges] = edge[len(at) :] = True
    first = edge[: len(at)].copy()
    first[1:] |= kind[1:] != kind[:-1]

    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1 : len(at)])
    first[last_space] = True
    first[last_space + 1] = code[last_space] != 32

    quote = np.flatnonzero((code == 39) & first)
    after = np.append(code, [0, 0])
    after[np.flatnonzero(edge[: len(after)])] = 0  # the first character of a text never ends a contraction
    one, two = after[quote + 1], after[np.minimum(quote + 2, len(at))]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    for found, size in ((quote[short], 1), (quote[long], 2)):
        first[found + 1] = False
        rest = found + 1 + size
        first[rest[rest < len(at)]] = True
    for a, b in whole:
        i, j = np.searchsorted(at, (a, b))
        first[i + 1 : j] = False
    return at[first]


class BytePairs:
    """A byte-level BPE vocabulary, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}
        # in these files printable bytes stand for themselves, all others for characters from U+0100 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = model["vocab"]
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        listed = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self._bytes = np.frombuffer(b"".join(listed), np.uint8)
        self._size = np.array([len(t) for t in listed], np.int64)
        self._start = np.cumsum(self._size) - self._size
        self._of_byte = np.full(256, -1, np.int64)
        for char, byte in byte_of.items():
            self._of_byte[byte] = ids.get(char, -1)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._added = {t.encode(): i for t, i in added.items()}
        self._find_added = re.compile(b"|".join(re.escape(t) for t in sorted(self._added, key=len, reverse=True)) or b"(?!)")
        self._memory = Memory(self._encode_words)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of adjacent parts; part -1 stands for the end of a word."""
        keys = left << 32 | right & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0), self._order[at], _NONE)

    def _merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts of words, one word per row; -1 fills the rows."""
        out = np.full(parts.shape, -1, np.int64)
        word = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(word):
            width = parts.shape[1]
            row = np.arange(len(word))
            lowest = ranks.argmin(axis=1) if width > 1 else np.zeros(len(word), np.int64)
            rank = ranks[row, lowest] if width > 1 else np.full(len(word), _NONE)
            done = rank == _NONE
            if done.any():
                out[word[done], :width] = parts[done]
                word, parts, ranks, lowest, rank = (x[~done] for x in (word, parts, ranks, lowest, rank))
                row = np.arange(len(word))
                if not len(word):
                    break
            parts[row, lowest] = self._merged[rank]
            keep = np.ones(parts.shape, bool)
            keep[row, lowest + 1] = False
            parts = parts[keep].reshape(len(word), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[row, lowest] = False
            ranks = ranks[keep].reshape(len(word), width - 2)
            for beside in (lowest - 1, lowest):
                inside = np.flatnonzero((beside >= 0) & (beside < width - 2))
                i, j = row[inside], beside[inside]
                ranks[i, j] = self._ranks(parts[i, j], parts[i, j + 1])
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """Merge the parts of one long word, its pairs in a heap."""
        parts = self._of_byte[np.frombuffer(word, np.uint8)]
        ranks = self._ranks(parts[:-1], parts[1:])
        heap = [(r, i, i + 1) for i, r in enumerate(ranks.tolist()) if r != _NONE]
        heapq.heapify(heap)
        part, merged = parts.tolist(), self._merged
        before, after = list(range(-1, len(part) - 1)), [*range(1, len(part)), -1]
        rank_of = {(part[i], part[j]): r for r, i, j in heap}

        def push(i: int, j: int) -> None:
            if i >= 0 and j >= 0:
                pair = part[i], part[j]
                if pair not in rank_of:
                    rank_of[pair] = int(self._ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                if rank_of[pair] != _NONE:
                    heapq.heappush(heap, (rank_of[pair], i, j))

        while heap:
            rank, i, j = heapq.heappop(heap)
            if part[i] < 0 or after[i] != j or rank_of.get((part[i], part[j])) != rank:
                continue  # one of the parts has been merged since
            part[i], part[j], after[i] = int(merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            push(before[i], i)
            push(i, after[i])
        return [p for p in part if p >= 0]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words and the number of ids of each."""
        added = [self._added.get(w, -1) for w in words]
        size = np.array([0 if i >= 0 else len(w) for w, i in zip(words, added, strict=True)])
        single = np.flatnonzero((size == 0) | (size > SHORT_WORD))
        found = [np.array([added[i]] if added[i] >= 0 else self._merge_long(words[i]), np.int64) for i in single.tolist()]
        order, count = [single], [np.array([len(x) for x in found], np.int64)]
        width = 4
        while width <= SHORT_WORD:
            group = np.flatnonzero((size > (width // 2 if width > 4 else 0)) & (size <= width))
            if len(group):
                inside = np.arange(width) < size[group][:, None]
                parts = np.full(inside.shape, -1, np.int64)
                parts[inside] = self._of_byte[np.frombuffer(b"".join([words[i] for i in group.tolist()]), np.uint8)]
                merged = self._merge_short(parts)
                found.append(merged[merged >= 0])
                order.append(group)
                count.append((merged >= 0).sum(axis=1))
            width *= 2
        ids, counts, back = np.concatenate(found), np.concatenate(count), np.argsort(np.concatenate(order))
        return gathered(ids, (np.cumsum(counts) - counts)[back], counts[back]), counts[back]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the bounds of each text among them."""
        whole = []
        if self._find_added.search(block.data):
            for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                whole += [(a + m.start(), a + m.end()) for m in self._find_added.finditer(block.data[a:b])]
        start = split_words(block, whole)
        return ids_by_text(block, start, *self._memory.ids(block, start, np.append(start[1:], len(block.data))))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""
        known = (ids >= 0) & (ids < len(self._size))
        own = np.where(known, ids, 0)
        size = np.where(known, self._size[own], 0)
        data = gathered(self._bytes, self._start[own], size).tobytes()
        ends = np.append(0, np.cumsum(size))[bounds].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@kept_for_stage
def byte_pairs(path: str) -> BytePairs:
    """The worker's vocabulary of a tokenizer file, which every node holds at ``path``."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text as an array column ``ids``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every node.
    Its added tokens are recognised in texts; none are put around them. Null
    and empty texts have no ids. A column with the name of the result is
    replaced; rows and all other columns stay as they are.
    """

    def encode(block: Block) -> dict[str, object]:
        return {"ids": _lists(*byte_pairs(tokenizer).encode(block))}

    return docs.withColumn(ids, per_text(encode, "ids: array<int>")(text)["ids"])


def _lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))


def round_trips(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add the ``ids`` of every text and the text ``decoded`` from them, in one pass of a Python worker.

    Gives what ``encode_texts`` and then ``decode_ids`` give.
    """

    def both(block: Block) -> dict[str, object]:
        ids, bounds = byte_pairs(tokenizer).encode(block)
        return {"ids": _lists(ids, bounds), "decoded": pa.array(byte_pairs(tokenizer).decode(ids, bounds), pa.string())}

    found = docs.withColumn("decoded", per_text(both, "ids: array<int>, decoded: string")(text))
    return found.withColumns({"ids": F.col("decoded.ids"), "decoded": F.col("decoded.decoded")})


def decode_ids(tokens: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array column of token ids stands for; null arrays give an empty text.

    Null ids and ids beyond the vocabulary stand for nothing, and bytes that
    do not form UTF-8 characters become U+FFFD. Special tokens are kept.
    """

    def decode(lists: pa.Array) -> pa.Array:
        bounds, values, parts, first = lists.offsets.to_numpy(), lists.values, [pa.array([], pa.string())], 0
        while first < len(lists):  # some lists at once, so that memory depends on the longest only
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + DECODED_AT_ONCE, "right")) - 1)
            own = values[bounds[first] : bounds[last]].fill_null(-1).to_numpy(zero_copy_only=False)
            parts.append(pa.array(byte_pairs(tokenizer).decode(own, bounds[first : last + 1] - bounds[first]), pa.string()))
            first = last
        return pa.concat_arrays(parts)

    # an expression of Spark between two Python functions keeps it from running the first once for each use
    own = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    return tokens.withColumn(text, F.arrow_udf(decode, StringType())(own))
