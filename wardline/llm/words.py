"""Words, lines and windows of many texts at once, as NumPy arrays.

Texts arrive in Arrow batches; their UTF-8 bytes are scanned in blocks of
half a megabyte, so memory depends on the block and the longest text, not on
the batch. Word classes are given by byte: every non-ASCII byte belongs to a
letter or symbol beyond ASCII, so byte classes find the same words as
patterns over characters whose class boundaries are ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.worker import forget_earlier_stages

BLOCK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Block(NamedTuple):
    """UTF-8 bytes of some consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of a block in order: byte span, index of their text and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def byte_class(characters: str, beyond_ascii: bool = True) -> np.ndarray:
    """Which of the 256 byte values belong to a class of ASCII characters."""
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    out[128:] = beyond_ascii
    return out


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class(" \t\n\v\f\r", beyond_ascii=False)
#: ASCII letters and digits, and all characters beyond ASCII.
ALPHANUMERIC = byte_class("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


@lru_cache
def _codes(fold: bool) -> np.ndarray:
    """A random 64-bit value for each byte value; with ``fold``, A-Z count as a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers_upto(1 << max(16, (n - 1).bit_length()))
    return up[:n], down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit values spread over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal spans hash alike wherever they stand."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def byte_hashes(block: Block, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash of the bytes of each span; with ``fold``, ASCII case makes no difference."""
    return span_hashes(_codes(fold)[block.data], start, end)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Consecutive texts in blocks of about ``limit`` bytes; null texts are empty.

    Memory that is left of earlier stages, and what Arrow keeps of earlier batches, goes back to the system first.
    """
    forget_earlier_stages()
    pa.default_memory_pool().release_unused()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    if not len(texts):
        yield Block(data[:0], np.zeros(1, np.int64))
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Block(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.float64 if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def find_words(block: Block, is_word: np.ndarray, fold: bool = False) -> Words:
    """Maximal runs of word bytes; with ``fold``, words that differ in ASCII case hash alike."""
    inside = is_word[block.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.repeat(np.arange(block.n), np.diff(np.searchsorted(start, block.bounds)))
    return Words(start, end, text, byte_hashes(block, start, end, fold))


def word_bounds(words: Words, n_texts: int) -> np.ndarray:
    """Index of the first word of each text, and the number of all words."""
    return np.searchsorted(words.text, np.arange(n_texts + 1))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``n`` consecutive words of one text."""
    if len(words.text) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.text[: len(words.text) - n + 1] == words.text[n - 1 :])
    return first, span_hashes(words.hash, first, first + n)


def covered(first: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any span ``[first, first + length)``."""
    step = np.zeros(total + 1, np.int64)
    np.add.at(step, first, 1)
    np.add.at(step, first + length, -1)
    return np.cumsum(step[:-1]) > 0


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys found more than once, and of those all but each key's first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = order[1:][same]
    return np.union1d(order[:-1][same], later), later


def per_text(compute: Callable[[Block], dict[str, object]], schema: str, once: bool = False) -> Callable[[str], Column]:
    """A column function that gives each text a struct of ``schema``.

    ``compute`` takes a block and returns one array (NumPy or Arrow) per field.
    With ``once``, Spark does not compute it a second time for a filter on the result.
    """

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            fields = {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in compute(block).items()}
            parts.append(pa.StructArray.from_arrays(list(fields.values()), list(fields)))
        return pa.concat_arrays(parts)

    found = F.arrow_udf(run, f"struct<{schema}>")
    return found.asNondeterministic() if once else found
