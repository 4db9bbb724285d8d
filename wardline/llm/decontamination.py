"""Benchmark passages in training documents.

The words of all benchmark items go into a suffix automaton, and documents
stream through it. A document word is hit if it lies in ten consecutive
words of an item, or in the whole of a shorter one. Runs of words that no item
has are passed over by their hashes before the automaton sees them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.automaton import ItemAutomaton
from wardline.llm.spans import merged_spans, replace_spans, with_text
from wardline.llm.words import ALPHANUMERIC, Block, Words, covered, find_words, per_text, text_blocks, windows, word_bounds
from wardline.sources.tables import workspace

PASSAGE_WORDS = 10
#: Most bytes of benchmark text in one automaton; a larger benchmark is matched in several passes.
SHARD_BYTES = 8_000_000
#: Documents with a larger share of hit words are dropped rather than cut.
MAX_COVERAGE = 0.5

_FIELDS = "n_words: bigint, spans: array<struct<start: int, end: int, first: int, last: int>>, items: array<bigint>"
_SPAN = pa.struct([(name, pa.int32()) for name in ("start", "end", "first", "last")])


class Passages(NamedTuple):
    """What a worker needs to find items: their automaton, and the hashes of their runs of ``size`` words."""

    automaton: ItemAutomaton
    size: int
    grams: np.ndarray


def item_passages(items: list[tuple[int | None, str]], passage: int) -> Passages:
    """Prepare ``(item_id, text)`` rows for matching; texts without words never match."""
    sequences, grams, done = [], [], 0
    parsed = [(b, find_words(b, ALPHANUMERIC, fold=True)) for b in text_blocks(pa.array([x[1] for x in items], pa.string()))]
    for block, words in parsed:
        bounds = word_bounds(words, block.n)
        sequences += [(items[done + i][0], words.hash[bounds[i] : bounds[i + 1]].tolist()) for i in range(block.n)]
        done += block.n
    size = min([3, passage, *(len(words) for _, words in sequences if words)])
    grams = np.unique(np.concatenate([windows(words, size)[1] for _, words in parsed]))
    return Passages(ItemAutomaton(sequences, passage), size, grams)


def _match(block: Block, items: Passages) -> dict[str, object]:
    words = find_words(block, ALPHANUMERIC, fold=True)
    hit = np.zeros(len(words.text), bool)
    found: list[set] = [set() for _ in range(block.n)]
    if len(items.grams):
        first, gram = windows(words, items.size)
        at = np.minimum(np.searchsorted(items.grams, gram), len(items.grams) - 1)
        known = covered(first[items.grams[at] == gram], items.size, len(words.text))
        change = np.diff(np.concatenate([[0], known.astype(np.int8), [0]]))
        for a, b in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist(), strict=True):
            for i, j, keys in items.automaton.passages(words.hash[a:b].tolist()):
                # a run may go on into the next text, a passage may not
                if words.text[a + i] == words.text[a + j - 1]:
                    hit[a + i : a + j] = True
                    found[words.text[a + i]] |= keys
    ids = pa.array([sorted(k for k in x if k is not None) for x in found], pa.list_(pa.int64()))
    return {"n_words": np.bincount(words.text, minlength=block.n), "spans": _runs(block, words, hit), "items": ids}


def _runs(block: Block, words: Words, hit: np.ndarray) -> pa.Array:
    """Runs of hit words of one text: their code points in it, and their place among its words."""
    joined = hit[1:] & hit[:-1] & (words.text[1:] == words.text[:-1])
    first = np.flatnonzero(hit & ~np.append(False, joined)[: len(hit)])
    last = np.flatnonzero(hit & ~np.append(joined, False)[: len(hit)])
    text = words.text[first]
    character = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    before, words_before = character[block.bounds[text]], word_bounds(words, block.n)[text]
    columns = [character[words.start[first]] - before, character[words.end[last]] - before, first - words_before, last + 1 - words_before]
    spans = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], fields=list(_SPAN))
    bounds = np.searchsorted(text, np.arange(block.n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), spans)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", passage: int = PASSAGE_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add what each document shares with the ``benchmark`` (``item_id, text``).

    New columns: ``n_words``; ``n_hit``, the words within shared passages;
    ``spans``, where these stand in the text; ``items``, the distinct ids of
    the items met, ascending. Null texts have no words, and items without
    an id count in the hits only. Columns of ``docs`` with the names of
    results are replaced.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "n_hit", "spans", "items")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_bytes
    for i in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == i).collect()  # about ``shard_bytes``
        prepared = spark.sparkContext.broadcast(item_passages([tuple(r) for r in rows], passage))
        out = out.withColumn(f"_found_{i}", per_text(lambda block, p=prepared: _match(block, p.value), _FIELDS, once=True)(text))
        if i + 1 < shards:  # so that a task holds one automaton at a time
            path = workspace(spark, "decontamination")
            out.write.parquet(path)
            out = spark.read.parquet(path)
    found = [F.col(f"_found_{i}") for i in range(shards)]
    spans = F.flatten(F.array(*[f["spans"] for f in found]))
    words = merged_spans(F.transform(spans, lambda s: F.struct(s["first"].alias("start"), s["last"].alias("end"))))
    return out.withColumns({
        "n_words": found[0]["n_words"],
        "n_hit": F.aggregate(words, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]),
        "spans": merged_spans(spans),
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found])))),
    }).drop(*[f"_found_{i}" for i in range(shards)])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages: cut out of the text, or the whole document dropped.

    A document goes if over ``max_coverage`` of its words are hit.
    ``n_chars``, if there, is brought up to date for texts that were cut.
    """
    marked = find_benchmark_passages(docs.withColumn("_text", F.col("text")), benchmark, "_text")
    kept = marked.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return with_text(kept, replace_spans(F.col("text"), F.col("spans")), F.size("spans") > 0).select(*docs.columns)
