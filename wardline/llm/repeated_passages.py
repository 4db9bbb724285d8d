"""Removal of long passages that earlier documents already have.

A window of 50 words is removed if it also stands in a document with a smaller
id. Each window has an anchor, the run of 12 words in it with the smallest
hash, so equal windows have equal anchors, and consecutive windows mostly share
one. Windows around an anchor that several documents have are gathered by
anchor. There, in the order of document ids, each stretch of text streams
through a suffix automaton of the earlier ones, and is removed where the
matching length reaches the window. All documents serve as reference, which
has no size bound; so the automata are not broadcast, but built where the
stretches of their anchors meet. Where too many meet for one automaton, the
earliest document of each window is found by the window's hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.automaton import SuffixAutomaton
from wardline.llm.spans import merged_spans
from wardline.llm.words import NOT_SPACE, Block, find_words, per_text, span_hashes, text_blocks, windows, word_bounds
from wardline.sources.tables import discard, saved

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
#: Most distinct stretches in one automaton; those of a more frequent anchor are compared by the hashes of their windows.
AUTOMATON_STRETCHES = 4000

_SPANS = "array<struct<first: int, last: int>>"
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])


def stretches(block: Block, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first word in it, number of words, hash of the anchor, hash of all words."""
    words = find_words(block, NOT_SPACE)
    first, _ = windows(words, window)
    if not len(first):
        return (first,) * 3 + (first.astype(np.uint64),) * 2
    at = np.arange(len(words.hash) - anchor + 1)
    runs = span_hashes(words.hash, at, at + anchor)
    smallest = np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1)[first].argmin(axis=1) + first
    new = np.append(True, (smallest[1:] != smallest[:-1]) | (np.diff(first) != 1) | (words.text[first[1:]] != words.text[first[:-1]]))
    start = np.flatnonzero(new)
    begin, end = first[start], first[np.append(start[1:], len(first)) - 1] + window
    text = words.text[begin]
    return text, begin - word_bounds(words, block.n)[text], end - begin, runs[smallest[start]], span_hashes(words.hash, begin, end)


def _stretch_lists(block: Block, window: int) -> dict[str, pa.Array]:
    text, first, size, anchor, content = stretches(block, window)
    columns = [pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
    bounds = np.searchsorted(text, np.arange(block.n + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays(columns, ["first", "size", "anchor", "content"])
    return {"stretches": pa.ListArray.from_arrays(pa.array(bounds), rows)}


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, dict, np.ndarray]]]:
    """For each block of texts: the documents, their listed stretches and the hashes of the words in these."""
    for batch in batches:
        done = 0
        for block in text_blocks(batch.column(1)):
            words = find_words(block, NOT_SPACE)
            begin = word_bounds(words, block.n)
            rows = zip(begin[:-1], *[batch.column(c).slice(done, block.n).to_pylist() for c in (0, 2)], strict=True)
            yield [(doc_id, s, words.hash[a + s["first"] : a + s["first"] + s["size"]]) for a, doc_id, listed in rows for s in listed]
            done += block.n


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Listed stretches with the hashes of their words."""
    for found in _wanted(batches):
        columns = list(zip(*[(s["anchor"], doc_id, s["content"], own.tobytes()) for doc_id, s, own in found], strict=True)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "doc_id", "content", "words"])


def _with_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of listed stretches: where they start in the stretch, and the hash of their words."""
    for found in filter(None, _wanted(batches)):
        at = [np.arange(len(own) - window + 1) for *_, own in found]
        hashes = np.concatenate([span_hashes(own, a, a + window) for (*_, own), a in zip(found, at, strict=True)])
        of = np.array([(s["anchor"], doc_id, s["content"]) for doc_id, s, _ in found], np.int64).repeat([len(a) for a in at], axis=0)
        columns = [*of.T, np.concatenate(at).astype(np.int32), hashes.view(np.int64)]
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], ["anchor", "doc_id", "content", "at", "hash"])


def earlier_spans(automaton: SuffixAutomaton, words: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal spans of words that lie in windows the automaton has."""
    spans: list[tuple[int, int]] = []
    for i, (_, length) in enumerate(automaton.match(words)):
        if length >= window:
            first = i + 1 - window
            if spans and spans[-1][1] >= first:
                first = spans.pop()[0]
            spans.append((first, i + 1))
    return spans


def _match_stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For stretches in order of anchor and document: the spans that earlier documents have."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    names = ["anchor", "content", "spans"]
    for anchor, group in groupby(rows, key=lambda r: r[0]):
        automaton, found = SuffixAutomaton(), []
        for _, own in groupby(group, key=lambda r: r[1]):
            sequences = [(content, np.frombuffer(words, np.uint64).tolist()) for *_, content, words in own]
            for content, words in sequences:
                if spans := earlier_spans(automaton, words, window):
                    found.append((anchor, content, [{"first": a, "last": b} for a, b in spans]))
            for _, words in sequences:
                automaton.add(words)
        if found:
            kinds = [pa.int64(), pa.int64(), pa.list_(_SPAN)]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)


def _match_windows(windows: DataFrame, window: int) -> DataFrame:
    """The same for stretches given by their windows. A window that many documents have is one row once its earliest document is known."""
    earliest = windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = windows.join(earliest.select("anchor", "hash", "low"), ["anchor", "hash"]).where("doc_id > low")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + window).alias("end"))
    spans = F.transform(merged_spans(F.col("all")), lambda s: F.struct(s["start"].alias("first"), s["end"].alias("last")))
    return repeated.groupBy("anchor", "content").agg(F.collect_list(span).alias("all")).select("anchor", "content", spans.alias("spans"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Number of words, number of those within spans, and the others joined by single spaces."""
    out = []
    for text, marked in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = (text or "").encode().split()
        keep = np.ones(len(words), bool)
        for s in marked or ():
            keep[s["first"] : s["last"]] = False
        kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the words left of ``text``, to ``docs``.

    Words are parted by ASCII white space and joined by single spaces. All
    windows are judged on the texts as given. Rows without an id or a text
    lose nothing and take nothing from others, as do rows with the same id.
    Columns with these names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("copy"), "text")
    listed = per_text(lambda block: _stretch_lists(block, window), "stretches: array<struct<first: int, size: int, anchor: bigint, content: bigint>>")
    found = saved(texts.select("doc_id", "copy", F.inline(listed("text")["stretches"])), "stretches")
    several = found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    shared = saved(found.join(several, "anchor"), "stretches")
    discard(found)

    # equal stretches count once, for the earliest document that has them
    place = F.struct("doc_id", "copy", "first", "size")
    distinct = saved(shared.groupBy("anchor", "content").agg(F.min(place).alias("place")), "stretches")
    met = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = saved(distinct.join(met, "anchor"), "stretches")

    def read(wanted: DataFrame, reader: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
        own = wanted.groupBy("place.doc_id", "place.copy").agg(F.collect_list(F.struct("anchor", "content", "place.first", "place.size")).alias("wanted"))
        return texts.join(own, ["doc_id", "copy"]).select("doc_id", "text", "wanted").mapInArrow(reader, columns)

    words = read(wanted.where(F.col("n") <= AUTOMATON_STRETCHES), _with_words, "anchor bigint, doc_id bigint, content bigint, words binary")
    ordered = words.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    matched = saved(ordered.mapInArrow(lambda b: _match_stretches(b, window), f"anchor bigint, content bigint, spans {_SPANS}"), "spans")
    frequent = wanted.where(F.col("n") > AUTOMATON_STRETCHES)
    if not frequent.isEmpty():
        columns = "anchor bigint, doc_id bigint, content bigint, at int, hash bigint"
        matched = matched.unionAll(_match_windows(saved(read(frequent, lambda b: _with_windows(b, window), columns), "windows"), window))

    # later documents lose the whole stretch, the earliest one what still earlier documents have of it
    owned = shared.join(distinct.select("anchor", "content", F.col("place.doc_id").alias("owner")), ["anchor", "content"])
    whole = owned.where("doc_id > owner").select("doc_id", "copy", "first", (F.col("first") + F.col("size")).alias("last"))
    some = owned.where("doc_id = owner").join(matched, ["anchor", "content"]).select("doc_id", "copy", F.col("first").alias("at"), F.inline("spans"))
    some = some.select("doc_id", "copy", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"))
    spans = whole.unionAll(some).groupBy("doc_id", "copy").agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    marked = docs.withColumn("_copy", F.xxhash64("text")).join(
        spans.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_of"), "_spans"), F.expr("doc_id = _id AND _copy = _of"), "left"
    )
    result = F.arrow_udf(_cut, "struct<n_words: bigint, n_removed: bigint, kept: string>")("text", "_spans")
    return marked.withColumn("_cut", result).select(*docs.columns, "_cut.*")
