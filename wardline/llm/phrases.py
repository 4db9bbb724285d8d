"""Phrases whose words stand together more often than apart, per language.

Every place in the corpus where a frequent pair of words starts is a suffix
pointer: the five words from there. Suffixes are dealt out in order of their
leading words, so that each task holds one range of phrases, and a three-way
quicksort over one word after another splits them into parts that share their
first words. The size of such a part is the count of the phrase; parts that
are too small are given up at once. Only phrases at the edge of a range lie in
more than one task; their sizes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.words import byte_class, counts, find_words, mixed, span_hashes, text_blocks
from wardline.sources.tables import saved

LONGEST = 5
NO_LANGUAGE = "und"
#: Bits of the filters for frequent words and pairs. The more are frequent, the more others pass and are sorted too.
FILTER_BITS = 1 << 24
#: Suffixes that a task sorts.
TASK_SUFFIXES = 250_000

_BREAKS = byte_class(".,;:!?\n\v\f\r", beyond_ascii=False)
_IN_WORD = ~(_BREAKS | byte_class(" \t", beyond_ascii=False))
_SUFFIX = [f"w{i}" for i in range(1, LONGEST + 1)]
_Batches = Iterator[pa.RecordBatch]


class _Coded(NamedTuple):
    """Words of some texts: their bytes, a key for each word of a language, and whether the next one follows in its piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    language: np.ndarray
    key: np.ndarray
    joined: np.ndarray


def _coded(batch: pa.RecordBatch) -> Iterator[_Coded]:
    """The words of texts (column 0) in their languages (column 1), block by block."""
    done, names = 0, np.array(batch.column(1).fill_null(NO_LANGUAGE).to_pylist(), object)
    code_of = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(names)}
    codes = np.array([code_of[x] for x in names], np.uint64)
    for block in text_blocks(batch.column(0)):
        words = find_words(block, _IN_WORD, fold=True)
        of_text = words.text + done
        done += block.n
        key = np.maximum(mixed(words.hash ^ codes[of_text]), np.uint64(1))  # 0 stands for no word
        joined = counts(_BREAKS[block.data], np.append(words.start, len(block.data))) == 0
        joined[:-1] &= words.text[1:] == words.text[:-1]
        joined[-1:] = False
        yield _Coded(block.data, words.start, words.end, names[of_text], key, joined)


def _pairs(words: _Coded) -> np.ndarray:
    """A key for each word and the next; 0 at the end of a piece."""
    first = np.flatnonzero(words.joined)
    out = np.zeros(len(words.key), np.uint64)
    out[first] = np.maximum(span_hashes(words.key, first, first + 2), np.uint64(1))
    return out


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(keys, return_counts=True)
    return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n), pa.nulls(len(n), pa.string())], ["key", "n", "language"])


def _count_words(batches: _Batches) -> _Batches:
    """How often each word stands in some texts, and under key 0 how many words each language has."""
    for batch in batches:
        for words in _coded(batch):
            yield _counted(words.key)
            names, n = np.unique(words.language.astype(str), return_counts=True)
            yield pa.record_batch([pa.array([0] * len(n), pa.int64()), pa.array(n), pa.array(names.tolist(), pa.string())], ["key", "n", "language"])


def _filter_of(keys: DataFrame) -> np.ndarray:
    """One bit for each remainder of a key, in at most ``FILTER_BITS`` bits for any number of keys."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bits = keys.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    rows = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[(keys & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _suffixes(words: _Coded, pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The words from each start of a frequent pair on, as far as pairs stay frequent; 0 fills the rows."""
    goes_on = (pairs != 0) & _passes(frequent, pairs)
    at = np.flatnonzero(goes_on)
    out = np.zeros((len(at), LONGEST), np.uint64)
    out[:, 0] = words.key[at]
    inside = np.ones(len(at), bool)
    for i in range(1, LONGEST):
        inside &= goes_on[np.minimum(at + i - 1, len(goes_on) - 1)]
        out[inside, i] = words.key[at[inside] + i]
    return out


def part_sizes(suffixes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Each run of two or more first words that ``least`` suffixes share, and the number of those.

    ``suffixes`` has one row each, standing for ``n`` equal ones. The first and the
    last suffix in order may have equals elsewhere, so their runs are given whatever their size.
    """
    if not len(suffixes):
        return
    order = np.lexsort(suffixes.T[::-1])[[0, -1]]
    edges = {tuple(suffixes[i, :k].tolist()) for i in order for k in range(2, LONGEST + 1) if suffixes[i, k - 1]}
    for edge in edges:
        yield edge, int(n[(suffixes[:, : len(edge)] == edge).all(axis=1)].sum())
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if n[pointers].sum() < least:
            continue
        word = suffixes[pointers, depth]
        pivot = word[len(word) // 2]
        parts += [(pointers[word < pivot], depth), (pointers[word > pivot], depth)]
        equal = pointers[word == pivot]
        size = int(n[equal].sum())
        if not pivot or size < least:
            continue
        run = tuple(suffixes[equal[0], : depth + 1].tolist())
        if depth and run not in edges:
            yield run, size
        if depth + 1 < LONGEST:
            parts.append((equal, depth + 1))


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How often words and phrases stand in ``docs``, if at least ``least`` times.

    Returns phrases (``words``, an array of word keys, and ``n``), the words that
    they consist of (``key, word, language``), and the number of all words of
    each language (``language, total``).
    """
    texts = docs.select("text", F.col("lang").cast("string"))
    context = docs.sparkSession.sparkContext
    schema = "key bigint, n bigint, language string"
    enough = F.col("n") >= least

    def frequent(rows: DataFrame, job: str) -> DataFrame:
        return saved(rows.groupBy("key", "language").agg(F.sum("n").alias("n")).where(enough | F.col("language").isNotNull()), job)

    words = frequent(texts.mapInArrow(_count_words, schema), "frequent-words")
    single = words.where("language IS NULL")
    known = context.broadcast(_filter_of(single))

    def count_pairs(batches: _Batches) -> _Batches:
        for batch in batches:
            for coded in _coded(batch):
                ok = _passes(known.value, coded.key)
                pairs = _pairs(coded)
                ok[:-1] &= ok[1:]
                yield _counted(pairs[ok & (pairs != 0)])

    common = context.broadcast(_filter_of(frequent(texts.mapInArrow(count_pairs, schema), "frequent-pairs")))

    def point(batches: _Batches) -> _Batches:
        for batch in batches:
            found, names = [np.zeros((0, LONGEST), np.uint64)], {}
            for coded in _coded(batch):
                found.append(_suffixes(coded, _pairs(coded), common.value))
                used, first = np.unique(coded.key, return_index=True)
                own = np.isin(used, found[-1])
                data = coded.data.tobytes()
                for key, i in zip(used[own].view(np.int64).tolist(), first[own].tolist(), strict=True):
                    if key not in names:
                        names[key] = data[coded.start[i] : coded.end[i]].lower().decode(), coded.language[i]
            rows = np.concatenate(found)
            ends = np.arange(0, rows.size + 1, LONGEST)
            _, first, n = np.unique(span_hashes(rows.ravel(), ends[:-1], ends[1:]), return_index=True, return_counts=True)
            none = pa.nulls(len(n), pa.string())
            yield pa.record_batch([*(pa.array(c.view(np.int64)) for c in rows[first].T.copy()), pa.array(n), none, none], [*_SUFFIX, "n", "word", "language"])
            rest = [pa.nulls(len(names), pa.int64())] * LONGEST
            columns = [pa.array([x[i] for x in names.values()], pa.string()) for i in range(2)]
            yield pa.record_batch([pa.array(list(names), pa.int64()), *rest, *columns], [*_SUFFIX, "n", "word", "language"])

    pointers = ", ".join(f"{w} bigint" for w in _SUFFIX)
    rows = saved(texts.mapInArrow(point, f"{pointers}, n bigint, word string, language string"), "suffixes")
    suffixes = rows.where("word IS NULL").select(*_SUFFIX, "n")

    def sort(batches: _Batches) -> _Batches:
        columns = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in [*_SUFFIX, "n"]])).columns
        held = [c.to_numpy() for c in columns]
        sizes = list(part_sizes(np.stack(held[:-1], axis=1), held[-1], least))
        yield pa.record_batch([pa.array([x for x, _ in sizes], pa.list_(pa.int64())), pa.array([n for _, n in sizes], pa.int64())], ["words", "n"])

    tasks = 1 + suffixes.count() // TASK_SUFFIXES
    parts = suffixes.repartitionByRange(tasks, *_SUFFIX).mapInArrow(sort, "words array<bigint>, n bigint")
    phrases = parts.groupBy("words").agg(F.sum("n").alias("n")).where(enough)
    names = rows.where("word IS NOT NULL").groupBy(F.col("w1").alias("key")).agg(F.min("word").alias("word"), F.min("language").alias("language"))
    totals = words.where("language IS NOT NULL").select("language", F.col("n").alias("total"))
    return single.select(F.array("key").alias("words"), "n").unionAll(phrases), names, totals


def _times(*factors: Column | int) -> Column:
    """An exact product of whole numbers, below 10^38."""
    out = F.lit(factors[0]).cast("decimal(20,0)")
    for factor in factors[1:]:
        out = (out * F.lit(factor).cast("decimal(20,0)")).cast("decimal(38,0)")
    return out


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words that most exceed chance, in each language.

    Texts (``text``; null ones are empty) are cut at ``.,;:!?`` and line ends into
    pieces and those at spaces and tabs into words, A-Z lower-cased. A null
    ``lang`` is ``und``. Phrases that stand at least ``least`` times, overlaps
    included, are cut in two wherever the score is lowest: with counts a of the
    phrase, l and r of its parts, and n words in the language, 1000 a n / (l r),
    rounded down. Phrases that always stand in the same longer one are dropped.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` phrases
    of each language; equal scores are ordered by count, then by phrase. Repeated
    rows count as often as they are there. Tables without frequent phrases give no rows.
    """
    counted, names, totals = count_phrases(docs, least)
    counted = saved(counted, "phrases")
    phrases = counted.where(F.size("words") > 1)

    longer = phrases.where(F.size("words") > 2).select("n", F.size("words").alias("size"), "words")
    within = F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)"))
    absorbed = longer.select(F.explode(within).alias("words"), "n").distinct()
    kept = phrases.join(absorbed, ["words", "n"], "left_anti")

    spelt = kept.select("words", "n", F.posexplode("words").alias("at", "key")).join(names, "key").groupBy("words", "n")
    spelt = spelt.agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"), F.min("language").alias("language"))
    phrase = F.array_join(F.transform("spelt", lambda x: x["word"]), " ")
    known = spelt.select("words", F.col("n").alias("a"), phrase.alias("phrase"), "language").join(totals, "language")

    cuts = known.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    cuts = cuts.join(counted.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counted.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumns({"over": _times(1000, F.col("a"), F.col("total")), "under": _times(F.col("l"), F.col("r"))})
    best = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("language", "words", "phrase", "a", "total").agg(best).select("*", "cut.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    rank = F.row_number()
    # the first of each share, then of those: a language may hold most phrases
    shares = scored.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64)))
    first = shares.withColumn("rank", rank.over(Window.partitionBy("language", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", rank.over(Window.partitionBy("language").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
