"""Near-duplicate documents by weighted MinHash signatures and exact verification.

A text is the multiset of its runs of five words. Every distinct run starts
Poisson processes over its count, split into ranges that double in size, and
each slot of the signature keeps the earliest point that falls to it; two texts
agree in a slot with the probability of their weighted Jaccard similarity.
Texts that agree in a whole band of slots become candidates, and the overlap
of their multisets decides. Groups are the connected components of the
links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wardline.llm.words import NOT_SPACE, Block, find_words, mixed, per_text, span_hashes, text_blocks, windows, word_bounds
from wardline.operators.components import components
from wardline.operators.prefilter import likely_in
from wardline.sources.tables import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with a similarity of 0.8 miss each other in all bands once in 150,000 times.
BANDS, BAND_SLOTS = 30, 5
SLOTS = BANDS * BAND_SLOTS
#: Pairs whose signatures agree less than this far below the threshold aren't compared (five standard deviations).
MARGIN = 0.165
#: Most members of a band, and about the most bytes of their texts, in one block; larger bands are compared block by block.
BLOCK_MEMBERS, BLOCK_TEXT = 1000, 8_000_000

#: Points of all processes that are drawn together; bounds the memory of a task.
POINTS_AT_ONCE = 300_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, hash and count. Shorter texts are one shingle, those without words none."""
    words = find_words(block, NOT_SPACE)
    first, key = windows(words, SHINGLE_WORDS)
    bounds = word_bounds(words, block.n)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS))
    text = np.concatenate([words.text[first], short])
    key = np.concatenate([key, span_hashes(words.hash, bounds[short], bounds[short + 1])])
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    start = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[: len(text)])
    return text[start], key[start], np.diff(np.append(start, len(text)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(11)) * 2.0**-53


def earliest_points(text: np.ndarray, key: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """The time of the earliest point in each slot, for ``n`` texts; infinite for texts without shingles."""
    parts, low, high = [], 0, 1
    while (own := np.flatnonzero(count > low)).size:
        share = np.minimum(1.0, (count[own] - low) / (high - low))
        parts.append((text[own], mixed(key[own] + np.uint64(high)), np.full(len(own), float(high - low)), share))
        low, high = high, 2 * high
    earliest = np.full((n, SLOTS), np.inf)
    if not parts:
        return earliest
    text, seed, rate, share = (np.concatenate(x) for x in zip(*parts, strict=True))
    time, done = np.zeros(len(text)), 0
    while len(text):
        points = min(64, max(1, POINTS_AT_ONCE // len(text))) if done else 1
        number = np.arange(done + 1, done + points + 1, dtype=np.uint64) * _GOLDEN
        bits = mixed(seed[:, None] + number)
        gaps = -np.log1p(-_uniform(bits)) / rate[:, None]
        times = np.cumsum(np.column_stack([time, gaps]), axis=1)[:, 1:]  # one by one, so the same for any number of points
        more = mixed(bits)
        # of a range that the count only partly fills, the points beyond the count don't exist
        real = _uniform(mixed(more)) < share[:, None]
        slot = text[:, None] * SLOTS + (more % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), slot[real], times[real])
        # a process is over once its next points are later than all that its text has kept
        on = times[:, -1] < earliest.max(axis=1)[text]
        text, seed, rate, share, time = text[on], seed[on], rate[on], share[on], times[on, -1]
        done += points
    return earliest


def _signatures(block: Block) -> dict[str, pa.Array]:
    text, key, count = shingles(block)
    earliest = earliest_points(text, key, count, block.n)
    # the last bits of a logarithm may differ between processors
    slots = mixed(earliest.view(np.uint64) >> np.uint64(20)).astype("<u2")
    empty = np.isinf(earliest[:, 0])
    bounds = np.searchsorted(text, np.arange(block.n + 1))
    sums = [np.append(np.uint64(0), np.cumsum(mixed(key ^ salt) * count.astype(np.uint64))) for salt in (np.uint64(1), _GOLDEN)]
    digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
    as_bytes = lambda rows: pa.array([None if e else r.tobytes() for e, r in zip(empty, rows, strict=True)], pa.binary())
    return {"digest": as_bytes(digest), "signature": as_bytes(slots)}


def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal slots of two columns of signatures."""
    slots = lambda x: np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, SLOTS)
    return pa.array((slots(a) == slots(b)).mean(axis=1) if len(a) else np.zeros(0))


def _all_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``shingles`` of any number of texts, found block by block."""
    parts, first = [], 0
    for block in text_blocks(texts):
        text, key, count = shingles(block)
        parts.append((text + first, key, count))
        first += block.n
    text, key, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    return text, key, count


def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two columns of texts by their shingles; 0 if neither has any."""
    out = [np.zeros(0)]
    step = 256
    for i in range(0, len(a), step):
        both = pa.concat_arrays([a[i : i + step], b[i : i + step]])
        n = len(both) // 2
        text, key, count = _all_shingles(both)
        total = np.bincount(text % n, weights=count, minlength=n)
        pair, other = text % n, text >= n
        order = np.lexsort((other, key, pair))
        pair, key, count, other = pair[order], key[order], count[order], other[order]
        met = np.flatnonzero((pair[1:] == pair[:-1]) & (key[1:] == key[:-1]) & other[1:] & ~other[:-1])
        shared = np.bincount(pair[met], weights=np.minimum(count[met], count[met + 1]), minlength=n)
        out.append(shared / np.maximum(1, total - shared))
    return pa.array(np.concatenate(out))


def _side(texts: DataFrame, name: str, column: str) -> DataFrame:
    return texts.select(F.col("row").alias(name), F.col(column).alias(f"{column}_{name}"))


def _likely(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs ``a, b`` of rows whose signatures don't rule out a link."""
    alike = F.arrow_udf(agreement, DoubleType())("signature_a", "signature_b") >= least - MARGIN
    return pairs.join(_side(texts, "a", "signature"), "a").join(_side(texts, "b", "signature"), "b").where(alike).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs ``a, b`` of rows whose texts are similar enough."""
    both = saved(pairs, "candidates").join(_side(texts, "a", "text"), "a").join(_side(texts, "b", "text"), "b")
    return both.where(F.arrow_udf(similarity, DoubleType())("text_a", "text_b") >= least).select("a", "b")


def _close(members: pa.Table, group: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each member of a block, those of the other block (or the same) whose signature is close and ``group`` another.

    A pair that shares several bands comes up in the first of them only.
    ``group`` may change between steps.
    """
    low, high = members["low"][0].as_py(), members["high"][0].as_py()
    block, row = members["block"].to_numpy(), members["row"].to_numpy()
    slots = np.frombuffer(b"".join(members["signature"].to_pylist()), "<u2").reshape(-1, SLOTS)
    in_band = lambda same: same.reshape(-1, BANDS, BAND_SLOTS).all(axis=2)
    band = in_band(slots == slots[0]).all(axis=0).argmax()
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for i in one:
        apart = other[(group[other] != group[i]) & ((low != high) | (row[other] > row[i]))]
        same = slots[apart] == slots[i]
        near = same.mean(axis=1) >= least - MARGIN
        yield i, apart[near][in_band(same[near]).argmax(axis=1) == band]


def _close_members(members: pa.Table, least: float) -> pa.Table:
    """Those members that are close to another one of a different group."""
    kept = np.zeros(len(members), bool)
    for i, near in _close(members, members["group"].to_numpy(), least):
        kept[near] = True
        kept[i] |= len(near) > 0
    return members.filter(pa.array(kept)).drop_columns("signature")


def _links_between(members: pa.Table, least: float) -> pa.Table:
    """One link ``a, b`` of similar texts for each two groups that it joins."""
    row, group = members["row"].to_numpy(), members["group"].to_numpy().copy()
    text, key, count = _all_shingles(members["text"].combine_chunks())
    bounds = np.searchsorted(text, np.arange(len(members) + 1))
    total = np.bincount(text, weights=count, minlength=len(members))
    found = []
    for i, near in _close(members, group, least):
        if not len(near):
            continue
        own, own_count = key[bounds[i] : bounds[i + 1]], count[bounds[i] : bounds[i + 1]]
        length = bounds[near + 1] - bounds[near]
        theirs = np.arange(length.sum()) + np.repeat(bounds[near] - np.cumsum(length) + length, length)
        at = np.minimum(np.searchsorted(own, key[theirs]), len(own) - 1)
        both = np.where(own[at] == key[theirs], np.minimum(own_count[at], count[theirs]), 0)
        shared = np.bincount(np.repeat(np.arange(len(near)), length), weights=both, minlength=len(near))
        for j in near[shared / (total[i] + total[near] - shared) >= least]:
            if group[j] != group[i]:
                found.append((row[i], row[j]))
                group[group == group[j]] = group[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _groups(distinct: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """``id, root`` for distinct texts (``row, bytes, signature``) that are linked to a smaller row.

    The texts themselves are looked up in ``rows`` (``row, text, signature``).
    """
    keys = [F.xxhash64(F.lit(i), F.substring("signature", 2 * BAND_SLOTS * i + 1, 2 * BAND_SLOTS)) for i in range(BANDS)]
    bands = distinct.select("row", "bytes", F.explode(F.array(*keys)).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).where("n > 1")
    members = saved(bands.drop("bytes").join(shared, "band"), "bands")
    company = members.groupBy("row").agg(F.sum("n").alias("company"))
    # most texts share no band with another one and stay where they are
    texts = saved(likely_in(rows, company, "row").join(company, "row"), "candidates")
    none = texts.select(F.col("row").alias("a"), F.col("row").alias("b")).limit(0)
    links, groups = none, none.toDF("id", "root")

    def apart(members: DataFrame) -> DataFrame:
        """Members of the bands that still hold several groups, with their group."""
        own = members.join(groups.withColumnRenamed("id", "row"), "row", "left").withColumn("group", F.coalesce("root", "row")).drop("root")
        several = own.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        return own.join(several.select("band"), "band")

    # Stars first: all members of a band against one, which joins large groups without all of their pairs.
    # The first time it is the member with most company, mostly the text that others were copied from.
    members = saved(members.join(company, "row"), "bands")
    attempt = found = 0
    while True:
        own = apart(members)
        order = F.struct(F.lit(0) if attempt else -F.col("company"), F.xxhash64("row", F.lit(attempt)), F.struct("row", "group").alias("centre"))
        star = own.join(own.groupBy("band").agg(F.min(order).alias("first")).select("band", "first.centre"), "band").where("group != centre.group")
        pairs = star.select(F.least("row", "centre.row").alias("a"), F.greatest("row", "centre.row").alias("b")).distinct()
        new = saved(_linked(_likely(pairs, texts, least), texts, least), "links")
        n = new.count()
        if n:
            links = links.unionAll(new)
            groups = components(links)
        attempt, found = attempt + 1, found + n
        if n <= 0.1 * found:
            break

    # Then the members of different groups against one another; in bands of two the star has done that.
    # Pairs stay inside the tasks, which first find the members whose texts are needed and then the links.
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("bytes") / BLOCK_TEXT))
    own = apart(members.where("n > 2")).join(texts.select("row", "signature"), "row").withColumn("block", F.pmod(F.xxhash64("row"), blocks))
    cells = own.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "row", "group", "signature"
    )
    close = cells.groupBy("band", "low", "high").applyInArrow(lambda members: _close_members(members, least), cells.drop("signature").schema)
    close = saved(close, "close").join(texts.select("row", "signature", "text"), "row")
    new = close.groupBy("band", "low", "high").applyInArrow(lambda members: _links_between(members, least), "a bigint, b bigint")
    new = saved(new.distinct(), "links")
    return groups if new.isEmpty() else components(links.unionAll(new))


def group_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Add ``group_id`` and ``first_of_group`` to ``docs`` (with ``doc_id`` and ``text``).

    Documents are in one group if a chain of links with a similarity of
    ``least`` or more joins them. ``group_id`` is the smallest ``doc_id`` of
    the group, and its first row with that id is marked. Null texts and those
    without words are groups of their own. Rows without an id come last in
    their group. Columns with these names are replaced.
    """
    docs = docs.drop("group_id", "first_of_group")
    signed = docs.withColumn("_signed", per_text(_signatures, "digest: binary, signature: binary")("text"))
    rows = saved(signed.withColumn("_row", F.monotonically_increasing_id()), "signatures")
    texts = rows.select(F.col("_row").alias("row"), "text", "_signed.signature")
    own = F.struct(F.col("_row").alias("row"), F.octet_length("text").alias("bytes"), "_signed.signature")
    first = rows.where("_signed.digest is not null").groupBy("_signed.digest").agg(F.min(own).alias("first"))
    distinct = saved(first.select("digest", "first.*"), "distinct")
    groups = _groups(distinct, texts, least)

    ids = rows.select("_row", "doc_id", "_signed.digest").join(distinct.select("digest", "row"), "digest", "left")
    ids = ids.join(groups.withColumnRenamed("id", "row"), "row", "left").select("_row", "doc_id", F.coalesce("root", "row", "_row").alias("root"))
    ids = saved(ids, "groups")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col("_row").alias("row"))
    first = ids.groupBy("root").agg(F.min(order).alias("first"))
    marks = ids.join(first, "root").select("_row", F.col("first.doc_id").alias("group_id"), (F.col("first.row") == F.col("_row")).alias("first_of_group"))
    return rows.join(marks, "_row").select(*docs.columns, "group_id", "first_of_group")


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``."""
    return group_near_duplicates(docs, least).where("first_of_group").select(*docs.columns)
