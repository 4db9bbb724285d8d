"""Packing of documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of the squared document lengths). Documents of one length are
interchangeable, so the plan is made over the histogram of lengths, which has
at most as many rows as a sequence has tokens, and holds for any number of
documents. Sequences that are filled alike are one entry of the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tokens import closed, encoder
from wardline.llm.words import text_blocks
from wardline.sources.tables import saved, workspace

SEQUENCE_TOKENS = 2048


class Capacity(NamedTuple):
    """What a sequence holds at most; by default only tokens bind."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2


class Runs(NamedTuple):
    """Places for pieces of one length: piece k (from ``rank``) goes to sequence ``sequence + k - rank``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_sequences(
    histogram: dict[int, int], capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1, 0.01, 0.01), rule: str = "norm"
) -> Runs:
    """Assign all pieces, longest first, each to the open sequence that it fits best.

    A piece goes where every residual capacity admits it and, by ``rule``,
    the weighted residual left over has the smallest ``norm``, or the
    weighted ``dot`` product of piece and residual is largest. Only if none
    admits it, a new sequence opens. A piece beyond a capacity on its own
    is an error.
    """
    full = np.array(capacity, float)
    scale = np.array(weights) / full**2
    left = np.zeros((0, 3))  # residual capacities of each class of equal sequences
    first, size, used = (np.zeros(0, np.int64) for _ in range(3))
    runs: list[tuple[int, int, int, int]] = []
    opened = 0
    for length in sorted(histogram, reverse=True):
        need, rank, count = np.array([length, 1, length**2], float), 0, histogram[length]
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while count:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                rest = left[fits]
                score = ((rest - need) ** 2 * scale).sum(axis=1) if rule == "norm" else -(rest * need * scale).sum(axis=1)
                i = fits[np.argmin(score)]
                n = min(count, int(size[i]))
                runs.append((length, rank, int(first[i]), int(used[i])))
                if n < size[i]:  # the others of this class stay as they are
                    left, first = np.vstack([left, left[i]]), np.append(first, first[i] + n)
                    size, used = np.append(size, size[i] - n), np.append(used, used[i])
                size[i] = n
                left[i] -= need
                used[i] += length
                rank, count = rank + n, count - n
            else:
                each = int((full // need).min())
                n, each = (count // each, each) if count >= each else (1, count)
                runs += [(length, rank + j * n, opened, j * length) for j in range(each)]
                left, first = np.vstack([left, full - each * need]), np.append(first, opened)
                size, used = np.append(size, n), np.append(used, each * length)
                opened, rank, count = opened + n, rank + n * each, count - n * each
        open_ = left[:, :2].min(axis=1) >= 1
        left, first, size, used = left[open_], first[open_], size[open_], used[open_]
    columns = np.array(sorted((a, b, c, d) for a, b, c, d in runs), np.int64).reshape(-1, 4).T
    return Runs(*columns)


def pack_sequences(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at least 1.

    Offsets of a sequence follow one another without gaps. Ranks among
    equal lengths come from one sort and the row counts of its partitions.
    """
    spark = pieces.sparkSession
    placed = workspace(spark, "packing")
    by_length = pieces.drop("sequence_id", "offset", "_row").repartitionByRange("length", *_spread(pieces)).sortWithinPartitions("length")
    by_length.withColumn("_row", F.monotonically_increasing_id()).write.parquet(placed)
    rows = spark.read.parquet(placed)

    # one row per partition and length in it; with lengths in order that is partitions plus lengths
    part = F.shiftright("_row", 33)
    groups = rows.groupBy("length", part.alias("_part")).agg(F.count("*").alias("n"), F.min("_row").alias("_first"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    groups = groups.select("length", "_part", "n", (before - F.col("_first")).alias("_shift"))
    histogram = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity, rule=rule))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs, length, rank = plan.value, length.to_numpy(), rank.to_numpy()
        key = lambda a, b: a.astype(np.int64) << 42 | b  # run starts ascend by length, then rank
        i = np.searchsorted(key(runs.length, runs.rank), key(length, rank), "right") - 1
        columns = [pa.array(runs.sequence[i] + rank - runs.rank[i]), pa.array(runs.offset[i])]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    to_place = F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")
    ranked = rows.withColumn("_part", part).join(F.broadcast(groups.drop("n")), ["length", "_part"])
    placed_rows = ranked.withColumn("_place", to_place(F.col("length").cast("bigint"), F.col("_row") + F.col("_shift")))
    return placed_rows.select(*[c for c in rows.columns if c != "_row"], "_place.sequence_id", "_place.offset")


def _spread(pieces: DataFrame) -> list:
    """Further sort columns that let a frequent length span several partitions."""
    return [c for c in ("doc_id", "piece") if c in pieces.columns]


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token counts of every text, each closed by id 0, in pieces of at most ``longest`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``. Null texts are empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1)):
                ids, bounds = closed(*encoder(tokenizer).encode(block))
                total = np.diff(bounds)
                pieces = -(-total // longest)
                row = np.repeat(np.arange(block.n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * longest
                length = np.minimum(total[row] - start, longest)
                data, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), 4 * (bounds[row] + start)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                columns = [batch.column(0).take(pa.array(done + row)), pa.array(piece.astype(np.int32))]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
                done += block.n

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack all ``docs`` into as few sequences as best-fit finds, one row per piece of a document.

    Only documents longer than a sequence are cut. Rows without an id or
    with a repeated one are packed like all others.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity.tokens), "pieces")  # the sort reads them twice
    return pack_sequences(pieces, capacity)
