"""Token ids of documents in ORC files, sorted by document id.

ORC stores the ids with integer run-length encoding. Its row indexes and the
Bloom filters on ``doc_id`` let a reader skip all stripes but those that hold
the documents it wants, and Spark reads the stripes of a file in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardline.llm.tokens import closed, encoder
from wardline.llm.words import text_blocks

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text and write its ids, each document closed by id 0, to ``path``.

    Files and their rows ascend by ``doc_id`` (nulls first); rows that share
    an id are ordered by their text. ``tokenizer`` is the path of a
    tokenizer file on every node. Null texts are empty. Each row also has
    ``n_tokens``, the number of its file (``part``) and the ids before it there
    (``before``).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1)):
                part = batch.slice(done, block.n)
                done += block.n
                ids, bounds = closed(*encoder(tokenizer).encode(block))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                columns = [part.column(0), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists]
                yield pa.record_batch(columns, ["doc_id", "before", "n_tokens", "ids"])
                before += len(ids)

    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = sorted_docs.mapInArrow(encode, "doc_id bigint, before bigint, n_tokens bigint, ids array<int>")
    encoded.withColumn("part", F.spark_partition_id()).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files with ``start``, the number of ids before each over all files."""
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    first = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return rows.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    bounds = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())
