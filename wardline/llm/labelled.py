"""Labelled texts for fitting classifiers: a bounded sample, chosen by a hash of the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 12_000


def bucket_of_id(doc_id: Column, buckets: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text; null ids count as bucket 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` texts with their 0/1 ``label`` as a double, in columns ``doc_id, text, label``.

    An id labelled several times counts as 1 if any of its labels is 1;
    rows without an id or a label are left out.
    """
    one_each = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("double")).alias("label"))
    )
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # at most ``rows`` ids, so the broadcast is bounded
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
