"""Quality of documents: counts of what junk consists of, and a learned verdict.

The verdict is a logistic regression over hashed words and hashed character
n-grams, fitted on labelled documents. Its probabilities are calibrated on
labelled documents that the regression did not see, and held against fixed
thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.labelled import SAMPLE_ROWS, bucket_of_id, labelled_sample
from wardline.llm.words import (
    NOT_SPACE, Block, byte_class, byte_hashes, counts, covered, find_words, mixed, per_text, repeats,
    windows, word_bounds,
)

SYMBOLS = byte_class("#*$%&|<>", beyond_ascii=False)
#: Fewest words of a document, and largest share of its words in repeated passages, in percent.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Words in a row that make a passage.
PASSAGE = 5
#: A document is kept if its calibrated probability of being good reaches this.
KEEP_FROM = 0.3
#: Hash buckets of words, and as many again of character n-grams.
BUCKETS = 4096
NGRAM = 4


class QualityModel(NamedTuple):
    """Weights per bucket and the two calibration figures: p = 1 / (1 + exp(-(slope * x + offset)))."""

    weights: np.ndarray
    slope: float
    offset: float


def lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the lines of all texts, without their line feeds."""
    starts = np.union1d(block.bounds[:-1], np.flatnonzero(block.data == 10) + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    return starts, ends - (block.data[ends - 1] == 10)


def text_measures(block: Block) -> dict[str, np.ndarray]:
    """Counts of words, symbols and repetition for each text of a block."""
    words = find_words(block, NOT_SPACE)
    bounds = word_bounds(words, block.n)
    starts_character = (block.data & 0xC0) != 0x80
    n_words = np.diff(bounds)

    own = mixed(words.text.astype(np.uint64))  # keeps texts of a block apart
    first, keys = windows(words, PASSAGE)
    again, _ = repeats(keys ^ own[first])
    repeated = covered(first[again], PASSAGE, len(words.text))

    starts, ends = lines(block)
    has_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(block.bounds, starts, "right") - 1
    _, later = repeats(byte_hashes(block, starts, ends) ^ mixed(line_text.astype(np.uint64)))

    return {
        "n_words": n_words,
        "word_chars": counts(starts_character & NOT_SPACE[block.data], block.bounds),
        "n_symbols": counts(SYMBOLS[block.data], block.bounds),
        "n_dup_lines": np.bincount(line_text[later], minlength=block.n),
        "n_repeat_words": counts(repeated, bounds),
    }


def bucket_terms(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, then for character n-grams: the text and the hash bucket of each."""
    words = find_words(block, NOT_SPACE)
    data = block.data.astype(np.uint32)
    n = max(0, len(data) - NGRAM + 1)
    gram = np.zeros(n, np.uint32)
    for i in range(NGRAM):
        gram |= data[i : i + n] << np.uint32(8 * i)
    text = np.repeat(np.arange(block.n), np.diff(block.bounds))
    inside = text[:n] == text[NGRAM - 1 :][:n]
    gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
    return [
        (words.text, (words.hash >> np.uint64(52)).astype(np.int64)),
        (text[:n][inside], gram[inside].astype(np.int64) + BUCKETS),
    ]


def _bucket_shares(block: Block) -> dict[str, pa.Array]:
    keys, shares = [], []
    for text, bucket in bucket_terms(block):
        key, n = np.unique(text * (2 * BUCKETS) + bucket, return_counts=True)
        keys.append(key)
        shares.append(n / np.bincount(text, minlength=block.n)[key // (2 * BUCKETS)])
    key, share = np.concatenate(keys), np.concatenate(shares)
    order = np.argsort(key)
    bounds = np.searchsorted(key[order], np.arange(block.n + 1) * 2 * BUCKETS).astype(np.int32)
    as_lists = lambda values: pa.ListArray.from_arrays(bounds, values)
    return {"buckets": as_lists((key[order] % (2 * BUCKETS)).astype(np.int32)), "shares": as_lists(share[order])}


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the verdict on up to ``rows`` labelled documents; None if either label is missing.

    Four fifths fit the regression, the rest its calibration.
    """
    vector = F.udf(lambda i, v: Vectors.sparse(2 * BUCKETS, i, v), VectorUDT())
    shares = per_text(_bucket_shares, "buckets: array<int>, shares: array<double>")
    sample = (
        labelled_sample(docs, labels, "quality", rows)
        .select("doc_id", "label", shares("text").alias("x"))
        .select("label", vector("x.buckets", "x.shares").alias("features"), (bucket_of_id(F.col("doc_id"), 5) == 4).alias("later"))
        .persist()
    )
    try:
        seen = {(r["later"], r["label"]) for r in sample.select("later", "label").distinct().collect()}
        if not {(False, 0.0), (False, 1.0)} <= seen:
            return None
        fitted = LogisticRegression(regParam=0.01, maxIter=60).fit(sample.where(~F.col("later")))
        if not {(True, 0.0), (True, 1.0)} <= seen:
            return QualityModel(fitted.coefficients.toArray(), 1.0, fitted.intercept)
        margins = fitted.transform(sample.where("later")).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
        one = F.udf(lambda x: Vectors.dense([x]), VectorUDT())
        line = LogisticRegression(regParam=0.001, maxIter=60).fit(margins.select("label", one("margin").alias("features")))
        slope = float(line.coefficients[0])
        return QualityModel(fitted.coefficients.toArray(), slope, slope * fitted.intercept + line.intercept)
    finally:
        sample.unpersist()


def assess_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the measures, ``quality`` (calibrated probability) and two verdicts to ``docs``.

    ``base_failed`` marks documents of under 10 words and those with over a
    fifth of their words in repeated passages; ``kept`` is false for these,
    otherwise it says whether ``quality`` reaches ``keep_from``. Null and
    empty texts fail. Without a model ``quality`` is null and the rest are
    kept. Columns of ``docs`` with the names of results are replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def measure(block: Block) -> dict[str, object]:
        out: dict[str, object] = text_measures(block)
        fitted = weights.value
        if fitted is None:
            return out | {"quality": pa.nulls(block.n, pa.float64())}
        x = np.zeros(block.n)
        for of, bucket in bucket_terms(block):
            total = np.bincount(of, weights=fitted.weights[bucket], minlength=block.n)
            x += total / np.maximum(np.bincount(of, minlength=block.n), 1)
        return out | {"quality": 1 / (1 + np.exp(-np.clip(fitted.slope * x + fitted.offset, -50, 50)))}

    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"]
    fields = ", ".join(f"{c}: {'double' if c == 'quality' else 'bigint'}" for c in results)
    measured = docs.withColumn("_measured", per_text(measure, fields)(text))
    measured = measured.withColumns({c: F.col("_measured")[c] for c in results}).drop("_measured")
    failed: Column = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("quality") >= keep_from, F.lit(True))
    )
