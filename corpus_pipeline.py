"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, and its result is
written as Parquet before the next one reads it. Null and empty texts are kept and
end as sequences of their closing token alone; of repeated rows one is kept.
Further columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import decontamination, near_duplicates, packing, secrets, toxicity
from wardline.llm.queries import tokenizer_file
from wardline.sources.tables import read_table, workspace


def _beside_others(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to ids, texts and their sizes; all other columns travel as one, so that no name can clash."""
    own = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    others = [c for c in docs.columns if c not in own]
    done = work(docs.select(*own, F.struct(*others or [F.lit(0)]).alias("others")))
    return done.select(*[F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model, fitted on the labelled ones, does not take for toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return _beside_others(docs, lambda d: toxicity.score_toxicity(d, model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _beside_others(docs, near_duplicates.drop_near_duplicates)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items; those that mostly consist of them go."""
    benchmark = read_table(spark, root, "benchmark")
    return _beside_others(docs, lambda d: decontamination.remove_benchmark_passages(d, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    return _beside_others(docs, lambda d: secrets.redact_secrets(d, tokenizer_file("byte_bpe_50k.tiktoken")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = workspace(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
