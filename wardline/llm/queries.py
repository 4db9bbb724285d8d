"""The operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables
``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, decontamination, language, near_duplicates, packing, phrases, quality, repeated_passages, secrets, token_files, toxicity, warc, whitening
from wardline.llm.labelled import bucket_of_id
from wardline.sources.tables import read_table, workspace


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Junk measures and keep-or-drop verdict of every document."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return quality.assess_quality(docs.select("doc_id", "text"), model).drop("text")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from token files."""
    path = workspace(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items met."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by shape, and where they stand."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.SHAPES]
    shaped = F.sha2(secrets.listed(of(*secrets.SHAPES)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, shaped, secrets.listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = bucket_of_id(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs, ~held_out)
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = bucket_of_id(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from the files."""
    path = workspace(spark, "warc")
    warc.write_pages(read_table(spark, root, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def round_trip_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = bpe.round_trips(docs, tokenizer_file("byte_bpe_50k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 16 strongest components, each of variance 1."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language that stand 100 times or more."""
    return phrases.collocations(read_table(spark, root, "documents"))
