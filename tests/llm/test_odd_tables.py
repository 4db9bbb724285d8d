"""Every operator on odd rows, on empty tables, and with columns that clash with its results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, odd_texts
from wardline.llm import decontamination, language, near_duplicates, packing, quality, queries, repeated_passages, secrets, toxicity

RANKS = queries.tokenizer_file("byte_bpe_50k.tiktoken")
LABELS = "doc_id bigint, quality int, toxic int"


def _toxicity(spark, docs):
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, spark.createDataFrame([(4, 1, None), (None, 0, 1)], LABELS)))


def _benchmark(spark, docs):
    return decontamination.find_benchmark_passages(docs, spark.createDataFrame([], "item_id bigint, text string"))


OPERATORS = {
    "near_duplicates": lambda spark, docs: near_duplicates.group_near_duplicates(docs),
    "repeated_passages": lambda spark, docs: repeated_passages.remove_repeated_passages(docs),
    "quality": lambda spark, docs: quality.assess_quality(docs, quality.fit_quality(docs, spark.createDataFrame([], LABELS))),
    "toxicity": _toxicity,
    "benchmark": _benchmark,
    "secrets": lambda spark, docs: secrets.find_secrets(docs, RANKS),
    "languages": lambda spark, docs: language.identify_languages(docs, language.fit_languages(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, documents, name):
    clashing = ["group_id", "n_words", "kept", "score", "items", "secrets", "lang_pred", "row", "digest", "anchor", "word", "text_a"]
    docs = documents(odd_texts()).withColumns({c: F.lit("own") for c in clashing})
    result = OPERATORS[name](spark, docs)
    assert result.count() == len(odd_texts())
    assert {"doc_id", "text", "source", "row", "digest", "anchor", "word", "text_a"} <= set(result.columns)
    assert len(set(result.columns)) == len(result.columns)
    assert result.select("row", "digest", "anchor", "word", "text_a").distinct().collect() == [("own",) * 5]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_tables_give_empty_results(spark, tmp_path):
    tables = {"documents": SCHEMA, "labels": LABELS, "benchmark": "item_id bigint, text string", "pages": "page_id bigint, url string, html string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (queries.token_file_digests, queries.packed_sequences, queries.archived_pages):
        assert query(spark, str(tmp_path)).count() == 0
    assert packing.plan_sequences({}).length.size == 0


def test_odd_copy_of_the_tables(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    for query in (queries.secret_spans, queries.benchmark_leaks, queries.document_languages, queries.toxicity_scores):
        assert query(spark, root).count() == n
