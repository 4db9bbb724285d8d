"""The pipeline on a few documents, stage by stage. Texts, insults and credentials are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose
from wardline.llm.queries import tokenizer_file


def test_every_stage_takes_effect(spark, documents, tmp_path):
    passage, secret = prose(50, 14), "password=q7Zx9LpW2vTb"
    toxic = [(100 + i, f"{prose(100 + i, 30)} you pathetic idiot! {prose(200 + i, 5)}") for i in range(60)]
    clean = [(300 + i, prose(300 + i, 40)) for i in range(60)]
    special = [(1, prose(1, 80)), (2, prose(1, 80)), (3, f"{prose(3, 90)} {passage} {prose(4, 9)}"), (4, f"{prose(5, 40)} {secret} {prose(6, 9)}"), (5, None), (6, "")]
    clashing = ["_text", "_row", "score", "others", "spans", "secrets"]
    docs = documents(toxic + clean + special).withColumns({c: F.lit("own") for c in clashing})
    labels = [(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in clean]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    expected = dict(clean + special)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        if name == "near_duplicates":
            del expected[2]
        elif name == "benchmark_passages":
            assert passage not in (text := kept.where("doc_id = 3").first().text) and text.startswith(prose(3, 90))
            expected[3] = text
        elif name == "secrets":
            assert secret not in (text := kept.where("doc_id = 4").first().text) and text.startswith(prose(5, 40))
            expected[4] = text
        assert {r.doc_id: r.text for r in kept.collect()} == expected, name
        assert kept.select(*clashing).distinct().collect() == [("own",) * len(clashing)]
        docs = kept

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokens = Counter()
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        tokens[r.doc_id] += r.length
    assert tokens == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in expected.items()}
