"""Held-out accuracy of the learned verdicts on made-up documents, and counts against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import odd_texts, prose
from wardline.llm import language, quality, toxicity


@pytest.fixture
def labelled(spark, documents):
    """A third toxic (insults at the reader), a third junk (tags and symbols), and the labels of all."""
    def text(i: int) -> str:
        base = prose(i, 40)
        return [base, f"{base} you pathetic idiot! {prose(i + 1000, 5)}", f"<b> # $$$ | {prose(i, 12, '# $ | & 1 2')} {base[:60]}"][i % 3]

    docs = documents([(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 != 2), int(i % 3 == 1)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_toxicity_on_unseen_documents(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    scored = toxicity.score_toxicity(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    assert scored.where("predicted = toxic AND score BETWEEN 0 AND 1").count() >= 0.95 * 120


def test_quality_on_unseen_documents(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id % 5 != 0"))
    judged = quality.assess_quality(docs.where("doc_id % 5 = 0"), model).select("doc_id", "kept").join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * 120


def test_junk_measures(documents):
    rows = odd_texts() + [(30, "a b\na b\n\n \n \na b\n# $x$ é"), (31, "\n".join(["one two three four five six"] * 4))]
    expected = []
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(grams)
        again = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(5)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(again), failed, not failed))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    got = quality.assess_quality(documents(rows), None).select(*columns).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_languages_of_unseen_words(spark):
    syllables = {"aa": "ka lo mi nu", "bb": "sche ung ein lich", "cc": "ción os que ez"}
    rows = [(i, prose(i, 30, syllables[name]), name) for i in range(300) for name in [sorted(syllables)[i % 3]]]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "123 !?", "bb"), (1003, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs, F.col("doc_id") % 4 != 2)
    found = language.identify_languages(docs, model)
    assert found.where("doc_id < 300 AND doc_id % 4 = 2 AND lang_pred = lang").count() == 75
    assert [r.lang_pred for r in found.where("doc_id between 1000 and 1002").orderBy("doc_id").collect()] == ["und"] * 3
    assert found.where("doc_id = 1003").first().lang_pred in syllables
