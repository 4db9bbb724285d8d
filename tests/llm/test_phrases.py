"""Collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA
from wardline.llm import phrases


def plainly(rows, least, top):
    fold = str.maketrans({c: c + 32 for c in range(65, 91)})
    found = defaultdict(Counter)
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(fold)):
            w = re.findall(r"[^ \t]+", piece)
            found[language or "und"].update(tuple(w[i : i + k]) for i in range(len(w)) for k in range(1, min(5, len(w) - i) + 1))
    out = []
    for language, f in found.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and candidates.get(p[i:j]) == a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((language, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    words = ["of the", "New York", "é日 x", "a", "b", "c c", "one,two", "don't", "A\tb", "end.\n", "rare%d"]
    return " ".join(pick.choice(words).replace("%d", str(pick.randrange(999))) for _ in range(n))


@pytest.mark.parametrize(("task_suffixes", "top"), [(250_000, 2000), (7, 5)])
def test_collocations(spark, monkeypatch, task_suffixes, top):
    monkeypatch.setattr(phrases, "TASK_SUFFIXES", task_suffixes)
    rows = [("en", made_up(i, 60)) for i in range(20)] + [(None, made_up(i, 90)) for i in range(9)]
    rows += [("de", None), ("fr", ""), (None, None), ("und", "a b a b a"), ("de", "a a a a a a a a a a a a a a")] + [("en", "to be or not to be that is")] * 30
    docs = spark.createDataFrame([(None, text, language, "own", 0) for language, text in rows], SCHEMA).repartition(5)
    got = phrases.collocations(docs.withColumnRenamed("source", "word"), least=8, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plainly(rows, 8, top)


def test_no_frequent_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "one two", "en", "", 7)], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    values = (10**16 + 1, 10**18 + 3, 10**13 + 7, 10**13 + 9)
    frame = spark.createDataFrame([values], "a bigint, n bigint, l bigint, r bigint")
    over, under = phrases._times(1000, frame["a"], frame["n"]), phrases._times(frame["l"], frame["r"])
    score = frame.select(over.alias("over"), under.alias("under")).selectExpr("over div under").first()[0]
    assert score == 1000 * values[0] * values[1] // (values[2] * values[3])


def test_sizes_of_parts_add_up_over_tasks():
    draw = np.random.default_rng(3)
    suffixes = draw.integers(1, 4, (600, 5)).astype(np.int64)
    for row, length in enumerate(draw.integers(2, 6, 600)):
        suffixes[row, length:] = 0
    n = draw.integers(1, 4, 600)
    expected, got = Counter(), Counter()
    for suffix, count in zip(suffixes.tolist(), n.tolist(), strict=True):
        expected.update({tuple(suffix[:k]): count for k in range(2, 6) if suffix[k - 1]})
    order = np.lexsort(suffixes.T[::-1])
    for part in np.array_split(order, 9):
        got.update(dict(phrases.part_sizes(suffixes[part], n[part], 20)))
    enough = lambda sizes: {run: size for run, size in sizes.items() if size >= 20}
    assert enough(got) == enough(expected)
