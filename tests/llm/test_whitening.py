"""Whitened embeddings against NumPy on the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string"


def test_components_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 60)  # many blocks
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(150, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200 + i, vectors[3].tolist()) for i in range(70)] + [(7, vectors[9].tolist()), (None, vectors[8].tolist())]
    left_out = [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, [float("inf")] + [0.0] * 5), (305, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 0, "own") for i, v in rows + left_out], SCHEMA).repartition(4)
    got = whitening.whiten_vectors(frame, components=4).collect()

    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :4] / np.sqrt(variance[:4])
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    for component in range(4):
        own = [r for r in got if r.component == component + 1]
        expected = sorted(zip([str(i) for i, _ in rows], ((n * x - sums) ** 2).sum(axis=1).tolist(), strict=True))
        assert sorted((str(r.vec_id), r.deviation) for r in own) == expected
        for sign in (1, -1):
            ordered = [sorted(values) for values in ((r.whitened for r in own), sign * white[:, component])]
            if np.allclose(*ordered, atol=1e-9):
                break
        else:
            pytest.fail(f"component {component + 1} differs")
        assert own[0].explained == pytest.approx(variance[component] / variance.sum())
    assert max(r.identity_error for r in got) < 1e-9


def test_tables_without_variance(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(3)], SCHEMA)).count() == 0


def test_deviation_beyond_64_bits(spark):
    rows = spark.createDataFrame([(1, 0, [10**6, 5]), (2, 1, [3, 5])], "vec_id bigint, index bigint, x array<bigint>")
    found = {r.vec_id: r.deviation for r in whitening._deviation(rows, 10**6, np.array([3 * 10**6, 5 * 10**6])).collect()}
    assert found == {1: None, 2: 0}
