"""Whitened embeddings against numpy on the same vectors; all rows are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from mergeway.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, row int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 7) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("entries", [whitening.BLOCK_ENTRIES, 60])
def test_components_match_numpy(spark, monkeypatch, entries):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [None] * 6, [1.0, float("nan")] * 3, [float("inf")] * 6, [1.0, 2.0], []]
    rows = whitening.whitening_report(frame(spark, odd + good.tolist() + [good[0].tolist()]), 4).collect()

    x = np.floor(np.vstack([good, good[:1]]).astype(np.float64) * 1024).astype(np.int64) + 100_000
    n = len(x)
    centred = x - x.sum(axis=0) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1] / np.sqrt(variances[::-1])
    assert len(rows) == n * 4 and {r.n for r in rows} == {n}
    got = np.zeros((n, 4))
    for r in rows:
        got[r.vec_id - len(odd), r.component - 1] = r.whitened
        own = x[r.vec_id - len(odd)]
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(own, x.sum(axis=0)))
        assert r.explained == pytest.approx(variances[::-1][r.component - 1] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    np.testing.assert_allclose(np.abs(got), np.abs(expected[:, :4]), atol=1e-8)
    np.testing.assert_allclose(np.abs((got * expected[:, :4]).sum(axis=0)), n, rtol=1e-9)  # one sign for all rows


def test_without_spread_or_vectors(spark):
    flat = [[1.0, i / 8, i / 4] for i in range(20)]
    assert {r.component for r in whitening.whitening_report(frame(spark, flat)).collect()} == {1}
    for vectors in ([[1.0, 2.0]] * 3, [None, []], [None]):
        assert whitening.whitening_report(frame(spark, vectors)).count() == 0
    assert whitening.whitening_report(frame(spark, flat).limit(0)).columns[:3] == ["vec_id", "component", "n"]


def test_deviation_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([([2 ** 40],)], "x array<long>")
    fit = whitening.Components(2 ** 20, [0], *[np.ones(1)] * 2, np.ones((1, 1)))
    assert rows.select(whitening.squared_deviation("x", fit)).first()[0] is None
