"""Scores from the count filter against a plain model of the same counts; all texts are made up here."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mergeway.llm import bloom_model as model

ODD = [None, "", " \n ", "word", "É😀 ñ ß\n" * 3, "x" * 50_000, "The the THE " * 300]


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def sentences(n, seed=3):
    """Texts in which each word mostly decides the next."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.randrange(40)]
        while len(words) < 60:
            words.append((words[-1] * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(60))
        texts.append(" ".join(f"w{w}" for w in words))
    return texts


@pytest.mark.parametrize("common, segment, portion", [(1 << 20, 2048, 10 ** 6), (30, 1, 500)])
def test_scores_match_a_plain_model(spark, monkeypatch, common, segment, portion):
    monkeypatch.setattr(model, "COMMON", common)
    monkeypatch.setattr(model, "SEGMENT_CELLS", segment)
    monkeypatch.setattr(model, "PORTION_WORDS", portion)
    if segment == 1:  # several segments even for few pairs
        monkeypatch.setattr(model, "cells_for", lambda counted, times=1: 3)
    texts = ODD + sentences(200)
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)] + [(None, "word", 2.0)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in model.score_report(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[None].held_out

    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    learnt = [tokens(t) for i, t in enumerate(texts) if not held[i]]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip([None, *t], t))
    total = sum(words.values())
    mass = total + 0.1 * (len(words) + 1)
    low = lambda n: int(model.LOWEST[np.searchsorted(model.LOWEST, n, "right") - 1])
    high = lambda n: int(model.HIGHEST[np.searchsorted(model.LOWEST, n, "right") - 1])
    exact = lambda n: n * common > total
    for i, text in enumerate(texts):
        own, score = tokens(text), 0.0
        for before, word in zip([None, *own], own):
            alone = ((words[word] if exact(words[word]) else low(words[word])) + 0.1) / mass
            seen = low(pairs[before, word])
            context = max(seen, words[before] if exact(words[before]) else high(words[before]))
            score += math.log10((seen + model.PRIOR * alone) / (context + model.PRIOR))
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(words[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / mass) for w in own), rel=1e-9)
        assert r.score == pytest.approx(score, rel=1e-6)
    unseen = [rows[i] for i in range(len(ODD), len(texts)) if held[i]]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)  # both are negative


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "one two", True), (2, None, False)], "doc_id long, text string, held_out boolean")
    rows = model.score_texts(docs, docs.limit(0)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert model.score_report(docs.limit(0)).count() == 0


def test_filter_keeps_counts_in_a_full_cell():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 63, 50_000).astype(np.uint64) * np.uint64(2))
    counts = rng.geometric(0.8, len(codes))
    own = model.Filter(np.frombuffer(model.fill_cell(codes, counts), np.uint8), 0, 1)
    expected = model.LOWEST[np.searchsorted(model.LOWEST, counts, "right") - 1]
    found = model.LOWEST[own.levels(codes)]
    assert (found >= expected).all() and (found > expected).mean() < 0.05
    assert (own.levels(codes + np.uint64(1)) > 0).mean() < 0.05
