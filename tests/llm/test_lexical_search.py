"""Ranked search against scoring every document; all texts are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mergeway.llm import lexical_search


def terms(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, places):
    own = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    result = []
    for item, asked in wanted.items():
        scores = []
        for i, c in own:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        result += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:places], 1)]
    return sorted(result, key=repr)


@pytest.mark.parametrize("slice_bytes, block, leaf", [(10 ** 6, 4096, 48), (400, 70, 4)])
def test_same_result_as_scoring_everything(spark, monkeypatch, slice_bytes, block, leaf):
    for name, value in (("SLICE_BYTES", slice_bytes), ("BLOCK_DOCS", block), ("LEAF", leaf)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    texts = [None, "", "... !", "x" * 30_000, "Ünï-Cödé w1 W1 w1", "w1 " * 5000] + [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(500)]
    texts += [texts[10]] * 80 + texts[11:20]
    docs = [*enumerate(texts), (None, texts[10]), (7, texts[7])]
    items = [(k, " ".join(word() for _ in range(25))) for k in range(12)]
    items += [(3, "W1, ünï!"), (3, "W1, ünï!"), (20, None), (21, "?"), (22, "never seen"), (None, texts[10]), (23, "x" * 30_000)]
    found = lexical_search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int"),
                                  spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int"), 10)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        found = lexical_search.search(d, i)
        assert found.count() == 0 and found.columns == ["item_id", "rank", "doc_id", "score"]


def test_few_leaves_are_opened_for_a_rare_group(monkeypatch):
    """Bounds keep a search out of balls whose documents can't reach the score needed."""
    rng = np.random.default_rng(2)
    lists = [np.sort(rng.choice(8, 5, replace=False)) + 8 * (i % 20) for i in range(2000)]
    ends = np.cumsum([0, *map(len, lists)])  # twenty groups of documents, one for each item
    items = lexical_search.Items([np.arange(8 * i, 8 * i + 8) for i in range(20)], np.ones(160))
    block = lexical_search.Block(np.arange(2000), ends, np.concatenate(lists), np.full(ends[-1], 1000), 160, items)
    opened = []
    best = lexical_search.Best(5, 1)
    add = best.add
    monkeypatch.setattr(best, "add", lambda ids, scores: (opened.append(len(ids)), add(ids, scores)))
    block.search(0, best)
    assert len(best.ids) == 5 and sum(opened) < 1000
