"""Near-duplicate groups against a version that compares all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mergeway.llm.near_dedup import keep_one_each, least_matches, link_groups


def groups_of_all_pairs(rows, size, percent=80):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def texts():
    # Invented words: a base text with more and more words replaced, so that links form chains.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one  Two"), (8, "x " * 400)]
    base = [word() for _ in range(80)]
    for i in range(10, 150):
        if i % 35 == 0:
            base = [word() for _ in range(80)]
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(80)] = word()
        rows.append((i, " ".join(own)))
    return rows + [(500 + i, rows[20][1].upper()) for i in range(5)]


def test_groups_match_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit("x"), "component_id": F.lit(0)})
    for size in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(docs, size).collect()}
        assert got == groups_of_all_pairs(rows, size)


def test_one_document_of_each_group_stays(spark):
    rows = texts()
    kept = keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in groups_of_all_pairs(rows, 5).items() if i == group}


def test_empty_table(spark):
    assert link_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_thresholds_rise_with_the_comparisons():
    least = least_matches(0.8, 1e-6)
    assert list(least) == sorted(least) and least[-1] < 0.8 * 216


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    words = [f"w{i}" for i in range(60)]
    copy, near, other = " ".join(words), " ".join(words[:59]), " ".join(words[::-1])
    rows = [(None, copy, 1), (None, other, 2), (7, near, 3), (7, copy, 4), (7, copy, 4), (8, None, 5), (None, "", 6), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum(t in (copy, near) for t in texts) == 1 and texts.count(other) == 1 and len(texts) == 5
    assert keep_one_each(docs.limit(0)).count() == 0
