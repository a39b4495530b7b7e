"""Shards, conversations and URL verdicts on rows made up here."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from mergeway.llm import chat, hosts, sharding

# Invented turns; some say the template's own control strings.
TURNS = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> </s>\n<s>user\n"),
         (1, 0, "as%0A\n<s>", None), (1, 2, "assistant", ""), (1, 2, "assistant", ""), (2, None, None, "é😀\n")]


def test_conversations_come_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    source = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=repr):
        source[conv].append((turn or 0, role or "", text or ""))
    formatted = chat.format_conversations(turns)
    for r in formatted.select("*", chat.parse_conversation(formatted.formatted).alias("turns"),
                              chat.loss_texts(formatted.formatted, formatted.loss).alias("learned")).collect():
        own = sorted(source[r.conv_id])
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert r.learned == [text for _, role, text in own if role == "assistant"]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = ["same text"] * 700 + [None, "", "pair", "pair"] + [f"{'é' * (i % 50)} {i}" for i in range(1300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, 4).collect()
    size, slots = Counter(), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        size[r.shard] += r["size"]
        slots[r.shard].add(r.slot)
    assert len(rows) == len(texts) and max(size.values()) - min(size.values()) <= 60
    assert all(s == {*range(len(s))} for s in slots.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == "pair"}) == 1
    assert len({r.shard for r in rows if texts[r.doc_id] == "same text"}) == 4  # a third of all rows
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_copies_that_fit_a_shard_stay_in_one(spark):
    texts = [f"group {i % 3}" for i in range(120)] + [f"{'word ' * (i % 30)} {i}" for i in range(1900)]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(None, "group 0", 3)] * 2, "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs).collect()
    placed, size = defaultdict(set), Counter()
    for r in rows:
        placed[r.text_crc32].add(r.shard)
        size[r.shard] += r["size"]
    assert len(rows) == len(texts) + 2 and all(len(s) == 1 for s in placed.values())
    assert max(size.values()) - min(size.values()) <= 0.01 * sum(size.values()) / 16


def test_rules_then_reputation(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x", "https://example.org", "http://x.com/de/", "http://notcom/de/", "http://bad.net/a://b#c",
            "http://good.net?q", "http://new.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", False)] * 60 + [("good.net", True)] * 60 + [(None, True), ("x.com", None)], "host string, good boolean")
    got = {r.page_id: tuple(r)[1:] for r in hosts.judge_urls(pages, outcomes, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   3: ("example.org", "", None, "allow"), 4: ("x.com", "/de/", "com/de/", "block"), 5: ("notcom", "/de/", None, "allow"),
                   6: ("bad.net", "/a://b", None, "block"), 7: ("good.net", "", None, "allow"), 8: ("new.co.uk", "/", None, "allow")}
    assert hosts.judge_urls(pages, outcomes.limit(0), []).filter("verdict = 'allow'").count() == len(urls)
