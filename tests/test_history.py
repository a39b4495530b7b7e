"""The audit trail of nested payloads: replaying a record's changes on its first version gives its latest."""

from __future__ import annotations

import json
from collections import defaultdict

from mergeway import jobs
from mergeway.operators import history
from mergeway.sources import webhooks as W


def flat(node, path=""):
    """Values by path, as text; a plain recursive walk to compare with."""
    if isinstance(node, dict) and node:
        return {p: v for k, x in node.items() for p, v in flat(x, f"{path}/{k.replace('~', '~0').replace('/', '~1')}").items()}
    if isinstance(node, list) and node:
        return {p: v for i, x in enumerate(node) for p, v in flat(x, f"{path}/{i}").items()}
    return {path: node if isinstance(node, str) else json.dumps(node)}


def test_differences_at_any_depth():
    old = '{"a": {"b/c": [1, 2.50, "x"], "same": 1e2}, "text": "1", "none": null, "list": [], "gone": {"deep": true}}'
    new = '{"text": 1, "a": {"same": 100.0, "b/c": [1, 3e-2]}, "none": {}, "list": [[]], "tilde~": "\\ud800"}'
    got = {d["path"]: (d["change"], d["old_value"], d["new_value"]) for d in history.differences(old, new)}
    assert got == {
        "/a/b~1c/1": ("changed", "2.5", "0.03"), "/a/b~1c/2": ("removed", "x", None), "/text": ("changed", "1", "1"),
        "/none": ("changed", "null", "{}"), "/list": ("removed", "[]", None), "/list/0": ("added", None, "[]"),
        "/gone/deep": ("removed", "true", None), "/tilde~0": ("added", None, "?")}
    big = history.leaves('{"long": 12345678901234567890123456789012345.10, "huge": 1e999999999, "zero": -0.0}')
    assert [big[p][1] for p in ("/long", "/huge", "/zero")] == ["12345678901234567890123456789012345.1", "1E+999999999", "0"]


def test_versions_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK", 3)
    rows = [("k", i, json.dumps({"n": i // 2})) for i in (0, 1, 2, 2, 3, 10, 11, 30)] + [("other", 4, "{}"), ("other", 40, "{}")]
    got = history.value_history(spark.createDataFrame(rows, "k string, seq bigint, body string"), ["k"], "seq", "body")
    assert sorted((r.k, r.seq, r.old_value, r.new_value) for r in got.collect()) == [
        ("k", 2, "0", "1"), ("k", 10, "1", "5"), ("k", 30, "5", "15")]


def test_replaying_the_history_of_landed_deliveries(spark, small):
    accepted = W.parsed(spark.read.parquet(f"{small}/hook_events.parquet"), keep_text=True).filter("v is not null")
    versions = defaultdict(dict)
    for r in accepted.select("topic", "entity_key", "arrival_seq", "body_text").collect():
        versions[r.topic, r.entity_key][r.arrival_seq] = r.body_text
    changes = defaultdict(list)
    for r in jobs.change_history(spark, small).collect():
        changes[r.topic, r.entity_key].append(r)
    assert changes and changes.keys() <= versions.keys()
    for key, bodies in versions.items():
        state = flat(json.loads(bodies[min(bodies)]))
        for c in sorted(changes[key], key=lambda c: c.arrival_seq):
            assert (c.path in state) == (c.change != "added")
            state.pop(c.path, None)
            if c.change != "removed":
                state[c.path] = c.new_value
        numbers = lambda values: {p: v.removesuffix(".0") for p, v in values.items()}
        assert numbers(state) == numbers(flat(json.loads(bodies[max(bodies)])))
