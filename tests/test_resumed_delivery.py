"""Delivery that goes on where it stopped: what is known to be sent isn't sent again, and each key keeps its order."""

from __future__ import annotations

from collections import defaultdict

import pytest

from mergeway.operators import publish as PU
from mergeway.plans import erp_customers as ER

OUTBOX = "msg_key string, seq long, value string"


def test_a_stopped_run_is_resumed(spark, scratch):
    def sender(broken=None):
        def send(key, value):
            if key == broken:
                return 503
            with open(f"{scratch}/sent-{key}", "a") as log:
                log.write(f"{value}\n")
            return 200
        return send

    def lost(seconds):
        raise RuntimeError("the worker is lost")  # made up: stands for a run that ends while it waits for a retry

    def sent():
        out = defaultdict(list)
        for k in keys:
            with open(f"{scratch}/sent-{k}", "a+") as log:
                log.seek(0)
                out[k] = log.read().split()
        return dict(out)

    keys = [f"k{i}" for i in range(12)]
    outbox = spark.createDataFrame([(k, s, str(s)) for k in keys for s in (2, 1)] + [(None, 1, "1")], OUTBOX)
    kept = f"{scratch}/kept"
    with pytest.raises(Exception, match="the worker is lost"):
        PU.deliver_new(outbox, sender("k7"), kept, portions=6, sleep=lost)
    stored = [p for p in PU.complete_versions(spark, f"{kept}/outcomes").values()]
    confirmed = {(r.msg_key, r.seq) for p in stored for r in spark.read.parquet(p).collect()}
    before = sent()
    resumed = {(r.msg_key, r.seq) for r in PU.deliver_new(outbox, sender(), kept, portions=6).collect()}
    assert resumed | confirmed == {(k, s) for k in keys for s in (1, 2)} | {(None, 1)} and not resumed & confirmed
    for k, values in sent().items():
        again = values[len(before[k]):]
        assert again == (["1", "2"] if (k, 1) in resumed else [])

    assert PU.deliver_new(outbox, sender(), kept, portions=6).count() == 0
    more = outbox.unionByName(spark.createDataFrame([("k3", 3, "3")], OUTBOX))
    assert [(r.msg_key, r.seq, r.status) for r in PU.deliver_new(more, sender(), kept).collect()] == [("k3", 3, "sent")]


def test_failed_messages_are_sent_by_the_next_run(spark, scratch):
    outbox = spark.createDataFrame([("a", 1, "x"), ("a", 2, "bad"), ("a", 3, "x"), ("b", 1, "x")], OUTBOX)
    first = PU.deliver_new(outbox, lambda key, value: 400 if value == "bad" else 200, scratch, portions=2)
    assert sorted((r.msg_key, r.seq, r.status) for r in first.collect()) == [
        ("a", 1, "sent"), ("a", 2, "failed"), ("a", 3, "blocked"), ("b", 1, "sent")]
    assert sorted((r.msg_key, r.seq) for r in PU.deliver_new(outbox, lambda key, value: 200, scratch).collect()) == [("a", 2), ("a", 3)]


def test_messages_of_all_polls_tell_every_customers_last_state(spark, small):
    polls = spark.read.parquet(f"{small}/erp_customers.parquet")
    messages = ER.messages_of_all_polls(polls).collect()
    assert len({(m.msg_key, m.seq) for m in messages}) == len(messages) and max(m.seq for m in messages) > 1
    first = {r.kundenummer for r in polls.collect() if r.kundenummer and r.kundenummer.strip(" ")}
    assert {m.msg_key for m in messages} == first
