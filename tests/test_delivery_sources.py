"""Batch-numbered upserts, landed API pages and failure reports on rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from mergeway.operators import publish as PU
from mergeway.sources import api_pages as AP
from mergeway.streaming import failures as FA


def test_write_upserts_is_idempotent_by_batch(spark, scratch):
    schema = "k string, name string, extra string"
    b0 = spark.createDataFrame([("a", "insert", "A"), ("b", "insert", "B")], "k string, op string, name string")
    b1 = spark.createDataFrame([("a", "update", "A2"), ("b", "delete", None), ("c", "insert", "C")],
                               "k string, op string, name string")
    PU.write_upserts(spark, b0, scratch, "k", 0, schema=schema)
    first = PU.write_upserts(spark, b1, scratch, "k", 1, schema=schema)
    replay = PU.write_upserts(spark, b1, scratch, "k", 1, schema=schema)
    want = {("a", "A2", None), ("c", "C", None)}
    assert {tuple(r) for r in first.collect()} == want
    assert {tuple(r) for r in replay.collect()} == want


def test_write_upserts_ignores_a_half_written_version(spark, scratch):
    rows = lambda *keys: spark.createDataFrame([(k, "insert") for k in keys], "k string, op string")
    PU.write_upserts(spark, rows("a"), scratch, "k", 0)
    torn = f"{scratch}/version={1:012d}-torn"  # made up: a version whose writer was lost before it was complete
    rows("x").drop("op").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(torn)
    assert {r.k for r in PU.write_upserts(spark, rows("b"), scratch, "k", 2).collect()} == {"a", "b"}


def test_reading_outcomes_sends_nothing(spark, scratch):
    def send(key, value):
        with open(f"{scratch}/sent", "a") as log:
            log.write(f"{key}\n")
        return 200
    outcomes = PU.deliver(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "msg_key string, seq long, value string"), send)
    assert outcomes.count() == len(outcomes.collect()) == 2
    with open(f"{scratch}/sent") as log:
        assert sorted(log.read().split()) == ["a", "b"]


def test_a_destination_that_is_down_is_not_tried_for_every_key(spark):
    outbox = spark.createDataFrame([(str(k), 1, "x") for k in range(100)], "msg_key string, seq long, value string")
    outcomes = PU.deliver(outbox, lambda key, value: 503, delays=()).groupBy("status").count().collect()
    counts = {r.status: r["count"] for r in outcomes}
    assert sum(counts.values()) == 100 and counts["failed"] <= PU.FAILURES_UNTIL_DOWN * 8


def test_read_json_entities_from_both_page_shapes(spark):
    pages = spark.createDataFrame([
        ('{"items": [{"data": {"id": 1, "name": "a", "nested": {"x": [1, 2]}}}, {"meta": 1}, {"data": null}]}',),
        ('[{"id": 2, "name": "b", "extra": true}, 5]',),
        ('{"items": null}',),
        ("not json",),
    ], "body string")
    rows = AP.read_json_entities(pages, "id bigint, name string, nested string").collect()
    got = sorted((r.id, r.name, r.nested) for r in rows)
    assert got == [(1, "a", '{"x":[1,2]}'), (2, "b", None)]


def test_recent_failures_windows(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("f1", t0 + dt.timedelta(minutes=1), "d", "x"), ("f1", t0 + dt.timedelta(minutes=2), "d", "x"),
            ("f2", t0 + dt.timedelta(minutes=11), "d", "y")]
    df = spark.createDataFrame(rows, FA.FAILURE_SCHEMA)
    out = FA.recent_failures(df).collect()
    reports = {}
    for r in out:
        reports.setdefault(r.report_at, []).append(r.failure_id)
    # each failure is reported at the three 5-minute ticks whose 15-minute window holds it, once per id
    assert sorted((k.minute, sorted(v)) for k, v in reports.items()) == [
        (5, ["f1"]), (10, ["f1"]), (15, ["f1", "f2"]), (20, ["f2"]), (25, ["f2"])]
    assert [r.report_at for r in out] == sorted([r.report_at for r in out], reverse=True)
