"""Operators checked against brute-force versions and algebraic laws on rows built here."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from mergeway.operators import changes as CH
from mergeway.operators import parity as PA
from mergeway.operators import publish as PU
from mergeway.operators import resolve as R
from mergeway.sources.legacy import clean_entity_text


def test_diff_changes_applied_to_before_gives_after(spark):
    before = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z"), ("d", None, None)],
                                   "k string, n int, s string")
    after = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("d", None, None), ("e", 5, "e")],
                                  "k string, n int, s string")
    changes = CH.diff_changes(before, after, "k", ["n", "s"])
    ops = {r.k: r.op for r in changes.collect()}
    assert ops == {"b": "update", "c": "delete", "e": "insert"}
    applied = CH.apply_changes(before, changes, "k")
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, after.collect()))
    # replaying the changes against the result gives no further change
    assert CH.diff_changes(applied, after, "k", ["n", "s"]).count() == 0


def test_unkeyed_diff_matches_counter(spark):
    first = [("a", 1), ("a", 1), ("b", None), (None, None), ("c", 2)]
    second = [("a", 1), ("b", None), ("b", None), (None, None), ("d", 4)]
    f = spark.createDataFrame(first, "x string, y int")
    s = spark.createDataFrame(second, "x string, y int")
    got = {(r.side, r.n, r.x, r.y) for r in PA.unkeyed_diff(f, s).collect()}
    cf, cs = collections.Counter(first), collections.Counter(second)
    want = set()
    for row in set(cf) | set(cs):
        a, b = cf[row], cs[row]
        if a > b:
            want.add(("first", a - b, *row))
        elif b > a:
            want.add(("second", b - a, *row))
    assert got == want


def test_pick_one_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [("cold", 1, "c1"), ("cold", 2, "c2")]
    df = spark.createDataFrame(rows, "k string, seq int, v string").repartition(8)
    got = {r.k: (r.seq, r.v) for r in R.pick_one(df, "k", [F.col("seq")]).collect()}
    assert got == {"hot": (2999, "v2999"), "cold": (2, "c2")}


def test_threshold_lookup_matches_brute_force(spark):
    bands = [(1, "A", 50, "A"), (1, "A", 100, "B"), (1, "A", 200, "C"), (2, "A", 80, "X")]
    rows = [(1, "A", 10.0), (1, "A", 50.0), (1, "A", 150.0), (1, "A", 999.0), (2, "A", 70.0), (3, "A", 1.0),
            (1, None, 1.0)]
    b = spark.createDataFrame(bands, "scale int, cat string, bound int, label string")
    d = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rid int, scale int, cat string, usage double")
    d = d.repartition(3)  # the rows arrive in another order than they were built
    out = R.threshold_lookup(d, b, "rid", [("scale", "scale"), ("cat", "cat")], "usage", "bound", "label",
                             "grade", "G")
    got = sorted((r.scale, r.cat, r.usage, r.grade) for r in out.collect() if r.cat is not None) + \
        [(r.scale, r.cat, r.usage, r.grade) for r in out.collect() if r.cat is None]

    def brute(scale, cat, usage):
        fits = [(bd, lb) for s, c, bd, lb in bands if s == scale and c == cat and bd >= usage]
        return min(fits)[1] if fits else "G"

    want = sorted((s, c, u, brute(s, c, u)) for s, c, u in rows if c is not None) + [(1, None, 1.0, "G")]
    assert got == want


def test_resolve_primary_sibling(spark):
    df = spark.createDataFrame([(1, "10", ""), (2, "10", "branch"), (3, "20", "branch"), (4, None, "branch")],
                               "id int, num string, dept string")
    out = R.resolve_primary_sibling(df, "num", F.col("dept") == "", out="resolved")
    assert {r.id: r.resolved for r in out.collect()} == {1: "10", 2: None, 3: "20", 4: None}


def test_extract_page(spark):
    df = spark.createDataFrame([(f"{i:03d}",) for i in range(25)], "k string")
    page = R.extract_page(df, [F.col("k")], limit=10, offset=20)
    assert [(r.row_no, r.k) for r in page.collect()] == [(i + 1, f"{20 + i:03d}") for i in range(5)]


def test_apply_upserts_keeps_destination_columns(spark):
    dest = spark.createDataFrame([("a", "A", "keep-a"), ("b", "B", "keep-b"), ("c", "C", "keep-c")],
                                 "k string, name string, extra string")
    changes = spark.createDataFrame([("a", "update", "A2"), ("c", "delete", "C"), ("d", "insert", "D")],
                                    "k string, op string, name string")
    got = {r.k: (r.name, r.extra) for r in PU.apply_upserts(dest, changes, "k").collect()}
    assert got == {"a": ("A2", "keep-a"), "b": ("B", "keep-b"), "d": ("D", None)}


def test_patch_named_items(spark):
    items = "array<struct<name:string,values:array<string>>>"
    df = spark.createDataFrame([
        ([(" Klassifisering ", ["old"]), ("Lokasjon", ["Oslo"])], {"klassifisering": "Godkjent", "Ukjent": "x",
                                                                    "Lokasjon": " "}),
        ([("Lokasjon", ["Oslo"])], {"Klassifisering": "Godkjent"}),
    ], f"items {items}, desired map<string,string>")
    patched, absent = PU.patch_named_items(F.col("items"), F.col("desired"))
    rows = df.select(patched.alias("p"), F.sort_array(absent).alias("a")).collect()
    assert [(i.name, i["values"]) for i in rows[0].p] == [(" Klassifisering ", ["Godkjent"]), ("Lokasjon", ["Oslo"])]
    assert rows[0].a == ["ukjent"]
    assert rows[1].p is None and rows[1].a == ["klassifisering"]


def test_shape_requests_and_suppression(spark):
    df = spark.createDataFrame([("id 1/x", "Name", None, None), ("id2", None, "Road", "0150")],
                               "company_id string, name string, road string, zip string")
    req = PU.shape_requests(df, "company_id", "/companies/{id}",
                            [F.col("name"), PU.nest("address", {"road": "road", "zipCode": "zip"}).alias("address")],
                            wrap="data")
    got = {r.request_key: (r.url, json.loads(r.body)) for r in req.collect()}
    assert got["id 1/x"] == ("/companies/id%201%2Fx", {"data": {"name": "Name"}})
    assert got["id2"][1] == {"data": {"address": {"road": "Road", "zipCode": "0150"}}}
    sent = req.filter(F.col("request_key") == "id2").select("request_key", F.sha2("body", 256).alias("body_sha256"))
    kept = PU.suppress_unchanged(req, sent, enabled=True)
    assert [r.request_key for r in kept.collect()] == ["id 1/x"]
    assert PU.suppress_unchanged(req, sent, enabled=False).count() == 2


def test_deliver_orders_retries_and_blocks(spark):
    outbox = spark.createDataFrame([("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "b1"), ("b", 2, "b2"), ("c", 1, "c1")],
                                   "msg_key string, seq long, value string")
    calls = {}

    def send(key, value):
        calls[value] = calls.get(value, 0) + 1
        if value == "a1" and calls[value] < 3:
            return 429
        if value == "b1":
            return 400
        return 200

    waits = []
    out = PU.deliver(outbox, send, sleep=waits.append)
    got = {(r.msg_key, r.seq): (r.status, r.attempts) for r in out.collect()}
    assert got == {("a", 1): ("sent", 3), ("a", 2): ("sent", 1), ("b", 1): ("failed", 1), ("b", 2): ("blocked", 0),
                   ("c", 1): ("sent", 1)}
    off = PU.deliver(outbox, send, enabled=False)
    assert {r.status for r in off.collect()} == {"disabled"}


def test_deliver_gives_up_after_three_retries(spark):
    outbox = spark.createDataFrame([("k", 1, "v")], "msg_key string, seq long, value string")
    waits = []
    out = PU.deliver(outbox, lambda k, v: 503, sleep=lambda s: None).collect()
    assert out[0].status == "failed" and out[0].attempts == 4 and out[0].code == 503
    assert waits == []


def test_clean_entity_text():
    # made-up legacy entity for the test
    text = json.dumps({"_id": "1", "ns:a": "~f1.5", "rdf:type": "~rthing", "ns:_id": "dup", "other:a": "~f9",
                       "ns:nested": {"x:y": ["~t2024-01-01T00:00:00Z", 3, {"p:q": "~rref"}]}, "ns:s": "~", "ns:n": None})
    got = json.loads(clean_entity_text(text))
    assert got == {"_id": "1", "a": 1.5, "rdf:type": "thing", "nested": {"y": ["2024-01-01T00:00:00Z", 3, {"q": "ref"}]},
                   "s": "~", "n": None}


def test_value_diff_rules(spark):
    import datetime as dt

    e = spark.createDataFrame([("k1", "Caf\u00e9", 1.0, dt.datetime(2024, 1, 1, 0, 0, 0, 900000)),
                               ("k2", "a", None, None), ("k3", "x", 1.0, None)],
                              "key string, t string, n double, ts timestamp")
    a = spark.createDataFrame([("k1", "Cafe\u0301", 1.0000001, dt.datetime(2024, 1, 1, 0, 0, 0, 100000)),
                               ("k2", "A", 0.0, None), ("k4", "x", 1.0, None)],
                              "key string, t string, n double, ts timestamp")
    fields = [PA.Field("t", "text"), PA.Field("n", "number"), PA.Field("ts", "time")]
    got = {(r.key, r.field) for r in PA.value_diff(e, a, "key", fields).collect()}
    assert got == {("k2", "t"), ("k2", "n")}


def test_merge_by_priority_and_orphans(spark):
    first = spark.createDataFrame([(1, "A", " "), (2, None, "x")], "id int, name string, city string")
    second = spark.createDataFrame([(1, "a", "Oslo"), (3, "c", "Bergen")], "id int, name string, city string")
    got = {r.id: (r.name, r.city, r._source) for r in R.merge_by_priority(first, second, "id", ["name", "city"]).collect()}
    assert got == {1: ("A", "Oslo", "both"), 2: (None, "x", "first"), 3: ("c", "Bergen", "second")}
    left = spark.createDataFrame([(1, "10"), (2, " "), (3, "99")], "cid int, num string")
    right = spark.createDataFrame([("10", "Ten"), ("20", "Twenty"), (" ", "Blank")], "kn string, name string")
    rows = {(r.cid, r.kn) for r in R.link_with_orphans(left, right, "num", "kn").collect()}
    assert rows == {(1, "10"), (2, None), (3, None), (None, "20"), (None, " ")}


def test_lookup_one_and_union_tagged(spark):
    df = spark.createDataFrame([(1, "k"), (2, "j")], "id int, k string")
    dim = spark.createDataFrame([("k", 5, "late"), ("k", 1, "early")], "k string, seq int, v string")
    got = {r.id: r.v for r in R.lookup_one(df, dim, "k", [F.col("seq")]).collect()}
    assert got == {1: "early", 2: None}
    u = R.union_tagged({"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([("s",)], "y string")})
    assert sorted((r.type, r.x, r.y) for r in u.collect()) == [("a", 1, None), ("b", None, "s")]


def test_best_per_key_with_mixed_directions(spark):
    df = spark.createDataFrame([("e", True, 5), ("e", True, 3), ("e", False, 1)], "k string, active boolean, id int")
    got = R.best_per_key(df, "k", [F.col("active").desc(), F.col("id").asc()]).collect()
    assert [(r.k, r.id) for r in got] == [("e", 3)]


def test_failed_sends_do_not_suppress(spark):
    outbox = spark.createDataFrame([("a", 1, "X"), ("b", 1, "Y")], "msg_key string, seq long, value string")
    outcomes = PU.deliver(outbox, lambda k, v: 200 if k == "a" else 400, sleep=lambda s: None)
    sent = PU.last_sent_bodies(outcomes, outbox)
    requests = spark.createDataFrame([("a", "X"), ("b", "Y")], "request_key string, body string")
    kept = {r.request_key for r in PU.suppress_unchanged(requests, sent, enabled=True).collect()}
    assert kept == {"b"}
    disabled = PU.deliver(outbox, lambda k, v: 200, enabled=False)
    assert PU.last_sent_bodies(disabled, outbox).count() == 0
