"""Destination tables against feeds built anew for every run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mergeway.operators import destinations as DE
from mergeway.plans import destination_sync as DS
from mergeway.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark):
    """The smallest tables, with a third poll between the two: a part of the first, some of it changed."""
    from tests.conftest import data_dir
    t = Tables(spark, data_dir("sf0.001"))
    polls = t.erp_customers
    first = polls.agg(F.min("polled_at")).first()[0]
    between = (polls.filter(F.col("polled_at") == first).filter("crc32(_id) % 4 > 0")
               .withColumns({"polled_at": F.lit(first + dt.timedelta(days=90)), "navn": F.when(F.expr("crc32(_id) % 3 = 0"), "Nytt navn").otherwise(F.col("navn"))}))
    return polls.union(between).persist(), t.crm_contacts, t.hook_events.persist(), t.lease_contracts, t.contract_lines


def keyed(df, key):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_late_and_unusable_deliveries(spark, inputs):
    """Made-up deliveries: one landed late, one without a contact id, one that deletes."""
    at = lambda hour: dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)
    body = lambda contact, name, more="": f'{{"contactId": {contact}, "nameDepartment": "{name}"{more}}}'
    rows = [(5, at(1), "a", body(1, "new")), (3, at(3), "a", body(1, "landed earlier")), (6, at(5), "a", '{"name": "no id"}'),
            (7, at(1), "b", body(2, "two")), (8, at(3), "c", body(2, "two again")), (9, at(5), "c", body(2, "two", ', "_deleted": true')), (10, at(9), "d", body(4, "after"))]
    events = spark.createDataFrame([(s, t, "contact", k, "whk-7f3a9c21", p) for s, t, k, p in rows], inputs[2].schema)
    runs = [int(at(h).timestamp() * 1e6) for h in (2, 4, 6)]
    found = {(r.run, r.contactId): r.nameDepartment for r in DS.contacts_by_run(events, runs).collect()}
    assert found == {(1, 1): "new", (2, 1): "new", (1, 2): "two", (2, 2): "two again"}


def test_a_failed_sync_leaves_destinations_as_they_were(spark, scratch, monkeypatch):
    feed = lambda rows: lambda new: {"t": spark.createDataFrame(rows, "run int, k string, v int")}
    monkeypatch.setattr(DE, "MOST_PARTS", 2)
    held = lambda at=None: {tuple(r) for r in DE.read_destination(spark, scratch, "t", "k", at).select("k", "v").collect()}
    assert DE.read_destination(spark, scratch, "t", "k") is None
    assert DE.sync(spark, scratch, [], {"t": "k"}, feed([])).count() == 0
    DE.sync(spark, scratch, [10], {"t": "k"}, feed([(1, "a", 1), (1, "b", None)]))

    def broken(new):
        return feed([(1, "a", 2)])(new) | {"missing": None}
    with pytest.raises(KeyError):
        DE.sync(spark, scratch, [20], {"t": "k"}, broken)
    assert held() == {("a", 1), ("b", None)}
    DE.sync(spark, scratch, [10, 20], {"t": "k"}, feed([(1, "b", None), (1, "c", 3)]))
    DE.sync(spark, scratch, [30, 40], {"t": "k"}, feed([(1, "a", 1), (2, "a", 1), (2, "c", 4)]))  # more parts than are kept
    assert held() == {("a", 1), ("c", 4)} and held(30) == {("a", 1)} and held(10) == {("a", 1), ("b", None)}
    DE.sync(spark, scratch, [50], {"t": "k"}, feed([(1, "c", 5)]))
    assert held() == {("c", 5)}
    last = DE.read_ledger(spark, scratch).filter("run_at = timestamp_micros(50)").first()
    assert tuple(last)[2:7] == (0, 1, 1, 0, 1)
