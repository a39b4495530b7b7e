"""Laws and writing steps of the poll, feed, backfill, parity and routing jobs."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from mergeway.operators import changes as CH
from mergeway.plans import erp_customers as ER
from mergeway.plans import hooks as HK
from mergeway.plans import legacy as LG
from mergeway.sources import polls as P
from mergeway.sources.tables import Tables
from mergeway.streaming.log import read_newest


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_polls_applied_one_by_one_equal_the_synced_table(spark, odd):
    erp = Tables(spark, odd).erp_customers.select(*ER.CUSTOMER_COLUMNS)
    times = sorted(r.polled_at for r in erp.select("polled_at").distinct().collect())
    table = spark.createDataFrame([], erp.schema)
    for t in times:
        table = P.apply_poll(table, erp.filter(F.col("polled_at") == t), "kundenummer")
        table = spark.createDataFrame(table.collect(), erp.schema)
    assert rows(table) == rows(ER.customer_sync(erp))
    empty_poll = erp.limit(0)
    assert rows(P.apply_poll(table, empty_poll, "kundenummer")) == rows(table)


def test_snapshot_upsert_is_idempotent_and_deletes_nothing(spark, small):
    erp = Tables(spark, small).erp_customers
    out = ER.snapshot_upsert(erp)
    batch = ER._side(erp, "latest").select(*out.columns)
    assert rows(P.upsert(out, batch, "kundenummer")) == rows(out)
    earliest = ER._side(erp, "earliest").select("kundenummer")
    assert earliest.join(out, "kundenummer", "left_anti").count() == 0


def test_feed_start_replays_into_the_latest_poll(spark, small):
    erp = Tables(spark, small).erp_customers
    feed = ER.feed_start(erp, snapshot=True)
    table = spark.createDataFrame([], "kundenummer string, navn string, kontakt_epost string")
    for seq in (1, 2):
        table = CH.apply_changes(table, feed.filter(F.col("seq") == seq).drop("seq"), "kundenummer")
    latest = ER._side(erp, "latest").select("kundenummer", "navn", "kontakt_epost")
    assert rows(table) == rows(latest)


def test_backfill_writes_in_one_step_or_not_at_all(spark, small, scratch):
    export = Tables(spark, small).legacy_export
    target = f"{scratch}/customers"
    assert LG.write_backfill(export, target) is True
    assert read_newest(spark, target).count() == LG.legacy_backfill(export).count()
    # a made-up customer entity without a key blocks the whole backfill
    bad = spark.createDataFrame([("x1", "customer", 1 << 60, False, '{"_id": "x1", "c:navn": "No key"}')],
                                export.schema)
    before = read_newest(spark, target).count()
    assert LG.write_backfill(export.unionByName(bad), target) is False
    assert LG.legacy_backfill(export.unionByName(bad)).count() == 0
    assert read_newest(spark, target).count() == before


def test_parity_report_files(spark, small, scratch):
    t = Tables(spark, small)
    customers = ER.customer_sync(t.erp_customers)
    counts = LG.count_parity(t.legacy_export, customers, t.contract_lines, t.erp_buildings)
    keys = LG.key_parity(t.legacy_export, customers, t.contract_lines, t.erp_buildings)
    diffs = LG.value_diff(t.legacy_export, customers, t.contract_lines)
    report = LG.parity_report(counts, keys, diffs)
    LG.write_report(report, diffs, scratch)
    assert spark.read.option("header", True).csv(f"{scratch}/summary").count() == report.count()
    assert spark.read.option("header", True).csv(f"{scratch}/differences").count() == diffs.count()
    statuses = {r.dataset: r.status for r in report.collect()}
    assert set(statuses) == {"customer", "contract-line", "building"}


def test_routed_messages_written_apart(spark, small, scratch):
    routed = HK.message_routing(Tables(spark, small).hook_events)
    HK.write_routed(routed, f"{scratch}/routed")
    written = {p.split("status=")[1] for p in glob.glob(f"{scratch}/routed/status=*")}
    counts = {r.status: r.messages for r in HK.routing_counts(routed).collect()}
    assert written == set(counts)
    assert sum(counts.values()) == routed.count()
