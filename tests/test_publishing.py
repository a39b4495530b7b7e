"""Jobs that write: what lies in the target folder after one run, and after a repeated one."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from mergeway import jobs
from mergeway.operators import destinations as DE
from mergeway.plans import typed_polls as TP
from mergeway.streaming import log as LOG
from tests.conftest import data_dir

FIRST, SECOND = (dt.datetime(2025, 12, d, tzinfo=dt.timezone.utc) for d in (30, 31))


def test_tables_follow_their_jobs(spark, scratch, monkeypatch):
    base = data_dir("sf0.001")
    cut = lambda job: lambda spark, base: job(spark, base).filter("crc32(cast(kundenummer as string)) % 5 > 0")
    whole = jobs.PUBLISHED
    assert set(whole) == {"customer_master", "customer_feed", "erp_customers", "workflow_feed", "warehouse_export"}
    two = {name: whole[name] for name in ("customer_master", "customer_feed")}
    monkeypatch.setattr(jobs, "PUBLISHED", {name: (cut(job), key) for name, (job, key) in two.items()})
    jobs.publish_tables(spark, base, scratch, FIRST)
    assert DE.read_destination(spark, scratch, "customer_feed", "kundenummer").count() == cut(jobs.customer_feed)(spark, base).count()
    monkeypatch.setattr(jobs, "PUBLISHED", two)
    changes = {(r.run_at.day, r.destination): r for r in jobs.publish_tables(spark, base, scratch, SECOND).collect()}
    for name, (job, key) in two.items():
        want = sorted(map(tuple, job(spark, base).collect()), key=repr)
        held = DE.read_destination(spark, scratch, name, key)
        assert sorted(map(tuple, held.select(*job(spark, base).columns).collect()), key=repr) == want
        last = changes[max(day for day, other in changes if other == name), name]
        assert last.inserted > 0 and (last.updated, last.deleted, last.rows) == (0, 0, len(want))
    assert jobs.publish_tables(spark, base, scratch, SECOND).count() == len(changes) == 4


def test_outbox_takes_a_run_once(spark, scratch):
    base = data_dir("sf0.001")
    n = jobs.publish_outbox(spark, base, scratch, FIRST).count()
    assert n == jobs.publish_outbox(spark, base, scratch, FIRST).count() == jobs.outbox_messages(spark, base).count() > 0
    both = jobs.publish_outbox(spark, base, scratch, SECOND)
    assert both.groupBy("seq").count().count() == 2 and both.count() == 2 * n


def test_files_of_single_jobs(spark, scratch):
    base = data_dir("sf0.001")
    counts = {r.status: r.messages for r in jobs.route_messages(spark, base, f"{scratch}/routed").collect()}
    assert sum(counts.values()) == jobs.message_routing(spark, base).count() and len(counts) > 1
    assert jobs.backfill_customers(spark, base, f"{scratch}/customers") == (jobs.legacy_backfill(spark, base).count() > 0)
    jobs.write_parity_report(spark, base, f"{scratch}/parity")
    rows = [r for path in glob.glob(f"{scratch}/parity/summary/*.csv") for r in csv.DictReader(open(path))]
    assert {r["dataset"]: r["status"] for r in rows} == {r.dataset: r.status for r in jobs.parity_report(spark, base).collect()}
    for r in jobs.poll_type_load(spark, base, f"{scratch}/typed").collect():
        table, rejected = (LOG.read_newest(spark, f"{scratch}/typed/{part}{r.table_name}") for part in ("", "rejected/"))
        assert dict(table.dtypes)[r.column_name] == "int" and table.filter(F.col(r.column_name).isNotNull()).count() == r.loaded
        assert rejected.filter((F.col("table_name") == r.table_name) & (F.col("column_name") == r.column_name)).count() == r.rejected
    assert {r.table_name for r in jobs.poll_type_load(spark, base).collect()} == set(TP.WHOLE_NUMBERS)
