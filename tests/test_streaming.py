"""Streaming jobs: state after several micro-batches, a restart and a replay equals the batch result.

Input rows are made up for the tests and landed as several Parquet files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from mergeway.sources import cdc as CDC
from mergeway.sources import webhooks as W
from mergeway.sources.tables import SCHEMAS
from mergeway.streaming import jobs as S

SECRET = W.DEFAULT_SECRET
T0 = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def land_file(spark, folder, name, rows, table):
    """Land ``rows`` as one Parquet file in ``folder``, the way a landing process drops files."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    arrow = to_arrow_schema(schema, timestamp_utc=True)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows], arrow), f"{folder}/{name}.parquet")


def hook(seq, topic, key, payload, sig=SECRET):
    return Row(arrival_seq=seq, received_at=T0 + dt.timedelta(minutes=seq), topic=topic, entity_key=key,
               signature=sig, payload=payload)


def contact(cid, dept, number, deleted=False):
    return (f'{{"contactId": {cid}, "nameDepartment": "{dept}", "number": "{number}", '
            f'"emailAddress": "c{cid}@x.example", "_deleted": {"true" if deleted else "false"}}}')


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_landing_stream_restart_and_replay(spark, scratch):
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    land_file(spark, src, "a", [hook(1, "contact", "1", contact(1, "A", "10")),
                                hook(2, "contact", "2", contact(2, "B", "20")),
                                hook(3, "contact", "3", "{broken", SECRET)], "hook_events")
    land_file(spark, src, "b", [hook(5, "contact", "1", contact(1, "A2", "10", deleted=True)),
                                hook(6, "user", "9", '{"personId": 9}', "wrong")], "hook_events")
    S.land_webhooks(spark, src, out, max_files_per_trigger=1, snapshot_every=2)
    # restart: new files arrive, one is an older replay of key 1 and one repeats a processed delivery
    land_file(spark, src, "c", [hook(4, "contact", "1", contact(1, "old", "10")),
                                hook(2, "contact", "2", contact(2, "B", "20"))], "hook_events")
    S.land_webhooks(spark, src, out, max_files_per_trigger=1, snapshot_every=2)
    all_rows = spark.read.schema(SCHEMAS["hook_events"]).parquet(f"{src}/*")
    assert sorted_rows(S.read_landing(spark, out)) == sorted_rows(W.landing_table(all_rows, SECRET))
    assert sorted_rows(S.read_quarantine(spark, out).select("arrival_seq", "topic", "entity_key", "reason")) == \
        sorted_rows(W.quarantine(all_rows, SECRET).select("arrival_seq", "topic", "entity_key", "reason"))
    landed = {r.entity_key: r for r in S.read_landing(spark, out).collect()}
    assert landed["1"].deleted and landed["1"].arrival_seq == 5


def change(id_, op, lsn, state="ACTIVE"):
    return Row(id_=id_, op=op, lsn=lsn, commit_ts=T0, proc_inst_id_=id_, business_key_="b", proc_def_key_="prosjekt_x",
               proc_def_id_="d", start_time_=None, end_time_=None, duration_=lsn, start_user_id_="u", state_=state)


def test_cdc_stream_restart_and_replay(spark, scratch):
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    land_file(spark, src, "a", [change("p1", "r", 1), change("p2", "c", 2)], "process_changes")
    land_file(spark, src, "b", [change("p1", "u", 3, "COMPLETED"), change("p2", "d", 4)], "process_changes")
    S.apply_cdc_stream(spark, src, out, max_files_per_trigger=1, snapshot_every=2)
    # after a restart: an old change of p2 arrives late, and a delivered change repeats
    land_file(spark, src, "c", [change("p2", "u", 2), change("p1", "u", 3, "COMPLETED"),
                                change("p3", "c", 5)], "process_changes")
    S.apply_cdc_stream(spark, src, out, max_files_per_trigger=1, snapshot_every=2)
    got = S.read_cdc(spark, out)
    all_rows = spark.read.schema(SCHEMAS["process_changes"]).parquet(f"{src}/*")
    assert sorted_rows(got) == sorted_rows(CDC.process_instances(all_rows))
    assert {r.id_: r.state_ for r in got.collect()} == {"p1": "COMPLETED", "p3": "ACTIVE"}


def test_snapshots_were_written_and_are_read(spark, scratch):
    from mergeway.streaming import log as LOG

    src = f"{scratch}/src"
    out = f"{scratch}/out"
    for i in range(5):
        land_file(spark, src, f"f{i}", [hook(10 + i, "contact", str(i % 2), contact(i % 2, f"D{i}", "10"))],
                  "hook_events")
    S.land_webhooks(spark, src, out, max_files_per_trigger=1, snapshot_every=2)
    assert LOG.committed_snapshots(spark, f"{out}/landing") == [1, 3]
    got = {r.entity_key: r.arrival_seq for r in S.read_landing(spark, out).collect()}
    assert got == {"0": 14, "1": 13}


def test_refresh_batch_replayed_under_the_same_id_changes_nothing(spark, scratch):
    from mergeway.sources.tables import SCHEMAS as TS

    out = f"{scratch}/out"
    erp = spark.createDataFrame([], TS["erp_customers"])
    crm = spark.createDataFrame([], TS["crm_contacts"])
    b0 = spark.createDataFrame([hook(1, "contact", "1", contact(1, "One", "10"))], TS["hook_events"])
    b1 = spark.createDataFrame([hook(2, "contact", "1", contact(1, "One", "20")),
                                hook(3, "contact", "2", contact(2, "Two", "20"))], TS["hook_events"])
    S.refresh_master(spark, b0, 0, out, erp, crm)
    S.refresh_master(spark, b1, 1, out, erp, crm)
    once = sorted_rows(S.read_master(spark, out, erp, crm))
    S.refresh_master(spark, b1, 1, out, erp, crm)
    assert sorted_rows(S.read_master(spark, out, erp, crm)) == once
    assert sorted(r[:2] for r in once) == [(1, "20"), (2, "20")]


def test_recent_failures_stream_drops_repeats(spark, scratch):
    from mergeway.streaming import failures as FA
    from mergeway.streaming import log as LOG

    src = f"{scratch}/src"
    out = f"{scratch}/out"
    t0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [Row(failure_id="f1", failed_at=t0 + dt.timedelta(minutes=1), destination="d", reason="x"),
            Row(failure_id="f2", failed_at=t0 + dt.timedelta(minutes=11), destination="d", reason="y")]
    repeat = [Row(failure_id="f1", failed_at=t0 + dt.timedelta(minutes=2), destination="d", reason="x")]
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(spark.createDataFrame([], FA.FAILURE_SCHEMA).schema, timestamp_utc=True)
    os.makedirs(src, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows], arrow), f"{src}/a.parquet")
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in repeat], arrow), f"{src}/b.parquet")
    stream = spark.readStream.schema(FA.FAILURE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    query = (FA.recent_failures_stream(stream).writeStream
             .foreachBatch(lambda df, bid: LOG.write_batch(df, out, bid))
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    got = LOG.read_batches(spark, out, "report_at timestamp, failure_id string, failed_at timestamp, "
                                       "destination string, reason string")
    counts = {r.failure_id: r["count"] for r in got.groupBy("failure_id").count().collect()}
    assert counts == {"f1": 3, "f2": 3}
