"""Destination tables that follow a sequence of runs.

A run states what each destination should hold.  ``sync`` compares every run
with the one before it, stores only the changes, and then writes one ledger
that names the stored parts of all destinations.  Readers go by the newest
ledger, so all destinations of a run appear together, and a sync that stops
halfway leaves no trace in them.  Runs that the ledger holds are not repeated.

Runs are told apart by their time in microseconds since 1970.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeway.operators.changes import DELETE, INSERT, UPDATE
from mergeway.operators.resolve import pick_one
from mergeway.streaming import log as LOG

LEDGER_SCHEMA = ("run_at timestamp, destination string, inserted bigint, updated bigint, deleted bigint, unchanged bigint, "
                 "rows bigint, parts array<string>")
#: Stored parts of one destination; with more, the next sync stores its whole content as one.
MOST_PARTS = 20


Key = str | Sequence[str]


def columns_of(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def run_changes(states: DataFrame, key: Key, last: int) -> DataFrame:
    """What turns each run's rows into those of the next: the key, ``run``, ``op`` and the other columns (null for deletes).

    ``states`` holds one row per ``run`` (0 to ``last``) and key; run 0 is
    what was there before.  A key has at most one row per run, so no task
    gets more than that for it.
    """
    keys = columns_of(key)
    values = [c for c in states.columns if c not in (*keys, "run")]
    in_time = Window.partitionBy(*keys).orderBy("run")
    rows = states.select(*keys, "run", F.struct(*values).alias("row")).withColumns({
        "before": F.lag("row").over(in_time), "seen": F.lag("run").over(in_time), "next": F.lead("run").over(in_time)})
    stayed = F.coalesce(F.col("seen") == F.col("run") - 1, F.lit(False))
    op = F.when(F.col("run") > 0, F.when(~stayed, INSERT).when(~F.col("row").eqNullSafe(F.col("before")), UPDATE))
    gone = (F.col("run") < last) & ~F.coalesce(F.col("next") == F.col("run") + 1, F.lit(False))
    change = lambda run, op, row: F.struct(run.alias("run"), op.alias("op"), row.alias("row"))
    nothing = F.when(F.lit(False), F.col("row"))
    return (rows.select(*keys, F.explode(F.array(change(F.col("run"), op, F.col("row")), change(F.col("run") + 1, F.when(gone, DELETE), nothing))).alias("c"))
            .filter("c.op is not null").select(*keys, "c.run", "c.op", *(F.col("c.row")[v].alias(v) for v in values)))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row per run and destination: what changed, the rows held afterwards, and the stored parts; None before any run."""
    return LOG.read_newest(spark, f"{folder}/ledger")


def read_destination(spark: SparkSession, folder: str, name: str, key: Key, run_at: int | None = None) -> DataFrame | None:
    """What a destination holds after its newest run, or after the run of ``run_at``; None before any run."""
    ledger = read_ledger(spark, folder)
    if ledger is None:
        return None
    rows = ledger.filter(F.col("destination") == name)
    if run_at is not None:
        rows = rows.filter(F.unix_micros("run_at") == run_at)
    last = rows.select(F.unix_micros("run_at").alias("at"), "parts").orderBy(F.desc("at")).first()
    if last is None:
        return None
    entries = spark.read.parquet(*last["parts"]).filter(F.col("at") <= last["at"])
    return pick_one(entries, key, [F.col("at")]).filter(F.col("op") != DELETE).drop("at", "op")


def sync(spark: SparkSession, folder: str, runs: Sequence[int], keys: dict[str, Key],
         feeds: Callable[[list[int]], dict[str, DataFrame]]) -> DataFrame:
    """Bring the destinations under ``folder`` up to date with all ``runs`` later than those of the ledger; returns the ledger.

    ``keys`` names each destination and its key columns.  ``feeds`` gets the
    times of the new runs and returns, per destination, one row per key and
    ``run``, counted from 1 in the order of the times.
    """
    ledger = read_ledger(spark, folder)
    entries = [] if ledger is None else [tuple(r) for r in ledger.withColumn("run_at", F.unix_micros("run_at")).collect()]
    done = max((e[0] for e in entries), default=None)
    new = sorted({r for r in runs if done is None or r > done})
    if not new:
        return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger
    held = {e[1]: e for e in sorted(entries, key=lambda e: e[0])}
    for name, feed in feeds(new).items():
        key = keys[name]
        before = read_destination(spark, folder, name, key)
        states = feed if before is None else feed.unionByName(before.withColumn("run", F.lit(0)))
        at = F.get(F.lit([0, *new]), F.col("run"))
        part = f"{folder}/{name}/{uuid.uuid4().hex}"
        run_changes(states, key, len(new)).withColumn("at", at).drop("run").write.parquet(part)
        counts = {(r["at"], r["op"]): r["count"] for r in spark.read.parquet(part).groupBy("at", "op").count().collect()}
        *_, rows, parts = held.get(name, (0, []))
        parts = [*parts, part]
        for run in new:
            inserted, updated, deleted = (counts.get((run, op), 0) for op in (INSERT, UPDATE, DELETE))
            rows += inserted - deleted
            entries.append((run, name, inserted, updated, deleted, rows - inserted - updated, rows, parts))
        if len(parts) > MOST_PARTS:
            whole = f"{folder}/{name}/{uuid.uuid4().hex}"
            stored = pick_one(spark.read.parquet(*parts), key, [F.col("at")]).filter(F.col("op") != DELETE)
            stored.withColumn("at", F.lit(new[-1])).write.parquet(whole)
            entries[-1] = (*entries[-1][:-1], [whole])
    written = spark.createDataFrame(entries, LEDGER_SCHEMA.replace("run_at timestamp", "run_at bigint")).withColumn("run_at", F.timestamp_micros("run_at"))
    return LOG.write_version(written.coalesce(1), f"{folder}/ledger", len(LOG.complete_versions(spark, f"{folder}/ledger")))
