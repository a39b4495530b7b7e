"""Full polls of source tables: keys, load counts, upserts and reconciliation.

A poll is a complete snapshot of a source table taken at one ``polled_at``.
Rows whose key is null or blank after trimming cannot load and are counted as
skipped.  Applying polls in time order to a keyed table upserts every key of
the poll and deletes keys the poll lacks, except that a poll with no loadable
row deletes nothing.

The poll to use is found with a one-row aggregate (``max``/``min`` of
``polled_at``) joined back on ``polled_at``: an equi-join against one row,
which Spark broadcasts, and no driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one


def trimmed_key(c: Column | str) -> Column:
    """The key with surrounding white space removed; NULL when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(t != "", t)


def poll(df: DataFrame, which: str = "latest", ts: str = "polled_at") -> DataFrame:
    """Rows of the latest (or earliest) poll."""
    agg = F.max(ts) if which == "latest" else F.min(ts)
    chosen = df.agg(agg.alias(ts))
    return df.join(F.broadcast(chosen), ts, "left_semi")


def loadable(df: DataFrame, key: str) -> DataFrame:
    """Rows with a usable key, the key trimmed in place."""
    return df.withColumn(key, trimmed_key(key)).filter(F.col(key).isNotNull())


def one_per_key(df: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per key; identical rows collapse and, among differing ones, a deterministic one wins.

    The winner is the greatest row by its compared columns, so the same
    duplicates in two polls pick the same row.
    """
    compared = [c for c in df.columns if c != key and c not in exclude]
    return pick_one(df, key, [F.struct(*compared), *[F.col(c) for c in exclude]])


def load_counts(df: DataFrame, key: str, ts: str = "polled_at") -> DataFrame:
    """Per poll: rows that load, rows skipped for an empty key, distinct loadable keys."""
    k = trimmed_key(key)
    return df.groupBy(ts).agg(
        F.count_if(k.isNotNull()).alias("loaded"),
        F.count_if(k.isNull()).alias("skipped"),
        F.count_distinct(k).alias("distinct_keys"),
    )


def reconcile(state_keys: DataFrame, snapshot_keys: DataFrame, key: str) -> DataFrame:
    """Keys of ``state_keys`` that ``snapshot_keys`` lacks, as deletes.

    Refuses (returns no rows) when the snapshot has no usable key, so an empty
    or broken poll never wipes the table.  There is no cap on the number of
    deletes; the guard is a scalar subquery (one aggregate, evaluated once),
    so no key set goes to the Spark driver and no join is needed.
    """
    deletes = state_keys.select(key).distinct().join(snapshot_keys.select(key), key, "left_anti")
    snapshot_size = snapshot_keys.agg(F.count(F.lit(1))).scalar()
    return deletes.filter(snapshot_size > 0)


def upsert(state: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Idempotent last-write-wins: batch rows replace state rows of the same key, other state rows stay."""
    keys = [key] if isinstance(key, str) else list(key)
    return state.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def sync_polls(df: DataFrame, key: str, ts: str = "polled_at") -> DataFrame:
    """The keyed table after applying every poll in time order to an empty table.

    Each non-empty poll replaces the whole table (its keys are upserted, the
    others deleted) and an empty poll changes nothing, so the result is the
    loadable rows of the latest poll that has any, one per key.  No loop over
    polls is needed.
    """
    rows = loadable(df, key)
    return one_per_key(poll(rows, "latest", ts), key, exclude=[ts])


def screen(df: DataFrame, key: str, checks: dict[str, Column] | None = None) -> DataFrame:
    """Add ``_reason``: ``empty_key`` for a null or blank key, else the name of the first failing check.

    ``checks`` maps a reason to a condition that must hold for a row to load
    (an unknown result counts as a failure).  Rows with a NULL ``_reason``
    load; the others are skipped and can be counted per reason.
    """
    reason = F.when(trimmed_key(key).isNull(), F.lit("empty_key"))
    for name, ok in (checks or {}).items():
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    return df.withColumn("_reason", reason)


def screen_counts(screened: DataFrame) -> DataFrame:
    """Rows per outcome (``loaded`` or the skip reason)."""
    return screened.groupBy(F.coalesce(F.col("_reason"), F.lit("loaded")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"))


def reconcile_guarded(state_keys: DataFrame, snapshot_keys: DataFrame, key: str,
                      max_delete_fraction: float | None = None) -> DataFrame:
    """``reconcile`` with an optional further guard: refuse when the deletes exceed a fraction of the state.

    A snapshot holding a small part of the table reads as mass deletes; with
    ``max_delete_fraction`` such a run deletes nothing.  Both counts are
    scalar subqueries, so no key set goes to the Spark driver.
    """
    deletes = reconcile(state_keys, snapshot_keys, key)
    if max_delete_fraction is None:
        return deletes
    n_state = state_keys.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    n_deletes = deletes.agg(F.count(F.lit(1))).scalar()
    return deletes.filter(n_deletes <= n_state * F.lit(max_delete_fraction))


def apply_poll(table: DataFrame, poll_rows: DataFrame, key: str) -> DataFrame:
    """Apply one full poll to a keyed table: upsert its loadable rows, then delete keys it lacks.

    Built from ``upsert`` and ``reconcile``; a poll without a loadable row
    changes nothing, because the reconcile guard refuses and the upsert has no
    rows.  Applying polls one by one in time order gives ``sync_polls``.
    """
    batch = one_per_key(loadable(poll_rows, key), key)
    upserted = upsert(table, batch.select(*table.columns), key)
    deletes = reconcile(table.select(key), batch.select(key), key)
    return upserted.join(deletes, key, "left_anti")
