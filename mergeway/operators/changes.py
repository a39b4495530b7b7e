"""Change streams between keyed tables.

``diff_changes`` turns two versions of a keyed table into inserts, updates and
deletes with one full outer join on the key; updates that change nothing are
dropped by a null-safe comparison of the compared columns.  ``compact_changes``
reduces a change log to one net change per key and batch with a grouped
``max_by``, which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE, UPSERT = "insert", "update", "delete", "upsert"


def diff_changes(before: DataFrame, after: DataFrame, key: str | Sequence[str], compared: Sequence[str],
                 carried: Sequence[str] | None = None) -> DataFrame:
    """Changes that turn ``before`` into ``after``; both hold one row per key.

    Output: the key, ``op`` and the ``carried`` columns (default: ``compared``)
    taken from ``after``, or from ``before`` for deletes.  NULL equals only
    NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = list(compared if carried is None else carried)
    cols = sorted(set(compared) | set(carried))
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full")
    same = F.struct(*[F.col(f"_b_{c}") for c in compared]).eqNullSafe(
        F.struct(*[F.col(f"_a_{c}") for c in compared]))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    op = (F.when(in_a & ~in_b, F.lit(INSERT))
          .when(in_b & ~in_a, F.lit(DELETE))
          .when(~same, F.lit(UPDATE)))
    return (
        j.withColumn("op", op)
        .filter(F.col("op").isNotNull())
        .select(*keys, "op", *[
            F.when(F.col("op") == DELETE, F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c)
            for c in carried])
    )


def apply_changes(table: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Apply a change set (``op`` in insert, update, upsert, delete) to a keyed table."""
    keys = [key] if isinstance(key, str) else list(key)
    untouched = table.join(changes.select(*keys), keys, "left_anti")
    live = changes.filter(F.col("op") != DELETE).drop("op").select(*table.columns)
    return untouched.unionByName(live)


def compact_changes(changes: DataFrame, key: Sequence[str], seq: str, batch: Column | None = None,
                    deleted: str = "deleted") -> DataFrame:
    """One net change per key (and batch): the latest change wins; ``changes`` counts the merged ones."""
    df = changes if batch is None else changes.withColumn("batch", batch)
    group = (["batch"] if batch is not None else []) + list(key)
    return (
        df.groupBy(*group)
        .agg(F.max_by(F.struct(seq, deleted), F.col(seq)).alias("_last"),
             F.count_distinct(seq).alias("changes"))
        .select(*group, F.col(f"_last.{seq}").alias(seq),
                F.when(F.col(f"_last.{deleted}"), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("op"),
                "changes")
    )


def feed_start(before: DataFrame, changes: DataFrame, columns: Sequence[str], *, snapshot: bool = True) -> DataFrame:
    """Start a feed with a full snapshot (seq 1, all ``before`` rows as inserts) followed by the changes (seq 2),
    or with the changes alone."""
    rows = changes.select(*columns).withColumn("seq", F.lit(2))
    if snapshot:
        first = before.withColumn("op", F.lit(INSERT)).select(*columns).withColumn("seq", F.lit(1))
        rows = first.unionByName(rows)
    return rows
