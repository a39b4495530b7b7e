"""Parity and data-quality checks as distributed table comparisons.

Counts, key sets and field values of two tables are compared with grouped
aggregates and joins; nothing is collected to the Spark driver and there is no row
cap, so the checks run at any table size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

OK, WARN, MISMATCH = "OK", "WARN", "MISMATCH"


def count_status(diff: Column, tolerance: int) -> Column:
    """``OK`` when equal, ``WARN`` within ``tolerance`` rows, else ``MISMATCH``."""
    return (F.when(diff == 0, F.lit(OK)).when(F.abs(diff) <= tolerance, F.lit(WARN))
            .otherwise(F.lit(MISMATCH)))


def count_parity(expected: DataFrame, actual: DataFrame, group: str = "dataset", tolerance: int = 5) -> DataFrame:
    """Compare row counts per group: ``expected`` and ``actual`` hold ``group`` and ``n`` columns."""
    e = expected.select(group, F.col("n").alias("expected"))
    a = actual.select(group, F.col("n").alias("actual"))
    j = e.join(a, group, "full").select(
        group, F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    diff = F.col("actual") - F.col("expected")
    return j.select(group, "expected", "actual", diff.alias("diff"), count_status(diff, tolerance).alias("status"))


def key_parity(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys found on one side only: ``side`` is ``missing`` (expected only) or ``extra`` (actual only).

    Keys compare exactly; nothing is normalized.
    """
    keys = list(keys)
    e = expected.select(*keys).distinct().withColumn("_e", F.lit(True))
    a = actual.select(*keys).distinct().withColumn("_a", F.lit(True))
    j = e.join(a, keys, "full")
    side = F.when(F.col("_a").isNull(), F.lit("missing")).when(F.col("_e").isNull(), F.lit("extra"))
    return j.select(*keys, side.alias("side")).filter(F.col("side").isNotNull())


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization (Spark has no native form of it); vectorized over Arrow batches."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)


@dataclass(frozen=True)
class Field:
    """A compared field: ``kind`` is ``text``, ``number`` or ``time``."""
    name: str
    kind: str


def _typed_equal(e: Column, a: Column, kind: str, rel_tol: float) -> Column:
    """Equality of two typed values; for text this is byte equality (NFC is applied later, to differing pairs only)."""
    if kind == "number":
        same = F.abs(e - a) <= F.lit(rel_tol) * F.greatest(F.abs(e), F.abs(a))
    elif kind == "time":
        same = F.date_trunc("second", e) == F.date_trunc("second", a)
    else:
        same = e == a
    return (e.isNull() & a.isNull()) | (e.isNotNull() & a.isNotNull() & same)


def value_diff(expected: DataFrame, actual: DataFrame, key: str, fields: Sequence[Field],
               rel_tol: float = 1e-6) -> DataFrame:
    """One row per (key, field) whose values differ, for keys present on both sides.

    Both inputs hold one row per key.  NULL equals only NULL; text compares
    after NFC normalization; numbers within a relative tolerance; times
    truncated to the second.  The join shuffles both sides on the key once;
    the per-field comparison is an array of structs exploded with ``inline``.
    Unicode normalization has no native Spark function, so it runs as an
    Arrow-batched Python helper, and only on text pairs that already differ
    byte for byte.
    """
    e = expected.select(key, *[F.col(f.name).alias(f"_e_{f.name}") for f in fields])
    a = actual.select(key, *[F.col(f.name).alias(f"_a_{f.name}") for f in fields])
    j = e.join(a, key, "inner")
    candidates = F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.lit(f.kind == "text").alias("is_text"),
                 F.col(f"_e_{f.name}").cast("string").alias("expected"),
                 F.col(f"_a_{f.name}").cast("string").alias("actual"),
                 (~_typed_equal(F.col(f"_e_{f.name}"), F.col(f"_a_{f.name}"), f.kind, rel_tol)).alias("differs"))
        for f in fields])
    differing = j.select(key, F.inline(candidates)).filter("differs")
    normalized_same = (F.col("is_text") & F.col("expected").isNotNull() & F.col("actual").isNotNull()
                       & (nfc(F.col("expected")) == nfc(F.col("actual"))))
    return (differing.filter(~normalized_same)
            .select(F.col(key).alias("key"), "field", "expected", "actual"))


def unkeyed_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Order-independent multiset comparison without a key.

    Each distinct row value occurs ``a`` times in ``first`` and ``b`` in
    ``second``; rows with ``a != b`` come out with ``side`` and the surplus
    ``n``.  One grouped sum over the union, in which NULL equals NULL.
    """
    cols = first.columns
    both = first.withColumn("_d", F.lit(1)).unionByName(second.select(*cols).withColumn("_d", F.lit(-1)))
    counted = both.groupBy(*cols).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    return counted.select(
        F.when(F.col("_net") > 0, F.lit("first")).otherwise(F.lit("second")).alias("side"),
        F.abs("_net").cast("bigint").alias("n"), *cols)


# Constraint checks: each builds a one-row DataFrame (check, failures).

def not_null(column: str):
    def run(df: DataFrame) -> DataFrame:
        return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
            F.lit(f"not_null {column}").alias("check"), "failures")
    return run


def unique(column: str):
    def run(df: DataFrame) -> DataFrame:
        groups = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        return groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failures")).select(
            F.lit(f"unique {column}").alias("check"), "failures")
    return run


def accepted_values(column: str, values: Sequence[str]):
    def run(df: DataFrame) -> DataFrame:
        bad = F.col(column).isNotNull() & ~F.col(column).isin(*values)
        return df.agg(F.count_if(bad).alias("failures")).select(
            F.lit(f"accepted_values {column}").alias("check"), "failures")
    return run


def relationship(name: str, child_keys: DataFrame, parent: DataFrame, parent_key: str):
    """Distinct child key values that equal no ``parent_key`` of ``parent``."""
    def run(df: DataFrame) -> DataFrame:
        keys = child_keys.select(F.col(child_keys.columns[0]).alias("_k")).distinct()
        orphans = keys.join(parent.select(F.col(parent_key).alias("_k")), "_k", "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"relationships {name}").alias("check"), "failures")
    return run


def check_constraints(df: DataFrame, checks) -> DataFrame:
    """Run constraint checks on ``df``: one row per check with its failure count and ``passed``."""
    out = None
    for check in checks:
        r = check(df)
        out = r if out is None else out.unionByName(r)
    return out.select("check", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def parity_status(expected: Column, actual: Column, missing: Column, extra: Column, diff_fields: Column) -> Column:
    """``EMPTY_EXPECTED``, ``EMPTY_ACTUAL``, ``ID_MISMATCH``, ``DIFFERENCES`` or ``PARITY``, in that precedence."""
    return (F.when(expected == 0, F.lit("EMPTY_EXPECTED"))
            .when(actual == 0, F.lit("EMPTY_ACTUAL"))
            .when(missing + extra > 0, F.lit("ID_MISMATCH"))
            .when(diff_fields > 0, F.lit("DIFFERENCES"))
            .otherwise(F.lit("PARITY")))
