"""Record-resolution operators: picking one row per key and joining without fan-out.

All of them are compositions of Spark joins, grouped aggregates and windows.
Grouped ``max_by``/``min_by`` is preferred over ``row_number`` windows where a
whole row is picked: it aggregates partially before the shuffle, so a key with
a huge number of rows costs one row per input partition, not one task holding
all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def pick_one(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], *, highest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest (or least) ``order`` tuple.

    ``order`` must be a total order for a deterministic result; add the row's
    own id as the last element.  Implemented as a grouped ``max_by``/``min_by``
    over a struct of all other columns.
    """
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    pick = F.max_by if highest else F.min_by
    return (
        df.groupBy(*keys)
        .agg(pick(F.struct(*rest), ordering).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return df.dropDuplicates()


def best_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY key ORDER BY order) = 1``.

    Spark plans the filter on the row number as a ``WindowGroupLimit`` that
    trims each partition before the shuffle.  Prefer ``pick_one`` when the
    ordering can be expressed as a struct; this form serves orderings that mix
    directions.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def blank_to_null(c: Column) -> Column:
    """Text that is empty or only spaces counts as missing; other text is kept unchanged."""
    return F.when(F.trim(c) != "", c)


def merge_by_priority(first: DataFrame, second: DataFrame, key: str, fields: Sequence[str],
                      *, blank_is_null: bool = True) -> DataFrame:
    """Full outer join of two sources on ``key``; each field takes the first source's value, else the second's.

    Blank text counts as missing when ``blank_is_null``.  ``_source`` tells
    which sides held the key: ``first``, ``second`` or ``both``.
    """
    a = first.select(key, *[F.col(f).alias(f"_a_{f}") for f in fields], F.lit(True).alias("_in_a"))
    b = second.select(key, *[F.col(f).alias(f"_b_{f}") for f in fields], F.lit(True).alias("_in_b"))
    joined = a.join(b, key, "full")

    def pick(f: str) -> Column:
        x, y = F.col(f"_a_{f}"), F.col(f"_b_{f}")
        if blank_is_null and dict(joined.dtypes)[f"_a_{f}"] == "string":
            x, y = blank_to_null(x), blank_to_null(y)
        return F.coalesce(x, y).alias(f)

    source = (F.when(F.col("_in_a") & F.col("_in_b"), F.lit("both"))
              .when(F.col("_in_a"), F.lit("first")).otherwise(F.lit("second")))
    return joined.select(key, *[pick(f) for f in fields], source.alias("_source"))


def link_with_orphans(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join ``left`` to ``right``, then add the ``right`` rows that no ``left`` row matched.

    Blank keys never match.  ``right`` should hold one row per key (use
    ``pick_one``) so the join cannot fan out.  Unmatched right rows come out
    with NULL left columns.  The anti join runs against the distinct matched
    keys, a pre-aggregate, so a key many left rows share does not skew it.
    """
    lk = blank_to_null(F.col(left_key))
    l2 = left.withColumn("_lk", lk)
    r2 = right.withColumn("_rk", blank_to_null(F.col(right_key)))
    linked = l2.join(r2, l2["_lk"] == r2["_rk"], "left")
    matched = l2.filter(F.col("_lk").isNotNull()).select(F.col("_lk").alias("_rk")).distinct()
    orphans = r2.join(matched, "_rk", "left_anti")
    return linked.drop("_lk").unionByName(orphans, allowMissingColumns=True).drop("_rk")


def lookup_one(df: DataFrame, dim: DataFrame, on: str, order: Sequence[Column], *,
               highest: bool = False, how: str = "left") -> DataFrame:
    """Reduce ``dim`` to one row per ``on`` first, so the join cannot fan out."""
    return df.join(pick_one(dim, on, order, highest=highest), on, how)


def lookup_unambiguous(df: DataFrame, dim: DataFrame, df_key: str, dim_key: str) -> DataFrame:
    """Inner join to ``dim`` rows whose key occurs exactly once in ``dim``."""
    counted = dim.groupBy(dim_key).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[
        c for c in dim.columns if c != dim_key])).alias("_row"))
    unique = counted.filter(F.col("_n") == 1).select(
        dim_key, *[F.col("_row")[c].alias(c) for c in dim.columns if c != dim_key])
    return df.join(unique, df[df_key] == unique[dim_key], "inner")


def threshold_lookup(df: DataFrame, bands: DataFrame, row_key: str, on: Sequence[tuple[str, str]], value: str,
                     bound: str, label: str, out: str, default: str | None = None) -> DataFrame:
    """Label each row by the band with equal ``on`` keys and the lowest ``bound >= value``.

    The only range join: an equi-join on the band keys with the range as a
    residual predicate, then one ``min_by`` per row, joined back on
    ``row_key`` (a column unique per row).
    """
    b = bands.select(*[F.col(r).alias(f"_b_{r}") for _, r in on], F.col(bound).alias("_b_bound"),
                     F.col(label).alias("_b_label"))
    rows = df.select(row_key, *[l for l, _ in on], value)
    cond = [rows[l] == b[f"_b_{r}"] for l, r in on] + [b["_b_bound"] >= rows[value]]
    hits = (rows.join(b, cond, "inner")
            .groupBy(row_key).agg(F.min_by("_b_label", "_b_bound").alias(out)))
    res = df.join(hits, row_key, "left")
    if default is not None:
        res = res.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return res


def split_list(c: Column, sep: str = ",") -> Column:
    """Comma-separated text to a list of trimmed, non-empty elements."""
    return F.filter(F.transform(F.split(c, sep), lambda x: F.trim(x)), lambda x: x != "")


def union_tagged(sources: dict[str, DataFrame], tag: str = "type") -> DataFrame:
    """``UNION ALL`` of sources with different columns, NULL-padded, each row tagged with its source name."""
    out = None
    for name, df in sources.items():
        df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def resolve_primary_sibling(df: DataFrame, key: str, is_primary: Column, out: str | None = None) -> DataFrame:
    """Null a non-primary row's ``key`` when a primary row holds the same key.

    ``bool_or`` over the key is a grouped aggregate joined back, so the
    shuffle carries one row per key rather than every row of a hot key.
    """
    out = out or key
    flagged = df.withColumn("_primary", F.coalesce(is_primary, F.lit(False)))
    owners = (flagged.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.bool_or("_primary").alias("_has_primary")))
    joined = flagged.join(owners, key, "left")
    return joined.withColumn(
        out, F.when(F.col("_primary") | ~F.coalesce(F.col("_has_primary"), F.lit(False)), F.col(key))
    ).drop("_primary", "_has_primary")


def extract_page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
                 row_no: str = "row_no") -> DataFrame:
    """One page of a sorted table: skip ``offset`` rows, return the next ``limit``, numbered from 1.

    A top-k: Spark plans ``orderBy().offset().limit()`` as a
    ``TakeOrderedAndProject`` that keeps ``offset + limit`` rows per
    partition, never a full sort.
    """
    page = df.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn(row_no, F.row_number().over(w).cast("int"))
