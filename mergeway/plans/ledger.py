"""Single-table ERP feeds: each is a key, a filter and recoded columns, published as JSON rows.

A feed is declared as a ``Feed``: the destination name, the key columns, a
filter and the output columns as expressions.  Rows are reduced to one per key
(the latest by a declared order) before publishing, so a keyed destination
never receives two rows for one key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions import clean as C
from mergeway.operators.resolve import pick_one


@dataclass
class Feed:
    name: str
    key: Sequence[str]
    where: Column
    columns: dict[str, Column]
    order: Sequence[Column] = field(default_factory=list)


def publish_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """``feed, key, value``: one JSON row per key of the filtered, recoded table."""
    rows = df.filter(feed.where).select(*[c.alias(n) for n, c in feed.columns.items()])
    rows = pick_one(rows, list(feed.key), list(feed.order) or [F.struct(*rows.columns)])
    key = F.concat_ws(":", *[F.col(k).cast("string") for k in feed.key])
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(feed.name).alias("feed"), key.alias("key"), value.alias("value"))


def lease_area_feeds(areas: DataFrame, as_of: dt.date) -> list[Feed]:
    """Feeds of the ERP's rentable-area table.

    * ``rental_objects``: one row per rental object active on ``as_of`` (no end
      date, or an end date on or after it), with its building, area type,
      floor and validity; the latest area record wins.
    * ``vacant_areas``: areas without a contract (``-``), keyed by building and
      rental object, area rounded to 2 places and floor cut to 10 characters.
    """
    active = F.col("til_dato").isNull() | (F.to_date("til_dato") >= F.lit(as_of))
    objects = Feed(
        name="rental_objects", key=["Id"],
        where=F.col("leieobjekt_id").isNotNull() & active,
        columns={"Id": F.col("leieobjekt_id"), "Bygg": F.col("bygg_id"), "Type": F.upper(F.trim("areal_type")),
                 "Etasje": C.fit_text(F.col("etasje"), 10), "Firma": F.upper(F.col("firma")),
                 "GyldigFra": F.col("fra_dato"), "GyldigTil": F.col("til_dato"), "_id": F.col("_id")},
        order=[F.col("GyldigFra"), F.col("_id")],
    )
    vacant = Feed(
        name="vacant_areas", key=["Bygg", "Id"],
        where=(F.col("kontrakt_id") == "-") & F.col("bygg_id").isNotNull(),
        columns={"Bygg": F.col("bygg_id"), "Id": F.col("leieobjekt_id"),
                 "Areal": F.round(F.coalesce(F.col("fysisk_areal"), F.lit(0.0)).cast("decimal(38,10)"), 2),
                 "LedigAreal": F.round(F.coalesce(F.col("ledig_areal"), F.lit(0.0)).cast("decimal(38,10)"), 2),
                 "Etasje": C.fit_text(F.col("etasje"), 10), "_id": F.col("_id")},
        order=[F.col("_id")],
    )
    return [objects, vacant]


def ledger_feeds(areas: DataFrame, as_of: dt.date) -> DataFrame:
    out = None
    for feed in lease_area_feeds(areas, as_of):
        rows = publish_feed(areas, feed)
        out = rows if out is None else out.unionByName(rows)
    return out
