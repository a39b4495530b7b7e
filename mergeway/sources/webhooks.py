"""Landing of webhook deliveries.

A delivery is accepted when its ``signature`` header equals the shared secret
exactly and its body is one JSON object (possibly encoded once more as a JSON
string).  Accepted deliveries are reduced to the latest one per
``(topic, entity_key)`` by landing order (``arrival_seq``), tombstones
included, so that an older delivery replayed later can never revive a deleted
record.  Rejected deliveries go to a quarantine with their reason.

Plan shape, chosen for scale:

* the signature test is a plain equality, so it reaches the Parquet scan as a
  pushed filter and unsigned rows are never parsed;
* each body is parsed exactly once.  Acceptance is folded into the ordering of
  the ``max_by`` (rejected rows get a NULL order and never win) instead of a
  filter, which Catalyst would push below the projection and so evaluate the
  parser twice;
* the reduction is a grouped ``max_by`` rather than a window: Spark
  aggregates it partially on the map side, so a key holding a large share of
  all deliveries is folded to one row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J

# Shared secret that webhook senders put in the signature header.
DEFAULT_SECRET = "whk-7f3a9c21"

REASON_SIGNATURE = "signature"
REASON_PARSE = "parse"


def signed(events: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Deliveries whose signature equals the secret exactly (no trimming, case matters)."""
    return events.filter(F.col("signature") == F.lit(secret))


def parsed(events: DataFrame, secret: str = DEFAULT_SECRET, keep_text: bool = False) -> DataFrame:
    """Signed deliveries with the body parsed: ``arrival_seq, received_at, topic, entity_key, v``.

    ``v`` is NULL for a body that is not one JSON object; consumers treat such
    rows as rejected (``variant_explode`` and the ``max_by`` order skip them).
    ``keep_text`` adds ``body_text``, the object's text as sent (unwrapped
    once when encoded twice), for rules that depend on the order of keys.
    """
    cols = ["arrival_seq", "received_at", "topic", "entity_key", J.parse_object("payload").alias("v")]
    if keep_text:
        wrapped = F.col("payload").rlike(r"^\s*\"")
        cols.append(F.when(wrapped, F.try_variant_get(F.try_parse_json("payload"), "$", "string"))
                    .otherwise(F.col("payload")).alias("body_text"))
    return signed(events, secret).select(*cols)


def classify(events: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Every delivery with its parsed body ``v`` (signed rows only) and rejection ``reason`` (NULL when accepted).

    Meant to be materialized once (for example persisted inside a streaming
    micro-batch) and then split into the quarantine and the landing.
    """
    sig_ok = F.coalesce(F.col("signature") == F.lit(secret), F.lit(False))
    rows = events.select("arrival_seq", "received_at", "topic", "entity_key", sig_ok.alias("_sig_ok"),
                         F.when(sig_ok, J.parse_object("payload")).alias("v"))
    return rows.withColumn("reason", F.when(~F.col("_sig_ok"), F.lit(REASON_SIGNATURE))
                           .when(F.col("v").isNull(), F.lit(REASON_PARSE))).drop("_sig_ok")


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The quarantine (one row per rejected delivery) from ``classify`` output; only rejected rows are shuffled."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .groupBy("arrival_seq")
        .agg(F.max("topic").alias("topic"), F.max("entity_key").alias("entity_key"),
             F.max("reason").alias("reason"))
    )


def tombstone(v: Column) -> Column:
    """True when the object's top-level ``_deleted`` is JSON ``true``."""
    return F.coalesce(J.boolean(v, "$._deleted"), F.lit(False))


def quarantine(events: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Deliveries that must not load: ``arrival_seq, topic, entity_key, reason``, one row per delivery.

    The signature check comes first, so a row has one reason.  Rows are
    filtered to the rejected ones before copies of one delivery (equal
    ``arrival_seq``) collapse, so only rejected rows are shuffled; the parse
    runs once per row in the filter and again only for rejected rows.
    """
    sig_ok = F.coalesce(F.col("signature") == F.lit(secret), F.lit(False))
    reason = (F.when(~sig_ok, F.lit(REASON_SIGNATURE))
              .when(J.parse_object("payload").isNull(), F.lit(REASON_PARSE)))
    rows = events.select("arrival_seq", "topic", "entity_key", reason.alias("reason"))
    return quarantine_of(rows)


def latest_per_key(rows: DataFrame, key: tuple[str, ...] = ("topic", "entity_key")) -> DataFrame:
    """Reduce parsed deliveries to the accepted one with the highest ``arrival_seq`` per key.

    Output: the key, ``arrival_seq, received_at, v, deleted`` (and ``body_text`` when present).
    """
    carried = ["arrival_seq", "received_at", "v"] + (["body_text"] if "body_text" in rows.columns else [])
    order = F.when(F.col("v").isNotNull(), F.col("arrival_seq"))
    last = F.max_by(F.struct(*carried), order)
    return (
        rows.groupBy(*key)
        .agg(last.alias("_last"))
        .filter(F.col("_last").isNotNull())
        .select(*key, *[f"_last.{c}" for c in carried])
        .withColumn("deleted", tombstone(F.col("v")))
    )


def land(events: DataFrame, secret: str = DEFAULT_SECRET, topics: list[str] | None = None,
         keep_text: bool = False) -> DataFrame:
    """Current state of every ``(topic, entity_key)``, with the body as VARIANT ``v``.

    ``topics`` restricts the work to some topics; the filter reaches the
    Parquet scan, so other topics are never read or parsed.
    """
    if topics is not None:
        events = events.filter(F.col("topic").isin(*topics))
    return latest_per_key(parsed(events, secret, keep_text))


def landing_table(events: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The keyed landing table: ``topic, entity_key, arrival_seq, received_at, payload, deleted``."""
    return land(events, secret).select(
        "topic", "entity_key", "arrival_seq", "received_at",
        F.to_json("v").alias("payload"), "deleted",
    )


def current(events: DataFrame, topic: str, *, with_deleted: bool = False,
            secret: str = DEFAULT_SECRET) -> DataFrame:
    """Current payloads of one topic; tombstoned keys are dropped unless ``with_deleted``."""
    rows = land(events, secret, [topic])
    return rows if with_deleted else rows.filter(~F.col("deleted"))
