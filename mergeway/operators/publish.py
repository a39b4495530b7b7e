"""Publishing: keyed upserts, append-only messages, warehouse rows and shaped write-back requests.

Everything up to the network call is a DataFrame transformation.  The only
Python on the executors is the sender in ``deliver``, which runs per
partition over Arrow batches after Spark has grouped messages by key and
sorted them, so per-key order holds while keys are sent in parallel.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.session import run_folder
from mergeway.streaming.log import complete_versions, write_version

DELETE = "delete"


# Keyed upserts (destination tables) ------------------------------------------------------------

def apply_upserts(dest: DataFrame, changes: DataFrame, key: str | Sequence[str], op: str = "op") -> DataFrame:
    """Apply keyed changes (``op`` insert, update, upsert or delete) to a destination table.

    Destination columns the feed lacks keep their stored values for updated
    keys (NULL for new keys); untouched keys stay as they are.  One join of
    the changes against the destination on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    feed_cols = [c for c in changes.columns if c not in keys and c != op]
    live = changes.filter(F.col(op) != DELETE)
    kept = dest.join(changes.select(*keys), keys, "left_anti")
    d = dest.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in dest.columns if c not in keys])
    merged = live.join(d, keys, "left").select(
        *keys, *[F.col(c) if c in feed_cols else F.col(f"_d_{c}").alias(c) for c in dest.columns if c not in keys])
    return kept.unionByName(merged.select(*dest.columns))


def write_upserts(spark, changes: DataFrame, folder: str, key: str | Sequence[str], batch_id: int,
                  schema: str | None = None) -> DataFrame:
    """Apply one batch of changes to the destination table stored under ``folder``, idempotently by batch id.

    Every batch writes a new version of the table, built on the newest
    complete one before it; a replayed batch id is skipped.  Returns the
    destination table after the batch.
    """
    done = complete_versions(spark, folder)
    if batch_id in done:
        return spark.read.parquet(done[batch_id])
    earlier = [number for number in done if number < batch_id]
    if earlier:
        previous = spark.read.parquet(done[max(earlier)])
    elif schema is None:
        previous = changes.filter(F.lit(False)).drop("op")
    else:
        previous = spark.createDataFrame([], schema)
    return write_version(apply_upserts(previous, changes, key), folder, batch_id)


# Messages and warehouse rows -------------------------------------------------------------------

def to_messages(changes: DataFrame, key: str, fields: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """Append-only JSON messages ``(msg_key, value)`` and the columns ``carried``; null fields are written as JSON null."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return changes.select(F.col(key).alias("msg_key"), value.alias("value"), *carried)


def as_list(c: Column | str) -> Column:
    """A repeated warehouse field: ``[x]``, or ``[]`` when x is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_compact(F.array(c))


def upsert_by_key(existing: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows replace existing rows of the same key; other existing rows stay."""
    keys = [key] if isinstance(key, str) else list(key)
    return existing.join(rows.select(*keys), keys, "left_anti").unionByName(rows)


# Named custom-field items ----------------------------------------------------------------------

ITEM_TYPE = "array<struct<name:string,values:array<string>>>"


def patch_named_items(items: Column, desired: Column) -> tuple[Column, Column]:
    """Replace the ``values`` of items whose trimmed, case-insensitive name has a desired value.

    ``desired`` is a MAP<STRING,STRING> from item name to value; blank values
    mean "no opinion" and are ignored.  Other items are kept as they are.
    Returns ``(patched, absent)``: the patched array, NULL when nothing is
    written, and the desired names no item has (never created).
    """
    wanted = F.map_filter(F.transform_keys(desired, lambda k, v: F.lower(F.trim(k))),
                          lambda k, v: v.isNotNull() & (F.trim(v) != ""))
    names = F.transform(F.coalesce(items, F.array().cast(ITEM_TYPE)), lambda i: F.lower(F.trim(i["name"])))
    patched = F.transform(items, lambda i: F.when(
        F.map_contains_key(wanted, F.lower(F.trim(i["name"]))),
        F.struct(i["name"].alias("name"),
                 F.array(F.element_at(wanted, F.lower(F.trim(i["name"])))).alias("values"))).otherwise(i))
    applied = F.exists(F.coalesce(items, F.array().cast(ITEM_TYPE)),
                       lambda i: F.map_contains_key(wanted, F.lower(F.trim(i["name"]))))
    absent = F.filter(F.map_keys(wanted), lambda k: ~F.array_contains(names, k))
    return F.when(applied, patched), absent


# Write-back requests -------------------------------------------------------------------------

def url_path_segment(c: Column) -> Column:
    """URL-encode a path segment, with spaces as ``%20``."""
    return F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))


def nest(prefix: str, fields: dict[str, str]) -> Column:
    """A nested object from flat columns ``{property: column}``; NULL when every property is NULL."""
    s = F.struct(*[F.col(col).alias(prop) for prop, col in fields.items()])
    any_set = F.lit(False)
    for col in fields.values():
        any_set = any_set | F.col(col).isNotNull()
    return F.when(any_set, s)


def shape_requests(df: DataFrame, id_col: str, url_template: str, body: Sequence[Column],
                   wrap: str | None = None) -> DataFrame:
    """Write-back requests ``(request_key, method, url, body)``.

    The id moves into the URL (``url_template`` holds ``{id}``); ``body``
    columns become the JSON body with null properties left out (array
    positions are kept, since ``to_json`` writes nulls inside arrays); an
    optional ``wrap`` puts the body under one property.
    """
    before, after = url_template.split("{id}", 1)
    url = F.concat(F.lit(before), url_path_segment(F.col(id_col)), F.lit(after))
    obj = F.struct(*body)
    if wrap:
        obj = F.struct(obj.alias(wrap))
    return df.select(F.col(id_col).alias("request_key"), F.lit("PATCH").alias("method"), url.alias("url"),
                     F.to_json(obj).alias("body"))


def suppress_unchanged(requests: DataFrame, sent: DataFrame | None, *, enabled: bool = False,
                       key: str = "request_key") -> DataFrame:
    """Drop requests whose body hash equals the last body successfully sent for the key.

    ``sent`` holds ``(request_key, body_sha256)`` of the last successful send
    per key.  Off unless ``enabled``; with it off every request passes.
    """
    hashed = requests.withColumn("body_sha256", F.sha2("body", 256))
    if not enabled or sent is None:
        return hashed
    last = sent.select(key, F.col("body_sha256").alias("_sent"))
    return hashed.join(last, key, "left").filter(
        F.col("_sent").isNull() | (F.col("_sent") != F.col("body_sha256"))).drop("_sent")


def last_sent_bodies(outcomes: DataFrame, messages: DataFrame, *, key: str = "msg_key", seq: str = "seq",
                     value: str = "value") -> DataFrame:
    """``(request_key, body_sha256)`` of the last body sent successfully per key, from delivery outcomes.

    Failed, blocked or disabled sends are not recorded, so they never suppress
    the next request with the same body.
    """
    from mergeway.operators.resolve import pick_one

    sent = outcomes.filter(F.col("status") == "sent").select("msg_key", "seq")
    bodies = messages.select(F.col(key).alias("msg_key"), F.col(seq).cast("long").alias("seq"),
                             F.sha2(F.col(value), 256).alias("body_sha256"))
    last = pick_one(sent.join(bodies, ["msg_key", "seq"]), "msg_key", [F.col("seq")])
    return last.select(F.col("msg_key").alias("request_key"), "body_sha256")


# Delivery ------------------------------------------------------------------------------------

OUTCOME_SCHEMA = "msg_key string, seq long, status string, attempts int, code int"

# Seconds to wait before each retry of a transient failure.
RETRY_DELAYS = (2.0, 4.0, 8.0)
# After this many messages in a row that fail in spite of retries, a partition takes the destination as down.
FAILURES_UNTIL_DOWN = 3


def deliver(outbox: DataFrame, send: Callable[[str, str], int], *, key: str = "msg_key", seq: str = "seq",
            value: str = "value", enabled: bool = True, delays: Sequence[float] = RETRY_DELAYS,
            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send messages in order per key, at least once; returns the written outcomes, one row per message.

    Messages are sent when this is called.  The outcomes are kept in the
    shared checkpoint folder, so reading them any number of times sends nothing.

    Spark groups messages by key into partitions and sorts them by ``seq``;
    each partition is sent by ``send(key, value) -> status code`` over Arrow
    batches.  Status 429 and 5xx are retried after each delay in ``delays``;
    other 4xx fail at once.  After a failure the rest of that key's messages
    wait (``blocked``) so that order holds, and while the destination seems
    to be down, so do those of other keys.  A disabled destination sends
    nothing and reports ``disabled``.
    """
    outcomes = f"{run_folder(outbox.sparkSession, 'delivery')}/outcomes"
    messages = outbox.select(F.col(key).alias("msg_key"), F.col(seq).cast("long").alias("seq"), F.col(value).alias("value"))
    _sending(messages, send, enabled, delays, sleep).write.parquet(outcomes)
    return outbox.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(outcomes)


def deliver_new(outbox: DataFrame, send: Callable[[str, str], int], folder: str, *, portions: int = 32,
                delays: Sequence[float] = RETRY_DELAYS, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send what the outbox (``msg_key, seq, value``) holds beyond each key's stored position; returns this run's outcomes.

    Like ``deliver``, but ``folder`` keeps every outcome.  A key's position is
    the ``seq`` of its last message sent, and messages up to there are never
    sent again, so ``seq`` must grow with every message added to a key.  Keys
    are sent in ``portions``, each of which stores its outcomes before the next
    begins: a run that is stopped repeats at most the portion it was in.
    When a portion only meets a destination that is down, the run ends; what it
    did not reach has no outcome and waits for the next run.
    """
    spark = outbox.sparkSession
    log, positions = f"{folder}/outcomes", f"{folder}/positions"
    done, folded = complete_versions(spark, log), complete_versions(spark, positions)
    last = max(done, default=-1)
    # Positions of earlier runs are folded into one table, so only outcomes later than the newest such table are read.
    known = [spark.read.schema("msg_key string, seq long").parquet(folded[max(folded)])] if folded else []
    later = [path for number, path in done.items() if number > max(folded, default=-1)]
    known += [spark.read.schema(OUTCOME_SCHEMA).parquet(*later).filter("status = 'sent'").select("msg_key", "seq")] if later else []
    messages = outbox.select("msg_key", F.col("seq").cast("long").alias("seq"), "value")
    if known:
        position = reduce(DataFrame.unionByName, known).groupBy("msg_key").agg(F.max("seq").alias("seq"))
        if later:
            position = write_version(position, positions, last)
        reached = position.select(F.col("msg_key").alias("key"), F.col("seq").alias("reached"))
        messages = messages.join(reached, F.col("msg_key").eqNullSafe(F.col("key")), "left").filter("reached is null or seq > reached")
        messages = messages.drop("key", "reached")
    waiting = f"{run_folder(spark, 'delivery')}/waiting"
    messages.withColumn("portion", F.pmod(F.xxhash64("msg_key"), F.lit(portions))).write.partitionBy("portion").parquet(waiting)
    stored = spark.read.schema("msg_key string, seq long, value string, portion long").parquet(waiting)
    outcomes = []
    for portion in range(portions):
        part = stored.filter(F.col("portion") == portion).drop("portion")
        if part.isEmpty():
            continue
        outcomes.append(write_version(_sending(part, send, True, delays, sleep), log, last + 1 + len(outcomes)))
        sent, down = outcomes[-1].agg(F.count_if(F.col("status") == "sent"), F.count_if((F.col("code") == 429) | (F.col("code") >= 500))).first()
        if down and not sent:
            break
    return reduce(DataFrame.unionByName, outcomes, spark.createDataFrame([], OUTCOME_SCHEMA))


def _sending(messages: DataFrame, send: Callable[[str, str], int], enabled: bool, delays: Sequence[float],
             sleep: Callable[[float], None]) -> DataFrame:
    """The outcomes of sending ``msg_key, seq, value``; the messages are sent whenever this is computed."""
    ordered = messages.repartition("msg_key").sortWithinPartitions("msg_key", "seq")
    delays = tuple(delays)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed: set = set()
        in_a_row = 0
        for pdf in batches:
            out = []
            for k, s, v in zip(pdf["msg_key"], pdf["seq"], pdf["value"]):
                if not enabled:
                    out.append((k, s, "disabled", 0, None))
                    continue
                if k in failed or in_a_row >= FAILURES_UNTIL_DOWN:
                    out.append((k, s, "blocked", 0, None))
                    continue
                attempts, code = 0, None
                while True:
                    attempts += 1
                    try:
                        code = int(send(k, v))
                    except Exception:
                        code = 503
                    transient = code == 429 or code >= 500
                    if 200 <= code < 300 or not transient or attempts > len(delays):
                        break
                    sleep(delays[attempts - 1])
                status = "sent" if 200 <= code < 300 else "failed"
                in_a_row = in_a_row + 1 if transient else 0
                if status == "failed":
                    failed.add(k)
                out.append((k, s, status, attempts, code))
            yield pd.DataFrame(out, columns=["msg_key", "seq", "status", "attempts", "code"]).astype(
                {"attempts": "int32", "code": "Int32"})

    return ordered.mapInPandas(run, OUTCOME_SCHEMA)
