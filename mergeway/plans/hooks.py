"""Jobs over the webhook landing log: change compaction, message routing, field types, warehouse export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J
from mergeway.operators.changes import DELETE, UPSERT
from mergeway.operators.history import value_history
from mergeway.plans.entities import company_registry
from mergeway.sources import webhooks as W


def change_history(events: DataFrame) -> DataFrame:
    """Audit trail of all accepted deliveries: every value added, removed or changed, at any depth of the payload."""
    accepted = W.parsed(events, keep_text=True).filter(F.col("v").isNotNull())
    return value_history(accepted, ["topic", "entity_key"], "arrival_seq", "body_text")


def change_compaction(events: DataFrame) -> DataFrame:
    """One net change per (UTC month of arrival, topic, key): the latest accepted delivery wins.

    ``changes`` counts the distinct accepted deliveries merged into it.
    Each body is parsed once, where it lies; only its delete flag is shuffled.
    """
    change = F.when(F.col("v").isNotNull(), F.struct("arrival_seq", W.tombstone(F.col("v")).alias("deleted")))
    rows = W.parsed(events).select(
        F.expr("date_format(convert_timezone('UTC', received_at), 'yyyy-MM')").alias("batch"), "topic", "entity_key", change.alias("change"))
    return (
        rows.groupBy("batch", "topic", "entity_key")
        .agg(F.max("change").alias("last"), F.count_distinct("change.arrival_seq").alias("changes"))
        .filter("last is not null")
        .select("batch", "topic", "entity_key", "last.arrival_seq",
                F.when(F.col("last.deleted"), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("op"),
                F.col("changes").cast("bigint"))
    )


def _id_text(v: Column, path: str) -> Column:
    return F.coalesce(J.integer(v, path).cast("string"), J.text(v, path))


# Where a message's id may be found, in order.
MESSAGE_ID_PATHS = ["$.contactId", "$.ContactId", "$.id", "$.payload.contactId"]


def message_routing(events: DataFrame, topic: str = "contact") -> DataFrame:
    """Route messages: find each message's id; tombstones are skipped, unparseable or id-less ones dead-lettered.

    Each body is parsed where it lies; copies of one delivery (equal
    ``arrival_seq``) collapse afterwards, so the shuffle carries only the
    small routing columns, never the bodies.
    """
    parsed = events.filter(F.col("topic") == topic).select("arrival_seq", J.parse_object("payload").alias("v"))
    msg_id = F.coalesce(*[_id_text(F.col("v"), p) for p in MESSAGE_ID_PATHS])
    status = (F.when(F.col("v").isNull() | F.col("msg_id").isNull() | (F.col("msg_id") == ""), F.lit("dead_letter"))
              .when(W.tombstone(F.col("v")), F.lit("tombstone")).otherwise(F.lit("routed")))
    routed = parsed.withColumn("msg_id", msg_id).select("arrival_seq", "msg_id", status.alias("status"))
    return routed.groupBy("arrival_seq").agg(F.max("msg_id").alias("msg_id"), F.max("status").alias("status"))


def routing_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def write_routed(routed: DataFrame, folder: str) -> None:
    """Write routed messages with dead letters apart: one folder per status. ``folder`` must be new."""
    routed.write.partitionBy("status").parquet(folder)


def json_type_name(t: Column) -> Column:
    """Map Spark's variant type name to ``string``, ``bigint``, ``double``, ``boolean``, ``object``, ``array``."""
    return (F.when(t == "STRING", F.lit("string"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("bigint"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array")))


def payload_field_types(events: DataFrame) -> DataFrame:
    """A column type per top-level payload field and topic, from the first non-null value by arrival order.

    Each body is reduced to its field types where it lies.  Copies of one
    delivery collapse to one row before the fields are spread out, so the
    counts per field are folded before they are shuffled.  Fields that only
    ever hold null are typed ``string``.
    """
    fields = F.map_entries(F.try_variant_get(J.parse_object("payload"), "$", "map<string,variant>"))
    types = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type_name(F.schema_of_variant(f["value"])).alias("type")))
    deliveries = (W.signed(events).select("arrival_seq", "topic", types.alias("types"))
                  .groupBy("arrival_seq", "topic").agg(F.any_value("types", ignoreNulls=True).alias("types")))
    return deliveries.select("arrival_seq", "topic", F.inline("types")).groupBy("topic", "field").agg(
        F.coalesce(F.min_by("type", F.when(F.col("type").isNotNull(), F.col("arrival_seq"))), F.lit("string")).alias("json_type"),
        F.count("*").alias("seen"))


def warehouse_export(events: DataFrame) -> DataFrame:
    """Bureau company records keyed for the warehouse; repeated fields as one-element or empty lists."""
    c = company_registry(events)

    def as_list(col: str) -> Column:
        return F.array_compact(F.array(F.col(col)))

    return c.select("company_id", as_list("orgnr").alias("orgnrs"), as_list("duns").alias("dunss"),
                    as_list("rating").alias("ratings"), "equity_ratio")
