"""CRM projects and sales, and fitting payloads to a declared column set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J
from mergeway.operators.resolve import pick_one
from mergeway.plans.customers import agreed_customer_number
from mergeway.sources import webhooks as W


def project_master(events: DataFrame, buildings: DataFrame) -> DataFrame:
    """Current projects with their legal entity, found through the building whose id opens the project name."""
    v = F.col("v")
    p = W.current(events, "project").select(
        J.integer(v, "$.projectId").alias("projectId"), J.text(v, "$.name").alias("name"),
        J.text(v, "$.number").alias("number"), J.text(v, "$.type").alias("type"),
        J.boolean(v, "$.completed").alias("completed"), J.instant(v, "$.updatedDate").alias("updated"),
        "arrival_seq").filter(F.col("projectId").isNotNull())
    p = pick_one(p, "projectId", [F.col("arrival_seq")]).drop("arrival_seq")
    trimmed = F.trim("name")
    p = p.withColumn("_prefix", F.when(F.length(trimmed) >= 6, F.substring(trimmed, 1, 6)))
    b = pick_one(buildings.select(F.col("bygg_id").alias("_prefix"), "_id", "firma_id"), "_prefix",
                 [F.col("_id")], highest=False)
    return p.join(b, "_prefix", "left").select(
        "projectId", "name", "number", "type", "completed", "updated",
        F.when(F.col("_id").isNotNull(), F.col("_prefix")).alias("building_id"), "firma_id")


def sale_fields(landed: DataFrame) -> DataFrame:
    """Type landed sale payloads; every delivery key keeps its row."""
    v = F.col("v")
    contact = J.integer(v, "$.contactId")
    project = J.integer(v, "$.projectId")
    return landed.select(
        J.integer(v, "$.saleId").alias("saleId"), J.text(v, "$.heading").alias("heading"),
        J.text(v, "$.status").alias("status"), J.number(v, "$.amount").alias("amount"),
        J.instant(v, "$.saleDate").alias("sale_date"),
        F.when(contact != 0, contact).alias("contactId"), F.when(project != 0, project).alias("projectId"),
        "entity_key", "arrival_seq")


def sale_master(events: DataFrame, projects: DataFrame, master: DataFrame) -> DataFrame:
    """Current sales (tombstones ignored) with project name and the customer number of the sale's contact."""
    s = sale_fields(W.current(events, "sale", with_deleted=True)).filter(F.col("saleId").isNotNull())
    s = pick_one(s, "saleId", [F.col("arrival_seq")]).drop("arrival_seq", "entity_key")
    names = projects.select("projectId", F.col("name").alias("project_name"))
    numbers = agreed_customer_number(master, "contactId", all_rows=False)
    return s.join(names, "projectId", "left").join(numbers, "contactId", "left").select(
        "saleId", "heading", "status", "amount", "sale_date", "contactId", "projectId", "project_name", "kundenummer")


# Declared columns of the sale table (lower-case names) and their types.
SALE_COLUMNS = [("saleid", "bigint"), ("heading", "string"), ("contactid", "bigint"), ("projectid", "bigint"),
                ("amount", "double"), ("status", "string")]

_READERS = {"bigint": J.integer, "double": J.number, "string": J.string, "boolean": J.boolean}


def payload_conform(events: DataFrame, columns=SALE_COLUMNS, topic: str = "sale") -> DataFrame:
    """Fit current payloads to declared columns: names match ignoring case, extras drop, gaps are NULL.

    When several payload fields match one name ignoring case, the first in
    the sent object wins; field order comes from the body text, values from
    the parsed object.  Values of another JSON type give NULL.  Rows where no
    declared name matches any field are left out.
    """
    rows = W.land(events, topics=[topic], keep_text=True)
    keys = F.json_object_keys("body_text")
    fields = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    out, hits = [], []
    for name, type_ in columns:
        k = F.get(F.filter(keys, lambda x: F.lower(x) == name), 0)
        hits.append(k.isNotNull())
        out.append(_READERS[type_](F.try_element_at(fields, k), "$").alias(name))
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return rows.filter(any_hit).select("entity_key", *out)
