"""Signed documents and the people on signing envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J
from mergeway.operators.resolve import pick_one
from mergeway.plans.entities import document_entities, envelope_entities
from mergeway.sources import webhooks as W


def signed_documents(events: DataFrame) -> DataFrame:
    """CRM documents with their signing envelope, an envelope-plus-document key and the last signature time.

    The matching envelope document is picked inside the envelope's array with
    higher-order functions, so no child rows are exploded or shuffled.
    """
    docs = document_entities(events)
    env = envelope_entities(events, wide=True).select(
        F.col("envelope_id").alias("envelope_ref"), F.col("completed").alias("envelope_completed"),
        J.array(F.col("v"), "$.documents").alias("_docs"))
    j = docs.join(env, "envelope_ref", "left")
    hit = F.get(F.filter("_docs", lambda d: J.text(d, "$.uid") == F.col("document_ref")), 0)
    sigs = J.array(hit, "$.signatures")
    ref_ok = (F.col("envelope_ref") != "") & (F.col("document_ref") != "")
    return j.select(
        "documentId", "template", "contact_id",
        F.when(ref_ok, F.concat("envelope_ref", F.lit("/"), "document_ref")).alias("doc_key"),
        "envelope_completed",
        F.coalesce(F.size(sigs), F.lit(0)).cast("int").alias("signatures"),
        F.array_max(F.transform(sigs, lambda s: J.instant(s, "$.date"))).alias("signed_at"),
    )


def envelope_parties(events: DataFrame) -> DataFrame:
    """Distinct envelope owners (hashed id) and one recipient per e-mail and envelope (smallest uid)."""
    env = W.current(events, "envelope").select(
        F.col("entity_key").alias("envelope_id"), J.instant(F.col("v"), "$.created").alias("created"), "v")
    owners = env.select("envelope_id", "created", F.explode(J.array(F.col("v"), "$.owners")).alias("p"))
    recips = env.select("envelope_id", "created", F.explode(J.array(F.col("v"), "$.recipients")).alias("p"))

    def people(df: DataFrame) -> DataFrame:
        p = F.col("p")
        return df.select("envelope_id", "created", J.text(p, "$.email").alias("_raw_email"),
                         J.text(p, "$.givenName").alias("givenName"), J.text(p, "$.familyName").alias("familyName"),
                         J.text(p, "$.uid").alias("uid")).filter(
            F.col("_raw_email").isNotNull() & (F.col("_raw_email") != "")).withColumn(
            "email", F.lower("_raw_email"))

    o = people(owners).select(
        F.md5(F.concat(F.col("email"), F.lit("_"), F.col("envelope_id"), F.lit("_o"))).alias("party_id"),
        F.lit("owner").alias("type"), "envelope_id", "email", "givenName", "familyName", "created").distinct()
    r = pick_one(people(recips).select("email", "envelope_id", "uid", "givenName", "familyName", "created"),
                 ["email", "envelope_id"], [F.col("uid"), F.col("givenName"), F.col("familyName")], highest=False)
    r = r.select(F.regexp_replace("uid", r"^.*/", "").alias("party_id"), F.lit("recipient").alias("type"),
                 "envelope_id", "email", "givenName", "familyName", "created")
    return o.unionByName(r)
