"""Landed JSON response pages of polled APIs.

A poller lands each HTTP response body as one text row.  Two page shapes are
read: a plain JSON array of entities, and an envelope ``{"items": [{"data":
{...}}, ...]}`` where items without a ``data`` object are skipped.  Entities
are typed with a declared schema; fields declared as text that hold nested
objects or arrays keep them as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J


def unwrap_pages(pages: DataFrame, text: str = "body") -> DataFrame:
    """One row per entity text (``entity``) of each page; envelope items without a ``data`` object are skipped."""
    v = F.try_parse_json(F.col(text))
    items = F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.transform(J.array(v, "$.items"), lambda i: J.node(i, "$.data")),
    )
    objects = F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return pages.select(F.explode(objects).alias("_e")).select(F.to_json("_e").alias("entity"))


def read_json_entities(pages: DataFrame, schema: str, text: str = "body") -> DataFrame:
    """Entities of landed pages typed by ``schema``; nested values of text fields stay JSON text."""
    rows = unwrap_pages(pages, text)
    return rows.select(F.from_json("entity", schema).alias("_r")).select("_r.*")
