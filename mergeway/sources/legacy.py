"""The entity log exported from the integration hub being replaced.

Each row is one version of an entity: ``_id``, ``dataset``, ``_ts``
(microseconds), ``_deleted`` and the entity as JSON text.  Property names
carry a namespace prefix (``ns:name``) and values may carry type tags
(``~f`` float, ``~t`` time, ``~r`` reference).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mergeway.operators.resolve import pick_one


def current_entities(export: DataFrame) -> DataFrame:
    """Newest version per ``(dataset, _id)``, deleted ones removed.

    Among versions sharing the newest ``_ts`` a deleted one wins.  A grouped
    ``max_by`` folds the versions before the shuffle.
    """
    latest = pick_one(export.select("dataset", "_id", "_ts", "_deleted", "entity"), ["dataset", "_id"],
                      [F.col("_ts"), F.col("_deleted"), F.col("entity")])
    return latest.filter(~F.col("_deleted")).select("dataset", "_id", "_ts", "entity")


def _clean_value(value):
    """A value without its tag; objects inside it are clean already."""
    if isinstance(value, list):
        return [_clean_value(v) for v in value]
    if isinstance(value, str) and len(value) >= 2 and value[0] == "~":
        if value[1] == "f":
            try:
                return json.loads(value[2:], parse_constant=str)
            except ValueError:
                return value[2:]
        if value[1].isalpha():
            return value[2:]
    return value


def _clean_key(key: str) -> str:
    if key.startswith("_") or key.startswith("rdf:") or ":" not in key:
        return key
    return key.split(":", 1)[1]


def _clean_object(pairs: list[tuple]) -> dict:
    """An object from its fields in the original order, repeated names included."""
    out: dict = {}
    for k, v in pairs:
        name = _clean_key(k)
        if name not in out:
            out[name] = _clean_value(v)
    return out


def clean_entity_text(text: str | None) -> str | None:
    """Strip namespace prefixes (first duplicate wins) and value tags at every depth of one entity."""
    if text is None:
        return None
    try:
        parsed = json.loads(text, object_pairs_hook=_clean_object)
    except ValueError:
        return None
    return json.dumps(_clean_value(parsed), ensure_ascii=False)


@F.pandas_udf(StringType())
def clean_entity(texts: pd.Series) -> pd.Series:
    """Vectorized ``clean_entity_text`` over Arrow batches.

    Entities are schemaless and nested to any depth, which Spark's native
    expressions cannot rewrite key by key; this per-value helper is the only
    Python in the job, and Spark partitions and schedules it.
    """
    return texts.map(clean_entity_text)


def clean_export(export: DataFrame) -> DataFrame:
    """Every row of the export with its entity rewritten by ``clean_entity``."""
    return export.select("_id", "dataset", "_ts", clean_entity("entity").alias("entity"))
