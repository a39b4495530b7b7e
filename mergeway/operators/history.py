"""What changed between successive versions of nested records, value by value."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Arrivals per block; a key's versions are compared block by block, so one busy key is spread over many tasks.
BLOCK = 100_000

DIFFERENCES = "array<struct<path:string,change:string,old_value:string,new_value:string>>"


def _plain(number: Decimal) -> str:
    """A number without exponent and needless zeros; beyond 400 places it keeps its exponent."""
    if not number:
        return "0"
    if abs(number.adjusted()) > 400:
        return str(number)
    text = format(number, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def leaves(text: str) -> dict[str, tuple[bool, str]]:
    """Each value of a JSON text by its JSON Pointer, as (whether it is a text, its notation); empty containers are values."""
    found, open_nodes = {}, [("", json.loads(text, parse_float=Decimal, parse_int=Decimal, strict=False))]
    while open_nodes:
        path, node = open_nodes.pop()
        if node and isinstance(node, (dict, list)):
            inside = node.items() if isinstance(node, dict) else enumerate(node)
            open_nodes += [(f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}", value) for name, value in inside]
        elif isinstance(node, str):
            found[path] = True, node
        else:
            found[path] = False, _plain(node) if isinstance(node, Decimal) else json.dumps(node)
    return found


def _clean(text: str | None) -> str | None:
    """Half a surrogate pair can't be stored; a question mark takes its place."""
    return text and text.encode("utf-8", "replace").decode("utf-8")


def differences(old: str, new: str) -> list[dict[str, str | None]]:
    """One entry per place whose value differs between two JSON texts."""
    if old == new:
        return []
    before, after = leaves(old), leaves(new)
    places = [p for p in before.keys() | after.keys() if before.get(p) != after.get(p)]
    return [{"path": _clean(p), "change": "added" if p not in before else "removed" if p not in after else "changed",
             "old_value": _clean(before.get(p, (False, None))[1]), "new_value": _clean(after.get(p, (False, None))[1])} for p in places]


def _each(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([differences(a, b) for a, b in zip(old, new)], dtype=object)


def value_history(versions: DataFrame, key: list[str], seq: str, body: str) -> DataFrame:
    """Every value that a version of a record added, removed or changed against the version before it.

    ``versions`` holds JSON texts ``body`` in the order of ``seq`` within
    ``key``.  A key's first version gives nothing, nor does a repeated row.
    """
    rows = versions.select(*key, seq, body, F.floor(F.col(seq) / BLOCK).alias("block"))
    # The last version of each block opens the key's next block, as the one to compare with.
    last = rows.groupBy(*key, "block").agg(F.max_by(F.struct(seq, body), seq).alias("last"))
    following = F.lead("block").over(Window.partitionBy(*key).orderBy("block"))
    openers = last.withColumn("block", following).filter("block is not null").select(*key, f"last.{seq}", f"last.{body}", "block")
    both = rows.withColumn("own", F.lit(True)).unionByName(openers.withColumn("own", F.lit(False)))
    before = F.lag(body).over(Window.partitionBy(*key, "block").orderBy(seq))
    pairs = both.withColumn("before", before).filter(F.col("own") & F.col("before").isNotNull() & (F.col("before") != F.col(body)))
    return pairs.select(*key, seq, F.explode(F.pandas_udf(_each, DIFFERENCES)("before", body)).alias("d")).select(*key, seq, "d.*")
