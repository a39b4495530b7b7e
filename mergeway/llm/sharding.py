"""Shards of near-equal bytes, balanced in tokens and rows as well.

Documents are first dealt to a fixed number of cells by the hash of their
text, so equal texts stay together.  The copies of a frequent text get cells of
their own, which are packed as one; only copies that would overfill a shard are
packed cell by cell.  The cells, a table whose size does not depend on the
input, are then packed: the heaviest first, each into the shard whose remaining capacity has the highest
dot product with the cell's (bytes, tokens, rows).  Swaps between the fullest
and the emptiest shard even out what is left of the difference in bytes.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeway.session import Workspace

CELLS_PER_SHARD = 256
#: Copies of one text get cells of their own if they make up more than this part of a shard.
LARGE_GROUPS_PER_SHARD = 16
WORD = r"[^\x20\x09-\x0D]+"


def pack(cells: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell; ``cells`` holds one row of (bytes, tokens, rows) per cell."""
    total = cells.sum(axis=0, dtype=np.float64)
    load = cells / np.where(total > 0, total, 1)
    left = np.full((shards, cells.shape[1]), 1 / shards)
    shard = np.zeros(len(cells), np.int64)
    for i in np.argsort(-load.sum(axis=1), kind="stable"):
        shard[i] = np.argmax(left @ load[i])
        left[shard[i]] -= load[i]
    return level(cells[:, 0].astype(np.int64), shard, shards)


def level(sizes: np.ndarray, shard: np.ndarray, shards: int, rounds: int = 2000) -> np.ndarray:
    """Move or swap cells between the fullest and the emptiest shard while that narrows their difference."""
    shard = shard.copy()
    filled = np.bincount(shard, sizes, shards).astype(np.int64)
    for _ in range(rounds if len(sizes) else 0):
        full, empty = int(filled.argmax()), int(filled.argmin())
        gap = filled[full] - filled[empty]
        ours, theirs = np.flatnonzero(shard == full), np.append(np.flatnonzero(shard == empty), -1)
        moved = sizes[ours][:, None] - np.where(theirs >= 0, sizes[theirs], 0)[None, :]
        after = np.abs(gap - 2 * moved)
        best = np.unravel_index(after.argmin(), after.shape) if after.size else None
        if best is None or after[best] >= gap:
            break
        shard[ours[best[0]]] = empty
        if theirs[best[1]] >= 0:
            shard[theirs[best[1]]] = full
        filled[full] -= moved[best]
        filled[empty] += moved[best]
    return shard


def assign_shards(docs: DataFrame, shards: int = 16, cells_per_shard: int = CELLS_PER_SHARD) -> DataFrame:
    """One row per row of ``docs``: its size, checksum, shard and gapless position in that shard.

    ``docs`` needs ``doc_id`` and ``text``.  A null text counts as an empty one
    (size 1).  Rows of equal id get positions of their own.  An empty table
    gives an empty result.  With fewer rows than needed to even out the sizes,
    the shards are as equal as whole documents allow.
    """
    spark, cells = docs.sparkSession, shards * cells_per_shard
    work = Workspace(spark, "shards")
    text = F.coalesce(docs["text"], F.lit(""))
    sized = work.settle(docs.select(
        docs["doc_id"], (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.xxhash64(text).alias("group")))
    total = sized.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    weight = lambda c, whole: F.col(c) * (shards * LARGE_GROUPS_PER_SHARD) > F.lit(whole or 0)
    # Each makes up a fixed share of some total, so their number is bounded: at most three times shards * LARGE_GROUPS_PER_SHARD.
    frequent = (sized.groupBy("group").agg(F.sum("size").alias("s"), F.sum("tokens").alias("t"), F.count("*").alias("r"))
             .filter((F.col("r") > 1) & (weight("s", total["size"]) | weight("t", total["tokens"]) | weight("r", total["rows"])))
             .collect())
    own, together, first = [], {}, cells
    for group, *load in sorted(frequent):
        share = max(part / whole for part, whole in zip(load, total) if whole)
        parts = math.ceil(share * cells)
        own.append((group, first, parts))
        if share * shards <= 1:
            together |= dict.fromkeys(range(first, first + parts), first)
        first += parts
    large = spark.createDataFrame(own, "group long, first_cell long, parts long")
    cell = F.coalesce(F.col("first_cell") + F.pmod(F.xxhash64("doc_id"), "parts"), F.pmod("group", F.lit(cells)))
    dealt = sized.join(F.broadcast(large), "group", "left").withColumn("cell", cell)

    loads = sorted(dealt.groupBy("cell").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect())
    items, item = np.unique([together.get(cell, cell) for cell, *_ in loads], return_inverse=True)
    weights = np.zeros((len(items), 3), np.int64)
    np.add.at(weights, item, np.array([r[1:] for r in loads], np.int64).reshape(-1, 3))
    rows, placed = [0] * shards, []
    for (cell, _, _, n), shard in zip(loads, pack(weights, shards)[item].tolist()):
        placed.append((cell, shard, rows[shard]))
        rows[shard] += n
    places = spark.createDataFrame(placed, "cell long, shard int, first_slot long")
    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("in_cell", in_cell).join(F.broadcast(places), "cell")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_slot") + F.col("in_cell") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "tokens"))


def write_shards(docs: DataFrame, assigned: DataFrame, target: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` (unique ``doc_id``) to ``target/shard=<n>``, in slot order within each file."""
    part = F.floor(F.col("slot") / rows_per_file)
    (docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(target))
