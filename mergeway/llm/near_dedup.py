"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text gets a MinHash signature, a digest of its whole shingle set and
   band keys.  Texts with equal sets become one node.
2. Nodes that share a band key are candidates.  Instead of all pairs of a
   band, every node is first paired with the smallest node of each of its
   bands, which already joins most of a large group.
3. Candidate pairs are verified in sequence: signatures are compared batch by
   batch, and a pair is dropped as soon as the posterior probability that it
   is similar enough falls below MISS.  Survivors are verified on their full
   shingle sets.
4. Nodes whose bands still hold several components are compared across
   components in blocks of bounded size.  A block compares signatures and sets
   in memory and returns only the links that join components, at most one per
   node, however many pairs are alike.

At 36 bands of 6 rows, a pair of similarity 0.8 shares no band with a
probability of about 2 in 100,000; more similar pairs are missed less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mergeway.operators.groups import components
from mergeway.session import Workspace

BANDS, ROWS = 36, 6
#: Signature entries compared at once, and the posterior probability of similarity below which a pair is dropped.
BATCH, MISS = 24, 1e-6
#: Shingle sets compared with each other in one task: their bytes and their number.
BLOCK_BYTES, BLOCK_NODES = 24_000_000, 1500

#: Factors and offsets of the hash functions, drawn once from a fixed seed.
_DRAW = np.random.Generator(np.random.PCG64(20_240_229)).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32)
FACTORS, OFFSETS = _DRAW[0] | np.uint32(1), _DRAW[1]

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a text with fewer words is one shingle.

    A word's hash is taken from its bytes, so it is the same on every machine.
    """
    words = (text or b"").translate(_FOLD).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    mixed = hashes[:len(words) - n + 1].copy()
    for i in range(1, n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + hashes[i:len(words) - n + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _ODD)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over all shingles."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 256):  # parts that fit the processor's cache
        part = folded[start:start + 256, None] * FACTORS + OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def features(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, digest of the set and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _ODD ** np.arange(1, ROWS + 1, dtype=np.uint64)
        tags = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for batch in batches:
            rows = []
            for value in batch.column(1).cast(pa.large_binary()):
                own = shingle_hashes(value.as_py(), size)
                if len(own):
                    least = signature(own)
                    keys = ((least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * powers).sum(axis=1, dtype=np.uint64)
                    keys = (keys ^ (keys >> np.uint64(31))) * _ODD + tags
                    rows.append((len(own), hashlib.md5(own.tobytes()).digest(), keys.view(np.int64)))
                else:
                    rows.append((0, None, None))
            n, sets, bands = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>"))


def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For each number of compared batches: with fewer matches than this, a pair is dropped.

    With a uniform prior, m matches in n comparisons leave the probability
    P(Binomial(n + 1, t) <= m) that the similarity is t or more.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def plausible(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose signatures do not rule out the threshold, with the share of equal entries."""
    needed = least_matches(threshold, MISS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for i in (2, 3))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(alive)), batch.column(1).take(pa.array(alive)),
                                              pa.array(matches[alive] / (BANDS * ROWS))], names=["a", "b", "likeness"])
    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long, likeness double")


def similar(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [alike(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent)
                      for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document (node) the packed hashes of its shingles, and one byte of each signature entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(v.as_py(), size) for v in batch.column(1).cast(pa.large_binary())]
            signatures = [signature(own).astype(np.uint8).tobytes() for own in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own.tobytes() for own in sets], pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["node", "set", "signature"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "node long, set binary, signature binary")


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have 100 * intersection >= percent * union."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def link_block(block: pa.Table, percent: int, needed: tuple[int, ...]) -> pa.Table:
    """Links (a, b) that join the components of a block: rows of node, component, chunk, set and signature.

    A block of two chunks compares only across them; each chunk also has a block of its own.
    """
    nodes, label = (block[c].to_numpy().copy() for c in ("node", "component"))
    chunk = block["chunk"].to_numpy()
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block["set"]]
    sizes = np.array([len(own) for own in sets])
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
    across = len(np.unique(chunk)) > 1
    links = []
    for i in range(len(nodes)):
        fits = (label[i + 1:] != label[i]) & (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i]))
        if across:
            fits &= chunk[i + 1:] != chunk[i]
        alive = np.flatnonzero(fits) + i + 1
        matches = np.zeros(len(alive), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[alive, part] == signatures[i, part]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        for j in alive[np.argsort(-matches, kind="stable")].tolist():
            if label[j] != label[i] and alike(sets[i], sets[j], percent):
                links.append((nodes[i], nodes[j]))
                label[label == label[j]] = label[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked to the document through any number of steps.

    Needs ``doc_id`` and ``text``.  Words are separated by ASCII white space
    and compared with A-Z lower-cased.  A text of fewer words than a shingle
    is one shingle; one without words is linked with nothing.  Rows of equal
    id count as one document.
    """
    work = Workspace(docs.sparkSession, "near_dedup")
    known = work.settle(features(docs, shingle))
    classes = known.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))

    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    bands = work.settle(bands.join(shared.select("band", "first"), "band"))
    involved = bands.select(F.col("node").alias("doc_id")).distinct()
    sets = work.settle(shingle_sets(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), shingle))

    def with_both(pairs: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        return similar(with_both(pairs.select("a", "b"), "set"), percent)

    first = bands.filter("first < node").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    best = (plausible(with_both(first, "signature"), percent / 100)
            .groupBy("a").agg(F.max_by("b", F.struct("likeness", -F.col("b"))).alias("b")))
    links = work.settle(verified(best))
    joined = components(links, work)

    labelled = work.settle(bands.select("band", "node").join(joined, "node", "left")
                           .select("band", "node", F.coalesce("component", "node").alias("component")))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    several = work.settle(labelled.join(split.select("band", "low"), "band"))
    # Nodes that share an open band, through any number of steps, are one cluster; all pairs left to compare lie inside one.
    clusters = components(several.select(F.col("node").alias("a"), "band").join(
        several.groupBy("band").agg(F.min("node").alias("b")), "band").select("a", "b"), work)
    left = (sets.join(clusters.withColumnRenamed("component", "cluster"), "node")
            .join(several.select("node", "component").distinct(), "node"))
    chunks = left.groupBy("cluster").agg(F.ceil(F.greatest(
        F.sum(F.octet_length("set")) / BLOCK_BYTES, F.count("*") / BLOCK_NODES)).cast("int").alias("chunks"))
    blocks = (left.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}))
    needed = least_matches(percent / 100, MISS)
    rest = (blocks.select("cluster", "low", "high", "node", "component", "chunk", "set", "signature").groupBy("cluster", "low", "high")
            .applyInArrow(lambda block: link_block(block, percent, needed), "a long, b long"))
    links = links.union(work.settle(rest))
    joined = components(links, work)

    found = (known.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node")).join(joined, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component")))
    return known.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of alike rows, with its own columns.

    Only ``text`` is compared, so null and repeated ids make no difference.
    All rows without words stay.
    """
    rows = Workspace(docs.sparkSession, "near_dedup").settle(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = link_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, percent)
    return rows.join(groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")
