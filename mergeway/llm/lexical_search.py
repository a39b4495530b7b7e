"""Exact ranked search over all documents with sparse ball trees.

A document is a vector with one weight per term, an item of the query set is
the set of its terms, and a score is their inner product.  Blocks of document
vectors are split into trees of balls, each with a centroid and a radius.  Terms
are divided into groups, and a ball has a radius for each.  No document of a
ball can score higher than

    score of the centroid + sum over groups: sqrt(number of the item's terms in it) * radius

Terms that one item alone holds share a group, so a ball without them has a low
bound for that item, however much its documents differ in other terms.

For each item a block's balls are opened best first, until the next bound is
below the score that the last place needs.  Bounds are floating-point numbers
and are rounded up; the documents of opened leaves are scored in whole numbers.

Only terms of the items matter, so documents are kept as short lists of such
terms; their texts are read once per slice of the query set.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeway.session import Workspace

#: Text (bytes) of query items searched for at once; more is searched for in several passes.
SLICE_BYTES = 1_000_000
#: Documents and terms in one tree, and documents in a leaf.
BLOCK_DOCS, BLOCK_TERMS, LEAF = 4096, 2_000_000, 48
#: Groups of terms for radii: for those of a single item, and for those of several, by number of documents.
OWN_GROUPS, SHARED_GROUPS = 128, 256
#: One document in so many is searched first, for scores that the rest has to reach.
FIRST = 32
#: Part of a squared distance that floating-point sums may be off by.
ROUNDING = 1e-11
#: Stands for a null id within a task.
_NO_ID = np.iinfo(np.int64).max

#: Lower-cases A-Z and turns all other ASCII characters but digits and a-z into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def term_lists(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the known ones (``terms``, in order of number) with their occurrences (``times``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for value in batch.column(1).cast(pa.large_binary()):
                words = terms_of(value.as_py())
                ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                own, n = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                ends.append(ends[-1] + len(own))
                terms.append(own)
                times.append(n)
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x) if x else [], pa.int32())) for x in (terms, times))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "times"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, length long, terms array<int>, times array<int>")


class Block:
    """Documents as sparse vectors of whole numbers, and the balls they lie in."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int, items: "Items"):
        self.ids, self.starts, self.ends, self.terms, self.values = ids, ends[:-1], ends[1:], terms, values
        self.size, self.items = size, items
        self.squares = self.by_group(np.repeat(np.arange(len(ids)), np.diff(ends)), terms, values.astype(np.float64) ** 2, len(ids))
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self.grow(np.arange(len(ids)))

    def places(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of some documents stand, and where each document starts among them."""
        n = self.ends[docs] - self.starts[docs]
        first = np.cumsum(n) - n
        return np.arange(n.sum()) + np.repeat(self.starts[docs] - first, n), first

    def by_group(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Values of terms, summed per row and group of terms."""
        groups = self.items.groups
        return np.bincount(rows * groups + self.items.group[terms], values, n * groups).reshape(n, groups)

    def grow(self, docs: np.ndarray) -> int:
        """Add the ball of some documents and those inside it; its number."""
        at, _ = self.places(docs)
        terms, values = self.terms[at], self.values[at].astype(np.float64)
        squares, rows = self.squares[docs], np.repeat(np.arange(len(docs)), self.ends[docs] - self.starts[docs])

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distances per group, at least as large as the true ones."""
            length = np.bincount(self.items.group, point ** 2, self.items.groups)
            return np.maximum(squares - 2 * self.by_group(rows, terms, values * point[terms], len(docs)) + length, 0) + ROUNDING * (squares + length)

        centroid = np.bincount(terms, values, self.size) / len(docs)
        away = distances(centroid)
        node = len(self.bounds)
        self.bounds.append((self.items.sums(centroid) + self.items.norms @ np.sqrt(away.max(axis=0))) * (1 + ROUNDING))
        self.children.append(None)
        self.members.append(docs)
        away = away.sum(axis=1)
        if len(docs) > LEAF and away.max() > 8 * ROUNDING * squares.sum(axis=1).max():  # copies stay in one leaf
            def point(i: int) -> np.ndarray:
                own = slice(self.starts[docs[i]], self.ends[docs[i]])
                return np.bincount(self.terms[own], self.values[own].astype(np.float64), self.size)
            one = distances(point(int(away.argmax()))).sum(axis=1)
            other = distances(point(int(one.argmax()))).sum(axis=1)
            order, half = np.argsort(one - other, kind="stable"), len(docs) // 2
            self.children[node] = (self.grow(docs[order[:half]]), self.grow(docs[order[half:]]))
        return node

    def search(self, item: int, best: "Best") -> None:
        marked = self.items.mark(item)
        queue = [(-self.bounds[0][item], 0)]
        while queue and -queue[0][0] >= best.needed:
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    if self.bounds[child][item] >= best.needed:
                        heapq.heappush(queue, (-self.bounds[child][item], child))
            else:
                docs = self.members[node]
                at, first = self.places(docs)
                best.add(self.ids[docs], np.add.reduceat(self.values[at] * marked[self.terms[at]], first))  # no document is without terms
        self.items.unmark(item)


class Items:
    """The term numbers of each item, and the groups of all terms."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        size, self.terms = len(weights), terms
        self.flat = np.concatenate(terms)
        owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.starts = np.cumsum([0, *map(len, terms)])[:-1]
        self.groups, self.group = OWN_GROUPS + SHARED_GROUPS, np.zeros(size, np.int64)
        self.group[self.flat] = owner % OWN_GROUPS
        shared = np.flatnonzero(np.bincount(self.flat, minlength=size) > 1)
        shared = shared[np.argsort(weights[shared], kind="stable")]
        self.group[shared] = OWN_GROUPS + np.arange(len(shared)) * SHARED_GROUPS // max(1, len(shared))
        #: For each item the root of the number of its terms in each group.
        self.norms = np.sqrt(np.bincount(owner * self.groups + self.group[self.flat], minlength=len(terms) * self.groups).reshape(-1, self.groups))
        self.marks = np.zeros(size, np.int64)

    def sums(self, point: np.ndarray) -> np.ndarray:
        return np.add.reduceat(point[self.flat], self.starts)  # no item is without terms

    def mark(self, item: int) -> np.ndarray:
        self.marks[self.terms[item]] = 1
        return self.marks

    def unmark(self, item: int) -> None:
        self.marks[self.terms[item]] = 0


class Best:
    """The highest scores of an item so far; of equal scores, those of the smallest ids."""

    def __init__(self, places: int, needed: int):
        self.places, self.needed = places, max(1, needed)
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.places]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.places:
                self.needed = int(self.scores[-1])


def document_weights(lengths: np.ndarray, times: np.ndarray, weights: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """What each term of a document adds to a score; ``lengths`` is that of its document."""
    norm = 50 + 50 * lengths * docs // terms
    return weights * (1_000_000_000 * times // (1000 * times + 20 * norm))


def search_blocks(lists: DataFrame, items: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, needed: list[int], places: int) -> DataFrame:
    """For each item the best documents of each task (``item``, ``doc_id``, ``score``), among those that reach the score needed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Items(items, weights)
        best = [Best(places, n) for n in needed]
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy().astype(np.int64)
            ends -= ends[0]
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            length = batch.column(1).to_numpy()
            found, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            values = document_weights(np.repeat(length, np.diff(ends)), times.astype(np.int64), weights[found], docs, terms)
            start = 0
            while start < len(ids):
                stop = max(start + 1, min(start + BLOCK_DOCS, int(np.searchsorted(ends, ends[start] + BLOCK_TERMS, "right")) - 1))
                part = slice(ends[start], ends[stop])
                block = Block(ids[start:stop], ends[start:stop + 1] - ends[start], found[part], values[part], len(weights), own)
                for item, kept in enumerate(best):
                    block.search(item, kept)
                start = stop
        which = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([getattr(b, name) for b in best]) for name in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["item", "doc_id", "score"])
    return lists.filter(F.size("terms") > 0).mapInArrow(run, "item long, doc_id long, score long")


def ranked(found: DataFrame, places: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= places)


def search_slice(docs: DataFrame, queries: list[set[bytes]], places: int, work: Workspace) -> DataFrame:
    """``item`` (its position in ``queries``), ``rank``, ``doc_id`` and ``score`` for items given by their terms."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    items = [np.array(sorted(vocabulary[t] for t in terms), np.int32) for terms in queries]
    lists = work.settle(term_lists(docs, vocabulary))
    n_docs, n_terms = lists.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    terms = max(1, n_terms)
    first = ranked(search_blocks(lists.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0), items, weights, n_docs, terms, [1] * len(items), places), places)
    needed = [1] * len(items)
    for item, score in first.filter(F.col("rank") == places).select("item", "score").collect():
        needed[item] = score
    return ranked(search_blocks(lists, items, weights, n_docs, terms, needed, places), places)


def search(docs: DataFrame, benchmark: DataFrame, places: int = 50) -> DataFrame:
    """The ``places`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  A term is a run of letters, digits and non-ASCII characters,
    A-Z lower-cased.  Rows of equal ``item_id``, null included, are one item
    with the terms of all of them.  Items without terms, and documents without
    any of an item's, are not in the result.  Equal scores are ranked by id,
    a null id last; repeated rows of a document take a place each.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "lexical_search")
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    slices = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    schema = benchmark.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long")
    found = spark.createDataFrame([], schema)
    for i in range(slices):
        terms: dict = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i).distinct().collect():
            terms.setdefault(item_id, set()).update(terms_of(bytes(text or b"")))
        names = [name for name, own in terms.items() if own]
        if names:
            part = search_slice(docs, [terms[name] for name in names], places, work)
            known = spark.createDataFrame(list(enumerate(names)), benchmark.select(F.lit(0).alias("item"), "item_id").schema)
            found = found.union(work.settle(part.join(F.broadcast(known), "item").select("item_id", "rank", "doc_id", "score")))
    return found
