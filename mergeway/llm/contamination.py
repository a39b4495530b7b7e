"""Passages of benchmark items inside documents.

An item is cut into windows of ten consecutive words; an item with fewer words
is one window.  A document is contaminated where all words of a window stand
in a row.  The search is a prefix-filtered join on word pairs:

* every pair that occurs in the benchmark is counted over all documents;
* a window that occurs must hold its rarest pair, so only that pair is looked
  up, and pairs that documents often hold are hardly ever looked up;
* where it is found, its place in the window tells where the window would
  have to start; the document must be long enough, and all words are compared.

The benchmark is the small side.  It is searched for in slices of bounded
size, each sent to the executors; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mergeway.session import Workspace

WINDOW = 10
#: Benchmark text (bytes) searched for at once; more is searched for in several passes over the documents.
SLICE_BYTES = 32_000_000

#: Lower-cases A-Z and turns all other ASCII characters but digits and a-z into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = "struct<n_words:long,runs:array<struct<start:int,length:int>>,items:array<string>>"


#: Text (bytes) worked on at once within a task, so that its arrays stay in the processor's cache.
PORTION_BYTES = 1_000_000


def portions(column: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive parts of a text column, at least one text each, with the position of the first."""
    start, part, size = 0, [], 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py()
        part.append(text)
        size += len(text or b"")
        if size >= PORTION_BYTES:
            yield start, part
            start, part, size = start + len(part), [], 0
    if part:
        yield start, part


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Windows:
    """The distinct windows of a slice of the benchmark, by length, and the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = [name for name, _ in items]
        self.vocab: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, (_, text) in enumerate(items):
            words = words_of(text)
            if words:
                ids = np.array([self.vocab.setdefault(w, len(self.vocab)) for w in words], np.int64)
                n = min(window, len(ids))
                by_length.setdefault(n, []).append((np.lib.stride_tricks.sliding_window_view(ids, n), i))
        self.groups = []
        for n, found in sorted(by_length.items()):
            rows, which = np.unique(np.concatenate([w for w, _ in found]), axis=0, return_inverse=True)
            owner = np.concatenate([np.full(len(w), i) for w, i in found])
            order = np.argsort(which.ravel(), kind="stable")
            first = np.searchsorted(which.ravel()[order], np.arange(len(rows) + 1))
            self.groups.append((n, rows, first, owner[order]))
        #: The distinct codes of pairs (single words for items of one word) in the windows of each group.
        self.codes = [np.unique(self.pairs(rows, n)) for n, rows, *_ in self.groups]

    def pairs(self, ids: np.ndarray, n: int) -> np.ndarray:
        """Codes of adjacent word pairs along the last axis, -1 where a word is not the benchmark's."""
        if n == 1:
            return ids
        left, right = ids[..., :-1], ids[..., 1:]
        return np.where((left < 0) | (right < 0), -1, left * len(self.vocab) + right)

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of all texts in one array, -1 for other words and after each text; where each text starts."""
        words: list[bytes] = []
        starts = [0]
        for text in texts:
            words += words_of(text)
            words.append(b"")
            starts.append(len(words))
        return np.fromiter(map(self.vocab.get, words, repeat(-1)), np.int64, len(words)), np.array(starts)


class Lookup:
    """Finds the places of given codes in long arrays; a bit table drops most others first."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.slot(codes)] = True

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` that hold one of ours, and which one."""
        at = np.flatnonzero(self.bits[self.slot(codes)])
        which = np.searchsorted(self.codes, codes[at])
        same = self.codes[np.minimum(which, len(self.codes) - 1)] == codes[at]
        return at[same], which[same]


def pair_counts(docs: DataFrame, items: list, window: int) -> list[np.ndarray]:
    """How often each pair of the benchmark slice occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Windows(items, window)
        lookups = [Lookup(codes) for codes in index.codes]
        totals = [np.zeros(len(codes), np.int64) for codes in index.codes]
        for texts in (part for batch in batches for _, part in portions(batch.column(0))):
            ids, _ = index.read(texts)
            for total, lookup, (n, *_) in zip(totals, lookups, index.groups):
                total += np.bincount(lookup.find(index.pairs(ids, n))[1], minlength=len(total))
        for g, total in enumerate(totals):
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), g)), pa.array(seen), pa.array(total[seen])],
                                             names=["g", "code", "n"])

    index = Windows(items, window)
    totals = [np.zeros(len(codes), np.int64) for codes in index.codes]
    counted = docs.select("text").mapInArrow(count, "g long, code long, n long").groupBy("g", "code").agg(F.sum("n"))
    for g, code, n in counted.toLocalIterator():
        totals[g][code] = n
    return totals


def searcher(items: list, window: int, counts: list[np.ndarray]):
    """A column function of (text, what earlier slices found) that adds the runs and items found in this slice."""
    @arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = Windows(items, window)
        anchors = []
        for (n, rows, *_), codes, total in zip(index.groups, index.codes, counts):
            pairs = index.pairs(rows, n)
            rarity = total[np.searchsorted(codes, pairs)]
            offset = rarity.argmin(axis=1)
            code = pairs[np.arange(len(rows)), offset]
            order = np.argsort(code, kind="stable")
            own = np.unique(code)
            anchors.append((Lookup(own), np.searchsorted(code[order], own), np.searchsorted(code[order], own, "right"), order, offset))
        for texts, earlier in ((part, old.slice(at, len(part))) for column, old in batches for at, part in portions(column)):
            ids, starts = index.read(texts)
            edges, owners = np.zeros(len(ids) + 1, np.int64), []
            for (n, rows, first, owner), (lookup, low, high, order, offset) in zip(index.groups, anchors):
                at, which = lookup.find(index.pairs(ids, n))
                each = (high - low)[which]
                at = np.repeat(at, each)
                place = np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each)
                candidate = order[np.repeat(low[which], each) + place]
                start = at - offset[candidate]
                fits = (start >= 0) & (start + n <= len(ids))
                start, candidate = start[fits], candidate[fits]
                same = np.ones(len(start), bool)
                for k in range(n):
                    same[same] = ids[start[same] + k] == rows[candidate[same], k]
                start, candidate = start[same], candidate[same]
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n, -1)
                doc = np.searchsorted(starts, start, "right") - 1
                held = np.unique(np.stack([doc, candidate]), axis=1)
                owners += [(d, o) for d, c in held.T.tolist() for o in owner[first[c]:first[c + 1]].tolist()]
            found: dict[int, set[str]] = {}
            for d, o in owners:
                found.setdefault(d, set()).add(index.names[o])
            before = earlier.to_pylist() if earlier.null_count < len(earlier) else repeat(None)
            yield pa.array([_merged(edges, ids_from, ids_to - 1, found.get(d, set()), old) for d, (ids_from, ids_to, old)
                            in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), before))], _FOUND_TYPE)
    return search


_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                         ("items", pa.list_(pa.string()))])


def _merged(edges: np.ndarray, start: int, end: int, items: set, old: dict | None) -> dict:
    """What is known of the text whose words stand at start..end of its batch."""
    if not items and not old:
        return {"n_words": end - start, "runs": [], "items": []}
    hit = np.cumsum(edges[start:end]) > 0
    for run in old["runs"] if old else []:
        hit[run["start"]:run["start"] + run["length"]] = True
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return {"n_words": end - start, "runs": [{"start": a, "length": b - a} for a, b in turns.reshape(-1, 2).tolist()],
            "items": sorted({x for x in items if x is not None} | set(old["items"] if old else ()))}


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``found``: word count, runs of hit words, ids of the items.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns may have any names.  Texts without words hold nothing and are found
    nowhere.  Items of equal id count once; passages of an item without an id
    are runs without an item.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // slice_bytes + 1
    work = Workspace(docs.sparkSession, "contamination")
    marked = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for i in range(slices):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i) if slices > 1 else items
        rows = sorted(((r[0], bytes(r[1] or b"")) for r in part.collect()), key=repr)
        search = searcher(rows, window, pair_counts(docs, rows, window))
        marked = marked.select("doc", search(F.col("doc.text"), F.col("found")).alias("found"))
        if i + 1 < slices:
            marked = work.settle(marked)
    return marked


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words hit, the items found (count and digest of their ids) and the verdict."""
    found = find_passages(docs.select("doc_id", "text"), benchmark).select("doc.doc_id", "found")
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("found.runs") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    return find_passages(docs, benchmark).filter(F.size("found.runs") == 0).select("doc.*")
