"""Language-model scores from word and word-pair counts held in a Bloom filter.

A count is rounded down to one of a series of levels that grow by LEVEL_STEP.
An entry of level 3 is inserted three times, once for each level up to its own,
and found again by asking for level 1, 2, 3 and so on until the answer is no.
The filter stores no words, only bits, and most entries are of level 1.

Common words have an exact table besides.  It holds words that make up more
than one in COMMON tokens, so there are at most COMMON of them.  They are also
the only words that very many texts share, so exact counts of all other words
are joined to the texts without a hot key.

The filter grows with the corpus.  It is cut into segments of bounded size;
each is sent to the executors in turn and scores the word pairs it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mergeway.session import Workspace

COMMON = 1 << 20
#: Added to the count of each word, known or not.
EXTRA = 0.1
#: Weight of a word's own frequency, in occurrences of the word before it.
PRIOR = 1000.0
LEVEL_STEP = 1.2
#: The smallest and the largest count of each level; level 0 stands for "not found".
LOWEST = np.unique(np.append(0, np.floor(LEVEL_STEP ** np.arange(220))).astype(np.int64))
HIGHEST = np.append(LOWEST[1:] - 1, LOWEST[-1])
#: Bits set per insertion, bits provided per insertion, and bytes of a cell, the part of the filter that one group of rows fills.
PROBES, BITS_PER_ENTRY, CELL_BYTES = 5, 8, 1 << 16
#: Cells of word pairs sent to the executors at once (128 MB).
SEGMENT_CELLS = 2048
#: Words worked on at once within a task.
PORTION_WORDS = 300_000
#: One pair in so many is counted beforehand to size the filter.
SIZING = 1024

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def portions(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, an end before the first and after each; and the number of tokens of each text."""
    words, lengths = [b""], []
    for value in column.cast(pa.large_binary()):
        before = len(words)
        words += (value.as_py() or b"").translate(_LOWER).split()
        words.append(b"")
        lengths.append(len(words) - before)
        if len(words) >= PORTION_WORDS:
            yield np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.array(lengths)
            words, lengths = [b""], []
    if lengths:
        yield np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.array(lengths)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """A code for each word after the first and the word before it."""
    mixed = (words[:-1] ^ (words[:-1] >> np.uint64(29))) * _ODD + words[1:]
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD


def cell_of(codes: np.ndarray, cells: int) -> np.ndarray:
    """Cells follow the order of the codes."""
    return ((codes >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)


def places(codes: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Start and step of the bits that stand for a code at a level."""
    mixed = (codes + np.asarray(level).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) * _ODD
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD
    return (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64), (mixed >> np.uint64(32)).astype(np.int64) | 1


class Filter:
    """Some neighbouring cells of a filter, from cell ``first`` on."""

    def __init__(self, bits: np.ndarray, first: int, cells: int):
        self.bits, self.first, self.cells = bits, first, cells

    def covers(self, codes: np.ndarray) -> np.ndarray:
        cell = cell_of(codes, self.cells) - self.first
        return (cell >= 0) & (cell < len(self.bits) // CELL_BYTES)

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """The level found for each code, all of which must be covered; 0 where there is none."""
        found, alive = np.zeros(len(codes), np.int64), np.arange(len(codes))
        base = (cell_of(codes, self.cells) - self.first) * CELL_BYTES
        for level in range(1, len(LOWEST)):
            start, step = places(codes[alive], level)
            for i in range(PROBES):
                bit = (start + i * step) & (CELL_BYTES * 8 - 1)
                held = (self.bits[base[alive] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 > 0
                alive, start, step = alive[held], start[held], step[held]
            if not len(alive):
                break
            found[alive] = level
        return found


def fill_cell(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of one cell; counts of equal codes are added up."""
    own, which = np.unique(codes, return_inverse=True)
    level = np.searchsorted(LOWEST, np.bincount(which, counts).astype(np.int64), "right") - 1
    entries = np.repeat(own, level)
    start, step = places(entries, np.arange(len(entries)) - np.repeat(np.cumsum(level) - level, level) + 1)
    bits = np.zeros(CELL_BYTES * 8, bool)
    for i in range(PROBES):
        bits[(start + i * step) & (CELL_BYTES * 8 - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def packed(codes: np.ndarray, counts: np.ndarray, cells: int) -> pa.RecordBatch:
    """Sorted codes and their counts, one row per cell."""
    cell = cell_of(codes, cells)
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    ends = np.append(starts[1:], len(codes))
    return pa.RecordBatch.from_arrays(
        [pa.array(cell[starts], pa.int64()), pa.array([codes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
         pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)], pa.binary())], names=["cell", "codes", "counts"])


def fill(parts: DataFrame) -> DataFrame:
    """The rows of ``packed`` as ``cell`` and ``bits``."""
    def run(group: pa.Table) -> pa.Table:
        codes, counts = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("counts", np.int64)))
        return pa.table({"cell": group["cell"][:1], "bits": pa.array([fill_cell(codes, counts)], pa.binary())})
    return parts.groupBy("cell").applyInArrow(run, "cell long, bits binary")


def collect_cells(filled: DataFrame, first: int, last: int, cells: int) -> Filter:
    bits = np.zeros((last - first) * CELL_BYTES, np.uint8)
    for cell, part in filled.filter(F.col("cell").between(first, last - 1)).toLocalIterator():
        bits[(cell - first) * CELL_BYTES:(cell - first + 1) * CELL_BYTES] = np.frombuffer(part, np.uint8)
    return Filter(bits, first, cells)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs (``code``, ``n``); with ``pair``, the same for one in SIZING word pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in (p for batch in batches for p in portions(batch.column(0))):
            pairs = pairs_of(words)
            for codes, pair in ((words[1:], False), (pairs[pairs % np.uint64(SIZING) == 0], True)):
                own, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n, pa.int64()), pa.array(np.full(len(own), pair))],
                                                 names=["code", "n", "pair"])
    return texts.select("text").mapInArrow(run, "code long, n long, pair boolean").groupBy("code", "pair").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, cells: int) -> DataFrame:
    """Counts of all word pairs, one packed row per cell and portion of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in (p for batch in batches for p in portions(batch.column(0))):
            yield packed(*np.unique(pairs_of(words), return_counts=True), cells)
    return texts.select("text").mapInArrow(run, "cell long, codes binary, counts binary")


def pack_words(words: DataFrame, cells: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy().view(np.uint64)
            order = np.argsort(codes)
            yield packed(codes[order], batch.column(1).to_numpy()[order], cells)
    return words.select("code", "n").mapInArrow(run, "cell long, codes binary, counts binary")


def cells_for(counted: DataFrame, times: int = 1) -> int:
    """Cells needed for rows of count ``n``, each standing for ``times`` entries."""
    entries = counted.agg(F.sum(F.floor(F.log(F.col("n").cast("double")) / float(np.log(LEVEL_STEP))) + 1)).first()[0] or 0
    return entries * times * BITS_PER_ENTRY // (CELL_BYTES * 8) + 1


class Words:
    """Counts of single words: exact for common ones."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        self.codes, self.counts = codes, counts
        self.total, self.mass = total, total + EXTRA * (distinct + 1)

    def common(self, words: np.ndarray) -> np.ndarray:
        """The count of each common word, 0 for other words."""
        if not len(self.codes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.codes, words), len(self.codes) - 1)
        return np.where(self.codes[at] == words, self.counts[at], 0)


def score_words(docs: DataFrame, words: Words) -> DataFrame:
    """``docs`` (``doc_id``, ``held_out``, ``text_key``, ``text``) with numbers of tokens, the log of common words, and all other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, known, logs, rest = [], [], [], []
            for own, lengths in portions(batch.column(3)):
                n = words.common(own[1:])
                starts = np.cumsum(lengths) - lengths
                tokens.append(lengths)
                known.append(np.add.reduceat(n > 0, starts, dtype=np.int64))
                logs.append(np.add.reduceat(np.where(n > 0, np.log10((n + EXTRA) / words.mass), 0.0), starts))
                rare = n == 0
                rest.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))), pa.int32()),
                                                     pa.array(own[1:][rare].view(np.int64))))
            if tokens:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(np.concatenate(x)) for x in (tokens, known, logs)), pa.concat_arrays(rest)],
                                                 names=["doc_id", "held_out", "text_key", "n_tokens", "known", "log", "rest"])
    return (docs.select("doc_id", "held_out", "text_key", "text")
            .mapInArrow(run, "doc_id long, held_out boolean, text_key long, n_tokens long, known long, log double, rest array<long>"))


def score_pairs(docs: DataFrame, shared: Broadcast[tuple[Words, Filter, Filter]]) -> DataFrame:
    """Per row its ``text_key`` and the log10 probability of the tokens whose pairs the segment covers.

    ``shared`` holds the common words, the filter of all others, and a segment of that of pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rare, pairs = shared.value
        for batch in batches:
            logs = []
            for own, lengths in portions(batch.column(1)):
                distinct, which = np.unique(own, return_inverse=True)
                least = words.common(distinct)
                most = least.copy()
                other = np.flatnonzero(least == 0)
                level = rare.levels(distinct[other])
                # A word's own count is rounded down and that of the word before it up, so that probabilities don't exceed 1 together.
                least[other], most[other] = LOWEST[level], HIGHEST[level]
                codes = pairs_of(own)
                here = np.flatnonzero(pairs.covers(codes))
                alone = (least[which[1:][here]] + EXTRA) / words.mass
                # Frequent pairs have many levels to ask for, so each is asked for once.
                asked, place = np.unique(codes[here], return_inverse=True)
                together = LOWEST[pairs.levels(asked)][place]
                before = np.maximum(most[which[:-1][here]], together)
                text = np.repeat(np.arange(len(lengths)), lengths)[here]
                logs.append(np.bincount(text, np.log10((together + PRIOR * alone) / (before + PRIOR)), len(lengths)))
            if logs:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(logs))], names=["text_key", "log"])
    return docs.select("text_key", "text").mapInArrow(run, "text_key long, log double")


def score_texts(docs: DataFrame, learn: DataFrame) -> DataFrame:
    """Word-frequency and model score of every row of ``docs``, by counts over the rows of ``learn``.

    ``docs`` needs ``doc_id``, ``held_out`` and ``text``, ``learn`` needs
    ``text``.  Words are separated by ASCII white space and compared with A-Z
    lower-cased; each text ends with one more token.  A null text is an empty
    one.  Repeated rows are scored, and learnt from, each time.  Without rows
    to learn from, all tokens are equally likely.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "bloom_model")
    counted = work.settle(count_words(learn))
    known = counted.filter("not pair")
    total, distinct = known.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    common = known.filter(F.col("n") * COMMON > total).select("code", "n").toArrow()
    codes = common["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    words = Words(codes[order], common["n"].to_numpy()[order], total, distinct)
    others = known.filter(F.col("n") * COMMON <= total)

    rare_cells, cells = cells_for(others), cells_for(counted.filter("pair"), SIZING)
    rare = collect_cells(work.settle(fill(pack_words(others, rare_cells))), 0, rare_cells, rare_cells)
    filled = work.settle(fill(count_pairs(learn, cells)))
    keyed = docs.select(F.col("doc_id").cast("long"), "held_out", "text", F.xxhash64("text").alias("text_key"))
    segments = []
    for first in range(0, cells, SEGMENT_CELLS):
        shared = spark.sparkContext.broadcast((words, rare, collect_cells(filled, first, min(first + SEGMENT_CELLS, cells), cells)))
        segments.append(work.settle(score_pairs(keyed, shared)))
        shared.destroy()  # its scores are written, and executors hold one segment at a time
    scores = segments[0]
    for segment in segments[1:]:
        scores = scores.union(segment)
    # Each segment holds a text once per copy, always with the same value.
    scores = scores.groupBy("text_key").agg((F.avg("log") * len(segments)).alias("score"))

    measured = work.settle(score_words(keyed, words).withColumn("row", F.monotonically_increasing_id()))
    log = F.log10((F.coalesce("n", F.lit(0)) + F.lit(EXTRA)) / F.lit(words.mass))
    rest = (measured.select("row", F.explode("rest").alias("code")).join(others.select("code", "n"), "code", "left")
            .groupBy("row").agg(F.sum(log).alias("rest_log"), F.count("n").alias("rest_known")))
    return (measured.drop("rest").join(rest, "row", "left").join(scores, "text_key")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("log") + F.coalesce("rest_log", F.lit(0.0))).alias("base_score"), "score"))


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them, chosen by a checksum of their id (a null id counts as empty text)."""
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 10 == 0
    split = docs.select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(split, split.filter("not held_out"))
