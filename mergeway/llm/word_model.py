"""Word model: how likely the words of a text are, each after the one before it.

An interpolated modified Kneser-Ney model of word pairs, counted over all trusted texts.
The model is a distributed table with one row per word and per pair, so it
grows with the texts.  Its weights are chosen so that they add up: the log
probability of a text is that of as many unknown words, plus the weight of
each of its words and pairs that the table holds.  Frequent ones are summed up
where the texts are read, and the rest by a join.

The boundary of a text counts as a word before its first and after its last,
so every word is once a successor and once a predecessor.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm import bloom_model
from mergeway.llm.bloom_model import Filter
from mergeway.session import Workspace, freed_shuffles

#: A-Z in lower case, ASCII punctuation as spaces.
_FOLD = bytes(32 if chr(b) in string.punctuation else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A word's hash is the sum of its bytes' values, each times a power of BASE.
_VALUES = np.where(_SPACE, 0, np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1))
_BASE = 0x9E3779B97F4A7C15
#: Never part of UTF-8, so it can stand for the boundary of a text.
_MARK = 0xFF
#: Bytes of text that a task works on at once.
PORTION_BYTES = 2_000_000
#: Words and pairs sent to the executors with their weights, and words sent to weigh pairs (at most so many).
FREQUENT = 1 << 20
#: They also make up at least one in so many of all occurrences.  So they cover the same share of any text, however many texts are counted.
SHARE = 1 << 22
#: Parts of the model, by the leading bits of a gram, that are joined one after the other.
SLICE_BITS = 3


def words_in(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, the boundary of each text first; and where each text starts among them.

    Characters of scripts written without spaces (Thai, Lao, Chinese, Japanese) are words of their own.
    """
    raw = np.frombuffer(b"".join(b"\xff" + t for t in texts).translate(_FOLD) + b"   ", np.uint8)
    alone = (raw >= 0xE3) & (raw <= 0xE9)
    alone[:-1] |= (raw[:-1] == 0xE0) & (raw[1:] >= 0xB8) & (raw[1:] <= 0xBB)
    alone |= raw == _MARK
    first = alone.copy()
    first[1:] |= _SPACE[raw[:-1]] | (raw[:-1] == _MARK)
    first[3:] |= alone[:-3] & (raw[:-3] != _MARK)
    starts = np.flatnonzero(first & ~_SPACE[raw])
    powers, back = (np.cumprod(np.full(len(raw), b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))
    words = np.add.reduceat(_VALUES[raw] * powers, starts) * back[starts]
    for shift in (33, 29):
        words = (words ^ (words >> np.uint64(shift))) * np.uint64(0xFF51AFD7ED558CCD)
    return words ^ (words >> np.uint64(32)), np.flatnonzero(raw[starts] == _MARK)


def words_of(text: bytes) -> np.ndarray:
    """The hashes of the words of a text, its boundary first."""
    return words_in([text])[0]


def portions(column: pa.Array, read: Callable[[bytes], bytes] = bytes) -> Iterator[list[bytes]]:
    """Consecutive texts of about PORTION_BYTES in all."""
    part, size = [], 0
    for value in column.cast(pa.large_binary()):
        part.append(read(value.as_py() or b""))
        size += len(part[-1])
        if size >= PORTION_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


def pair_code(first: str, second: str) -> Column:
    """The same as ``pair_codes`` for columns."""
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    return turned.bitwiseXOR(F.col(second))


def count_pairs(texts: DataFrame, read: Callable[[bytes], bytes] = bytes, part: int = 0, parts: int = 1) -> DataFrame:
    """How often each word (``first``) is followed by another (``second``) in all rows of ``text``; one of ``parts`` shares of the pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (p for batch in batches for p in portions(batch.column(0), read)):
            words = words_in(some)[0]
            pairs = np.stack([words, np.roll(words, -1)])  # each text ends with the boundary that starts the next
            codes = pair_codes(*pairs)
            here = np.flatnonzero(codes % np.uint64(parts) == part)
            _, at, n = np.unique(codes[here], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(w[here[at]].view(np.int64)) for w in pairs), pa.array(n)], names=["first", "second", "n"])
    return texts.select("text").mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame, column: str) -> list[float]:
    """What is taken off counts of 1, 2 and more, by how many counts of 1 to 4 there are; half a count where too few tell."""
    n = counts.agg(*(F.count_if(F.col(column) == k) for k in range(1, 5))).first()
    base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    off = [k - (k + 1) * base * n[k] / n[k - 1] if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]
    return [d if 0 < d < k else 0.5 for k, d in enumerate(off, 1)]


def taken_off(column: str, off: list[float]) -> Column:
    return F.when(F.col(column) == 1, off[0]).when(F.col(column) == 2, off[1]).otherwise(off[2])


class Places:
    """Finds hashes in a sorted table.

    Hashes are spread evenly, so their leading bits tell the place but for a few steps.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))  # ends every search
        bits = max(1, len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the table, or -1."""
        at = self.starts[hashes >> self.shift]
        late = np.flatnonzero(self.hashes[at] < hashes)
        while len(late):
            at[late] += 1
            late = late[self.hashes[at[late]] < hashes[late]]
        return np.where((self.hashes[at] == hashes) & (at < len(self.hashes) - 1), at, -1)


class KnownWords:
    """What frequent words leave to unseen followers (``spare``), and how likely they are by themselves (``alone``)."""

    def __init__(self, table: pa.Table):
        words = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.places = Places(words[order])
        self.spare, self.alone = (table[c].to_numpy()[order] for c in ("spare", "alone"))

    def find(self, pairs: pa.RecordBatch) -> list[np.ndarray]:
        """The places of the ``first`` and the ``second`` word of each pair, -1 for words that are not frequent."""
        return [self.places.find(pairs[c].to_numpy().view(np.uint64)) for c in ("first", "second")]


class Model:
    """Counted words and pairs, with what their weights are made of.

    The pairs come in parts that have none in common.  Each part is written
    before the next is counted, so that their files on disk stay small.
    """

    def __init__(self, parts: Iterable[DataFrame], work: Workspace):
        # Equal values side by side take little room.
        self.pairs = pairs = reduce(DataFrame.union, [work.settle(part.sortWithinPartitions("first")) for part in parts])
        self.off = discounts(pairs, "n")
        # ``spare``: what the discounts leave of a word's occurrences to followers not seen after it.
        words = work.settle(
            pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("seen"), F.sum(taken_off("n", self.off)).alias("spare"))
            .join(pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("contexts")), "word"))
        off = discounts(words, "contexts")
        n_pairs, n_words, left = words.agg(F.sum("contexts"), F.count("*"), F.sum(taken_off("contexts", off))).first()
        n_pairs = max(1, n_pairs or 0)
        # What the discounts leave is shared by all known words and the unknown one.
        unknown = left / (n_pairs * (n_words + 1)) if n_words else 1.0
        alone = (F.col("contexts") - taken_off("contexts", off)) / F.lit(n_pairs) + F.lit(unknown)
        self.unknown = math.log(unknown)
        self.words = words.select("word", "seen", "spare", alone.alias("alone"),
                                  (F.log(alone * F.col("spare") / F.col("seen")) - self.unknown).alias("weight"))
        least = least_frequent(self.words.select("seen"), FREQUENT)
        known = self.words.filter(F.col("seen") >= least).select("word", "spare", "alone").toArrow()
        self.known = pairs.sparkSession.sparkContext.broadcast(KnownWords(known))
        self.rare = work.settle(self.weigh_rare_pairs())

    def coded_pairs(self) -> DataFrame:
        return self.pairs.select("first", "second", F.col("n").alias("seen"), pair_code("first", "second").alias("gram"))

    def weights(self) -> DataFrame:
        """The table of all words and pairs (``gram``), their ``weight`` and how often each was ``seen``.

        Most pairs consist of frequent words and are weighed here, where they are read.
        """
        shared, off = self.known, np.array([0.0, *self.off])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = shared.value.find(batch)
                both = (first >= 0) & (second >= 0)
                seen = batch["seen"].to_numpy()[both]
                weight = np.log1p((seen - off[np.minimum(seen, 3)]) / (shared.value.spare[first[both]] * shared.value.alone[second[both]]))
                yield pa.RecordBatch.from_arrays([batch["gram"].filter(pa.array(both)), pa.array(weight), pa.array(seen)], names=["gram", "weight", "seen"])

        words = self.words.select(F.col("word").alias("gram"), "weight", "seen")
        pairs = self.coded_pairs().mapInArrow(run, "gram long, weight double, seen long")
        return words.union(self.rare).union(pairs)

    def weigh_rare_pairs(self) -> DataFrame:
        """The same for all pairs with a word that is not frequent, by joins with the words."""
        shared = self.known

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = shared.value.find(batch)
                yield batch.filter(pa.array((first < 0) | (second < 0)))

        return (self.coded_pairs().mapInArrow(run, "first long, second long, seen long, gram long")
                .join(self.words.select(F.col("word").alias("first"), "spare").hint("shuffle_hash"), "first")
                .join(self.words.select(F.col("word").alias("second"), "alone").hint("shuffle_hash"), "second")
                .select("gram", F.log1p((F.col("seen") - taken_off("seen", self.off)) / (F.col("spare") * F.col("alone"))).alias("weight"), "seen"))


def train(pairs: DataFrame, work: Workspace) -> tuple[DataFrame, float]:
    """The table (``gram``, ``weight``, ``seen``) from counted pairs, and the log probability of an unknown word."""
    model = Model([pairs], work)
    return model.weights(), model.unknown


def filter_of(entries: DataFrame, work: Workspace) -> Filter:
    """A filter of bounded size that holds each ``code`` with its count ``n``."""
    cells = min(bloom_model.cells_for(entries), bloom_model.SEGMENT_CELLS)
    return bloom_model.collect_cells(work.settle(bloom_model.fill(bloom_model.pack_words(entries, cells))), 0, cells, cells)


class Frequent:
    """The grams seen most often, at most FREQUENT of them, and a filter that tells which others may be in the model, and which of them twice.

    ``asked`` is a filter of the texts whose ``gain`` is needed; none stands for all texts.
    """

    def __init__(self, table: pa.Table, others: Filter, asked: Filter | None):
        codes = table["gram"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.places = Places(codes[order])
        self.weights = table["weight"].to_numpy()[order]
        self.seen = np.minimum(table["seen"].to_numpy()[order], 2**31 - 1).astype(np.int32)  # more than any text holds
        self.others, self.asked = others, asked

    def least_seen(self, keys: np.ndarray) -> np.ndarray:
        """How often a gram of each text must have been seen to matter: what only a trusted text holds says nothing about it."""
        if self.asked is None:
            return np.ones(len(keys), np.int64)
        return np.where(self.asked.levels(keys.view(np.uint64)) > 0, 1, 2)


def least_frequent(grams: DataFrame, room: int) -> int:
    """How often a gram must have been ``seen`` to count as frequent, which at most ``room`` grams are."""
    # Counts from 1024 on are taken together by powers of 2.
    step = F.when(F.col("seen") < 1024, F.col("seen")).otherwise(F.pow(F.lit(2), F.length(F.bin("seen")) - 1).cast("long"))
    steps = grams.groupBy(step.alias("count")).agg(F.count("*"), F.sum("seen")).orderBy(F.desc("count")).collect()
    least = 1 << 62
    for count, n, _ in steps:
        room -= n
        if room < 0:
            break
        least = count
    return max(least, -(-sum(total for *_, total in steps) // SHARE))


def measure(docs: DataFrame, shared: Broadcast[Frequent]) -> DataFrame:
    """Per document a row with the weights of its frequent grams, and a row for each other gram that may matter.

    In the first kind ``n`` is 0 and ``gram`` is the number of words.
    """
    def summed(keys: np.ndarray, words: np.ndarray, sizes: list[int], codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        table, text = shared.value, np.repeat(np.arange(len(keys)), sizes)
        at = table.places.find(codes)
        found, rest = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
        own = n[found] * table.weights[at[found]]
        elsewhere = table.seen[at[found]] > n[found]
        gain, others_gain = (np.bincount(text[found], w, len(keys)) for w in (own, own * elsewhere))
        rest = rest[table.others.levels(codes[rest]) >= table.least_seen(keys)[text[rest]]]
        none = np.zeros(len(rest))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
            (keys, keys[text[rest]]), (words, codes[rest].view(np.int64)), (np.zeros(len(keys), np.int32), n[rest].astype(np.int32)),
            (gain, none), (others_gain, none))], names=["text_key", "gram", "n", "gain", "others_gain"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(0).to_numpy(), 0
            for part in portions(batch.column(1)):
                words, starts = words_in(part)
                pairs, ends = pair_codes(words, np.roll(words, -1)), np.append(starts[1:], len(words))
                counted = [np.unique(np.concatenate([words[a:b], pairs[a:b]]), return_counts=True) for a, b in zip(starts, ends)]
                yield summed(keys[done:done + len(part)], ends - starts, [len(codes) for codes, _ in counted], *(np.concatenate(x) for x in zip(*counted)))
                done += len(part)
    return docs.select("text_key", "text").mapInArrow(run, "text_key long, gram long, n int, gain double, others_gain double")


def gains(docs: DataFrame, model: DataFrame, asked: DataFrame | None = None, parts: int = 1) -> DataFrame:
    """Per ``text_key`` the number of words, the summed weights (``gain``), and those of what other texts hold too (``others_gain``).

    The last sum judges a text of the model as if the model had been made
    without it.  Rows of equal key have equal texts; each text counts once.
    ``gain`` is whole for the texts of ``asked`` (``text_key``), by default
    all; where only ``others_gain`` matters, most grams need not be joined.

    Frequent grams are summed up where the texts are read.  Only others are
    joined, and of those only what passes a filter of the model's grams.  Both
    have a bounded size; the larger the model, the more is left to the join.
    The texts are taken in ``parts``, and the join goes through the model in
    parts too, so that the files on disk stay small.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "word_model")
    with freed_shuffles(spark):
        least = least_frequent(model, FREQUENT)
        others = filter_of(model.filter(F.col("seen") < least).select(F.col("gram").alias("code"), F.least("seen", F.lit(2)).alias("n")), work)
        texts = None if asked is None else filter_of(asked.select(F.col("text_key").alias("code"), F.lit(1).cast("long").alias("n")), work)
        frequent = Frequent(model.filter(F.col("seen") >= least).select("gram", "weight", "seen").toArrow(), others, texts)
        own, sums = F.col("n") * F.col("weight"), []
        for part in range(parts):
            shared = spark.sparkContext.broadcast(frequent)
            passing = Workspace(spark, "word_model_part")
            measured = passing.settle(measure(docs.filter(F.pmod("text_key", F.lit(parts)) == part), shared))
            shared.destroy()  # each executor keeps a copy on disk
            sums.append(work.settle(measured.filter("n = 0").groupBy("text_key").agg(
                F.sum("gram").alias("n_words"), F.sum("gain").alias("gain"), F.sum("others_gain").alias("others_gain"), F.count("*").alias("copies"))))
            for k in range(1 << SLICE_BITS):
                here = F.shiftrightunsigned("gram", 64 - SLICE_BITS) == k
                rest = measured.filter((F.col("n") > 0) & here).select("text_key", "gram", "n")
                # Both sides grow with the corpus, and neither is to be broadcast.
                joined = work.settle(rest.join(model.filter((F.col("seen") < least) & here).hint("merge"), "gram").groupBy("text_key").agg(
                    F.sum(own).alias("gain"), F.sum(F.when(F.col("seen") > F.col("n"), own).otherwise(0.0)).alias("others_gain")))
                sums.append(joined.select("text_key", F.lit(0).alias("n_words"), "gain", "others_gain", F.lit(0).alias("copies")))
            passing.remove()
    sums = reduce(DataFrame.union, sums)
    return sums.groupBy("text_key").agg((F.sum("n_words") / F.sum("copies")).cast("long").alias("n_words"),
                                        *((F.sum(c) / F.sum("copies")).alias(c) for c in ("gain", "others_gain")))
