"""Text quality by the perplexity of an n-gram model trained on trusted documents.

The model is an interpolated modified Kneser-Ney model over characters.  UTF-8
bytes are folded to 48 symbols (letters, one class each for capitals, digits,
symbols and so on), so four symbols in a row have 48 ** 4 possible values and
the model is a table of that fixed size, whatever the corpus.  N-grams are
counted over all trusted documents by Spark; every document is then scored
against the table in one pass without a shuffle.  Selecting the trusted texts
by id is the one step that moves texts, and it moves them compressed.

Languages differ in how predictable they are.  The accepted range of
perplexity therefore runs between two quantiles of the trusted documents of
the same language.

Words and their order are judged by a second model, which grows with the
trusted documents (``word_model``).

A few insults hardly change the mean of a long text.  The least likely word of
each text is therefore held to a quantile of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.llm import word_model
from mergeway.session import Workspace, freed_shuffles

SYMBOLS, ORDER = 48, 4
#: Quantiles of trusted perplexity between which a document is accepted, and the slack beyond them (a factor).
RANGE, SLACK = (0.001, 0.999), 1.05
#: Short texts say little: this many symbols and words of average probability are added to each.
PRIOR_SYMBOLS = 100
PRIOR_WORDS = 20
#: The same for words: this many symbols of probability 1 are added to each.
PRIOR_WORD_SYMBOLS = 2
#: Word pairs are counted in so many passes over the trusted texts, as counting all at once takes much disk.
PAIR_PARTS = 2
#: For the same reason, the words of all texts are weighed in so many parts of the texts.
TEXT_PARTS = 2


def _classes() -> np.ndarray:
    """The symbol of each byte; 0 is kept for the start of a text."""
    symbol = np.full(256, 30, np.int64)                                 # any other ASCII character
    symbol[[*range(97, 123)]] = range(1, 27)                            # a-z
    symbol[65:91], symbol[48:58], symbol[32] = 27, 28, 29               # A-Z, digits, space
    symbol[[9, 10, 11, 12, 13]] = 31
    symbol[ord(".")], symbol[ord(",")] = 32, 33
    symbol[[ord(c) for c in "'\"-;:()?"]] = 34
    symbol[0xC3], symbol[[*range(0xC0, 0xC3), *range(0xC4, 256)]] = 35, 36  # first bytes of accented and of all other letters
    symbol[128:192] = 37 + np.arange(64) // 6                           # following bytes
    return symbol


CLASSES = _classes()
#: The same with the byte that marks the start of a text, which is never part of UTF-8.
_SYMBOL_OF = np.append(CLASSES[:255], 0).astype(np.int32)
_ENDS_WORD = np.isin(np.arange(SYMBOLS), CLASSES[[32, 10]])


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code of the n-gram that ends at each byte of the texts, and how many bytes each text has."""
    lengths = np.array([len(t) for t in texts], np.int64)
    start = b"\xff" * (ORDER - 1)  # never part of UTF-8
    raw = np.frombuffer(start + start.join(texts), np.uint8)
    symbols = _SYMBOL_OF[raw]
    codes = symbols[ORDER - 1:].copy()
    for back in range(1, ORDER):
        codes += symbols[ORDER - 1 - back:len(symbols) - back] * SYMBOLS ** back
    return codes[raw[ORDER - 1:] != 0xFF], lengths


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.compress(t.as_py() or b"", 1) for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text binary")


def select_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The compressed texts whose ``doc_id`` is among the trusted."""
    # The trusted ids grow with the corpus, so both sides are shuffled, at every size.
    return compressed(docs).join(trusted.hint("shuffle_hash"), "doc_id", "left_semi")


def count_grams(texts: DataFrame, read: Callable[[bytes], bytes] = bytes) -> np.ndarray:
    """How often each n-gram occurs in all rows of ``text``, in SYMBOLS ** ORDER entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for part in (p for batch in batches for p in word_model.portions(batch.column(0), read)):
            codes, n = np.unique(grams(part)[0], return_counts=True)
            total[codes] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])
    counted = texts.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SYMBOLS ** ORDER, np.int64)
    total[counted["code"].to_numpy()] = counted["n"].to_numpy()
    return total


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The probability of each symbol after each history, from the n-gram counts, in the shape of the counts.

    Lower orders count in how many contexts an n-gram occurs, not how often.
    """
    levels = [counts.reshape((SYMBOLS,) * ORDER)]
    occurs = levels[0] > 0
    while occurs.ndim > 1:
        levels.append(occurs.sum(axis=0))
        occurs = occurs.any(axis=0)
    probability = np.full(SYMBOLS, 1 / (SYMBOLS - 1))
    probability[0] = 0  # no text goes on with its start
    for level in reversed(levels):
        n = [np.count_nonzero(level == k) for k in range(1, 5)]
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        # Discounts of counts 1, 2 and more; where too few n-grams tell, half a count.
        off = [0.0] + [min(max(k - (k + 1) * base * n[k] / n[k - 1], 0.0), float(k)) if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]
        discount = np.take(off, np.minimum(level, 3))
        seen = level.sum(axis=-1, keepdims=True)
        kept = discount.sum(axis=-1, keepdims=True)
        probability = np.where(seen > 0, (level - discount + kept * probability) / np.maximum(seen, 1), probability)
    return probability


def least_likely_words(codes: np.ndarray, logs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The lowest mean log probability of a word in each text, 0 for texts without characters.

    A word ends with the white space that follows it.
    """
    least, full = np.zeros(len(lengths)), lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        first = np.append(True, _ENDS_WORD[codes[:-1] % SYMBOLS])
        first[starts] = True
        words = np.flatnonzero(first)
        means = np.add.reduceat(logs, words, dtype=np.float64) / (np.diff(words, append=len(codes)) + PRIOR_WORD_SYMBOLS)
        least[full] = np.minimum.reduceat(means, np.searchsorted(words, starts))
    return least


def score(docs: DataFrame, probability: np.ndarray) -> DataFrame:
    """Per row its ``text_key``, number of symbols, log probability and that of the least likely word (a mean)."""
    table = np.log(np.maximum(probability, 1e-12)).astype(np.float32).ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, lengths, least = [], [], []
            for part in word_model.portions(batch.column(2)):
                codes, n = grams(part)
                logs = table[codes]
                upto = np.concatenate([[0.0], np.cumsum(logs, dtype=np.float64)])
                ends = np.cumsum(n)
                sums.append(upto[ends] - upto[ends - n])
                lengths.append(n)
                least.append(least_likely_words(codes, logs, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(lengths) if lengths else [], pa.int64()),
                 *(pa.array(np.concatenate(x) if x else [], pa.float64()) for x in (sums, least)), batch.column(3)],
                names=["doc_id", "lang", "n_symbols", "log", "least", "text_key"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text", F.xxhash64("text").alias("text_key"))
            .mapInArrow(run, "doc_id long, lang string, n_symbols long, log double, least double, text_key long"))


def rate_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_symbols``, ``perplexity``, its accepted range and ``kept`` per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``trusted`` names good
    documents by ``doc_id``.  A language without trusted documents, null
    included, is held to the range of all of them; without any trusted
    document nothing is rejected but texts without characters.
    """
    work = Workspace(docs.sparkSession, "perplexity")
    good = trusted.select("doc_id").distinct()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    with freed_shuffles(docs.sparkSession):
        selected = Workspace(docs.sparkSession, "trusted_texts")
        texts = selected.settle(select_texts(docs, good))
        probability = kneser_ney(count_grams(texts, zlib.decompress))
        counted = Workspace(docs.sparkSession, "word_counts")
        model = word_model.Model((word_model.count_pairs(texts, zlib.decompress, k, PAIR_PARTS) for k in range(PAIR_PARTS)), counted)
        selected.remove()
        weights = work.settle(model.weights())
        counted.remove()
        others = work.settle(keyed.join(good, "doc_id", "left_anti").select("text_key").distinct())
    gains = word_model.gains(keyed, weights, asked=others, parts=TEXT_PARTS)
    # A trusted text is judged by what the other trusted texts hold.
    gain = F.coalesce(F.when(F.col("trusted"), F.col("others_gain")).otherwise(F.col("gain")), F.lit(0.0))
    scored = work.settle(score(docs, probability)
                         .join(good.withColumn("trusted", F.lit(True)), "doc_id", "left").join(gains, "text_key", "left")
                         .withColumn("word_log", F.col("n_words") * model.unknown + gain))
    average, word_average = scored.agg(F.sum("log") / F.nullif(F.sum("n_symbols"), F.lit(0)), F.sum("word_log") / F.sum("n_words")).first()
    mean = (F.col("log") + PRIOR_SYMBOLS * (average or 0.0)) / (F.col("n_symbols") + PRIOR_SYMBOLS)
    word_mean = (F.col("word_log") + PRIOR_WORDS * (word_average or 0.0)) / (F.col("n_words") + PRIOR_WORDS)
    measured = F.col("n_symbols") > 0
    scored = scored.select("doc_id", "lang", "n_symbols", F.when(measured, F.exp(-mean)).alias("perplexity"),
                           F.when(measured, F.exp(-F.col("least"))).alias("worst_word"),
                           F.when(measured, F.exp(-word_mean)).alias("word_perplexity"))
    known = scored.join(good, "doc_id", "left_semi").filter("perplexity is not null")
    bounds = [F.percentile_approx("perplexity", list(RANGE), 10_000).alias("bounds"),
              F.percentile_approx("worst_word", RANGE[1], 10_000).alias("worst"),
              F.percentile_approx("word_perplexity", RANGE[1], 10_000).alias("words")]
    overall = known.agg(*bounds).first()
    low, high = overall["bounds"] or (0.0, float("inf"))
    worst, words = (float("inf") if overall[c] is None else overall[c] for c in ("worst", "words"))
    # Written, so that the join below reads one row per language and Spark can split a language that most documents share.
    ranges = work.settle(known.groupBy("lang").agg(*bounds))
    return (scored.join(ranges, "lang", "left")
            .withColumns({"low": F.coalesce(F.col("bounds")[0], F.lit(low)) / SLACK, "high": F.coalesce(F.col("bounds")[1], F.lit(high)) * SLACK,
                          "worst_allowed": F.coalesce("worst", F.lit(worst)) * SLACK,
                          "word_high": F.coalesce("words", F.lit(words)) * SLACK})
            .select("doc_id", "lang", "n_symbols", "perplexity", "low", "high", "worst_word", "worst_allowed", "word_perplexity", "word_high",
                    F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")) & (F.col("worst_word") <= F.col("worst_allowed"))
                               & (F.col("word_perplexity") <= F.col("word_high")),
                               F.lit(False)).alias("kept")))
