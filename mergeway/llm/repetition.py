"""Quality rules: how much of a text lies in repeated n-grams, lines and symbols.

Words are runs of characters other than ASCII white space.  Each text is
measured whole and on its own, so the work is one pass without a shuffle.
N-grams are compared by rolling 64-bit hashes of their words: the hash of an
n-gram is built from the hashes of its two halves, for all positions of a text
at once.  An n-gram that repeats implies that every shorter one inside it
repeats too, so texts without a repeated 5-gram (most texts) stop there.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()
#: The base rule fails texts below this many words, or with more than this percentage of words in repeated 8-grams.
LEAST_WORDS = 20
MOST_REPEATED_WORDS = 30
#: Largest shares of a text's word characters inside n-grams found twice or more, by n-gram length.
#: Every copy counts, the first included: a passage found twice counts twice its length.
MOST_REPEATED = {5: 0.50, 8: 0.40, 10: 0.40}
#: Largest share of characters in lines that repeat an earlier line, and of symbols per word that holds a letter or digit.
#: Symbols that stand alone are no such words: they would raise the number they are held against.
MOST_DUPLICATE_LINES = 0.30
MOST_SYMBOLS = 0.10

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "dup_line_share": pa.float64(),
    **{f"repeated_{n}": pa.float64() for n in MOST_REPEATED}, "n_lettered": pa.int64(),
}
SCHEMA = T.StructType([T.StructField(k, T.LongType() if v == pa.int64() else T.DoubleType()) for k, v in FIELDS.items()])

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), n, 1 << 64))


def _joined(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> np.ndarray:
    """Hashes of (n_left + n_right)-grams from those of their halves."""
    return left[:len(left) - n_right] * _power(n_right) + right[n_left:]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each n-gram of the word hashes, in order."""
    done, length, block, size = None, 0, words, 1
    while True:
        if n & size:
            done, length = (block, size) if done is None else (_joined(done, block, length, size), length + size)
        if size * 2 > n:
            return done
        block, size = _joined(block, block, size, size), size * 2


def covered(words: np.ndarray, n: int) -> np.ndarray | None:
    """A mask of the words inside n-grams found twice or more, or None if there are none."""
    if len(words) <= n:
        return None
    grams = ngram_hashes(words, n)
    ordered = np.sort(grams)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return None
    starts = np.flatnonzero(np.isin(grams, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def count_lettered(text: bytes) -> int:
    """How many words hold a letter or digit of any script."""
    words = text.translate(None, PUNCTUATION).split()
    if text.isascii():
        return len(words)
    return sum(w.isalnum() or any(map(str.isalnum, w.decode())) for w in words)


def measure_text(text: bytes) -> tuple:
    """The measures of one UTF-8 text, in the order of ``FIELDS``."""
    words = text.split()
    visible = text.translate(None, WHITE_SPACE)
    word_chars = len(visible) if visible.isascii() else len(visible.decode())
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen, n_dup_lines, dup_bytes = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            if line in seen:
                n_dup_lines += 1
                dup_bytes += len(line)
            seen.add(line)
    shares, n_repeat_words = dict.fromkeys(MOST_REPEATED, 0.0), 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    if covered(hashes, min(MOST_REPEATED)) is not None:
        lengths = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        for n in MOST_REPEATED:
            mask = covered(hashes, n)
            if mask is None:
                break
            shares[n] = float(lengths[mask].sum() / word_chars)
            if n == 8:
                n_repeat_words = int(mask.sum())
    return (len(words), word_chars, n_symbols, n_dup_lines, n_repeat_words, dup_bytes / max(1, len(text)),
            *shares.values(), count_lettered(text))


@arrow_udf(SCHEMA)
def measure(texts: pa.Array) -> pa.Array:
    rows = [measure_text(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(FIELDS), FIELDS.values())],
        names=list(FIELDS))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated 8-grams."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_WORDS * m["n_words"])


def accepted(m: Column) -> Column:
    """The verdict on measures ``m``: the base rule and every repetition limit hold."""
    kept = ~base_failed(m) & (m["dup_line_share"] <= MOST_DUPLICATE_LINES)
    kept &= m["n_symbols"] <= MOST_SYMBOLS * m["n_lettered"]
    for n, most in MOST_REPEATED.items():
        kept &= m[f"repeated_{n}"] <= most
    return kept


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row of measures and the verdict per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no words and fails the base rule.  Repeated rows give
    repeated results.
    """
    m = F.col("m")
    return (docs.select("doc_id", measure("text").alias("m"))
            .select("doc_id", "m.*", base_failed(m).alias("base_failed"), accepted(m).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return docs.filter(accepted(measure(docs["text"])))
