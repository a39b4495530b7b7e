"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

A text is cut at special tokens, normalized, split into words by the file's
pattern and each word is merged: its symbols form a doubly linked list, and a
priority queue yields the adjacent pair of lowest merge rank.  Entries whose
symbols have been merged away meanwhile are stale and are skipped.  Decoding
joins the vocabulary strings of the ids.

The vocabulary is read where the job is built and travels with the function,
so executors need no copy of the file.  Ids are kept as packed little-endian
unsigned 32-bit integers, the form that training loaders map into memory.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Encoded words kept per task; beyond it the memory starts anew, so it stays bounded on texts full of odd words.
REMEMBERED_WORDS = 300_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _lower(text: str) -> str:
    """Lower case, character by character: the last sigma of a word is like any other."""
    return text.replace("Σ", "σ").lower()


def _normalizer(spec: dict | None) -> Callable[[str], str]:
    if spec is None:
        return lambda text: text
    match spec["type"]:
        case "Sequence":
            steps = [_normalizer(s) for s in spec["normalizers"]]

            def run(text: str) -> str:
                for step in steps:
                    text = step(text)
                return text
            return run
        case "NFC":
            return lambda text: unicodedata.normalize("NFC", text)
        case "Lowercase":
            return _lower
        case "Replace":
            find, put = regex.compile(spec["pattern"]["Regex"]), spec["content"]
            return lambda text: find.sub(lambda _: put, text)
    raise ValueError(f"normalizer {spec['type']} is not supported")


class Encoder(dict):
    """Encodes words; as a dictionary it holds the packed ids of words seen before."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model = spec["model"]
        splits = [s for s in spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]]) if s["type"] == "Split"]
        plain = all(not t["normalized"] and not t["single_word"] and not t["lstrip"] and not t["rstrip"]
                    for t in spec["added_tokens"])
        if model["type"] != "BPE" or len(splits) != 1 or spec["decoder"] is not None or not plain:
            raise ValueError("only BPE files with one split pattern, plain special tokens and no decoder are supported")
        self.vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.normalize = _normalizer(spec["normalizer"])
        self.find_words = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.characters = _byte_characters()
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}

    def __missing__(self, word: str) -> bytes:
        ids = self.merge(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        symbols = [self.characters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        ids = [self.vocab[s] for s in symbols if s in self.vocab]
        last = len(ids)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < last and (found := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (found[0], left, ids[left], ids[right]))

        for i in range(last - 1):
            offer(i)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if ids[left] != a or right >= last or ids[right] != b:
                continue  # stale: one of the two symbols has been merged since
            ids[left], ids[right] = self.merges[a, b][1], -1
            after[left] = after[right]
            if after[right] < last:
                before[after[right]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(self.special[part])
            elif part:
                packed.extend(map(self.__getitem__, self.find_words(self.normalize(part))))
        return b"".join(packed)


def load_vocabulary(path: str) -> str:
    """The tokenizer file as text, read on the machine that builds the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(vocabulary: str) -> Callable[[str | Column], Column]:
    """A column function from text to packed token ids; a null text encodes like an empty one."""
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(vocabulary)
        for texts in batches:
            yield pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())
    return encode


def token_strings(spec: str) -> dict[int, str]:
    """The vocabulary string of each id, special tokens included."""
    spec = json.loads(spec)
    return {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode_ids(packed: bytes, strings: dict[int, str]) -> str:
    """The vocabulary strings of packed ids with spaces between."""
    return " ".join(map(strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def decoder(vocabulary: str) -> Callable[[str | Column], Column]:
    """A column function from packed token ids to text; null ids decode like none."""
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = token_strings(vocabulary)
        for packed in batches:
            yield pa.array([decode_ids(p.as_py() or b"", strings) for p in packed], pa.string())
    return decode


def round_trip(vocabulary: str) -> Callable[[str | Column], Column]:
    """A column function from text to its packed ``ids`` and the text ``decoded`` from them, in one Python process."""
    @arrow_udf("ids binary, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, strings = Encoder(vocabulary), token_strings(vocabulary)
        for texts in batches:
            ids = [own.encode(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([decode_ids(i, strings) for i in ids], pa.string())],
                                             names=["ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens``; columns of these names are replaced."""
    ids = F.col("token_ids")
    return (docs.withColumn("token_ids", encoder(vocabulary)(docs["text"]))
            .withColumn("n_tokens", (F.length(ids) / 4).cast("long")))


def encoding_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts have no
    tokens; their digests are those of no bytes.
    """
    both = docs.select("doc_id", round_trip(vocabulary)(docs["text"]).alias("both"))
    return both.select(
        "doc_id", (F.length("both.ids") / 4).cast("long").alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded").cast("binary"), 256).alias("decoded_sha256"))
