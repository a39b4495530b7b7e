r"""Credentials in texts, found through a trigram index and confirmed by regular expressions.

From each rule's expression follows which strings a match must hold: a match
of ``AKIA[A-Z0-9]+`` holds ``akia`` (case folded) and with it the trigrams
``aki`` and ``kia``.  An inverted index lists the documents of each trigram
that some rule needs.  Intersecting the lists of one string and uniting those
of alternative strings gives the rule's candidates, and only they are searched
with the expression.  A rule without mandatory trigrams, such as a long run of
hexadecimal digits, is searched for in every text.

All steps are built-in functions; positions count code points.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """An expression whose matches count where ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to names that tell of secrets, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}"),
)
#: Published formats of tokens and keys.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES

#: Alternatives followed while reading an expression; a part with more is treated as unknown text.
MOST_ALTERNATIVES = 64
FOUND = "array<struct<start:int,order:int,end:int,kind:string>>"


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings: every match holds at least one string of each set."""
    needed: list[set[str]] = []

    def flush(run: set[str]) -> set[str]:
        if min(map(len, run)) >= 3:
            needed.append({s for s in run if not any(o != s and o in s for o in run)})
        return {""}

    def alternatives(parts) -> set[str] | None:
        """All texts that the parts match, or None if they are too many."""
        run = {""}
        for op, value in parts:
            own = texts_of(str(op), value)
            if own is None or len(run) * len(own) > MOST_ALTERNATIVES:
                return None
            run = {a + b for a, b in product(run, own)}
        return run

    def texts_of(op: str, value) -> set[str] | None:
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op == "SUBPATTERN":
            return alternatives(value[-1])
        if op == "BRANCH":
            each = [alternatives(parts) for parts in value[1]]
            return None if None in each else set().union(*each)
        if op == "MAX_REPEAT" and value[:2] == (0, 1):
            own = alternatives(value[2])
            return own and own | {""}
        return None

    run = {""}
    for op, value in re._parser.parse(pattern):
        own = texts_of(str(op), value)
        if own is None or len(run) * len(own) > MOST_ALTERNATIVES:
            run = flush(run)
            own = own or {""}
        run = {a + b for a, b in product(run, own)}
    flush(run)
    return needed


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def trigram_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index over case-folded texts: one row (gram, key) for each of ``grams`` that a document holds."""
    # The lambda variable holds the folded text, so it is folded once and not once per trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(F.lit(grams), lambda g: F.contains(text, g)))
    return docs.select("key", F.explode(held[0]).alias("gram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document the ``kinds`` of rules whose mandatory strings it may hold, by intersecting posting lists."""
    queries = [(rule.kind, part, text, gram, len(trigrams(text))) for rule in rules
               for part, texts in enumerate(mandatory_strings(rule.pattern)) for text in sorted(texts) for gram in sorted(trigrams(text))]
    parts = {kind: 1 + max(q[1] for q in queries if q[0] == kind) for kind, *_ in queries}
    wanted = index.sparkSession.createDataFrame([(*q, parts[q[0]]) for q in queries],
                                                "kind string, part int, string string, gram string, grams int, parts int")
    held = (index.join(F.broadcast(wanted), "gram").groupBy("key", "kind", "parts", "part", "string", "grams")
            .agg(F.count("*").alias("n")).filter("n >= grams"))
    return (held.groupBy("key", "kind", "parts").agg(F.count_distinct("part").alias("n")).filter("n = parts")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule matches: the texts between matches and the matches themselves, added up from the start."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    pieces = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                          matches.alias("match"), values.alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= rule.least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))
    return F.aggregate(pieces, none, step)["spans"]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``secrets``: spans (start, order, end, kind) by start, then rule.

    ``docs`` needs ``text``; other columns may have any names.  Matches of one
    rule don't overlap, those of different rules may.  A null or empty text
    has no secrets.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    # The key is only used to bring candidates back to their rows; a shared one makes a further candidate at worst.
    hashed = [F.col("doc")[c] for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    keyed = docs.select(F.struct("*").alias("doc")).withColumn("key", F.xxhash64(*hashed))
    indexed = [r for r in rules if mandatory_strings(r.pattern)]
    grams = sorted({g for r in indexed for texts in mandatory_strings(r.pattern) for t in texts for g in trigrams(t)})
    index = trigram_index(keyed.select("key", text.alias("text")), grams)
    kinds = F.coalesce("kinds", F.array().cast("array<string>"))
    none = F.array().cast(FOUND)
    found = [F.when(F.array_contains(kinds, r.kind) if r in indexed else text.rlike(r.pattern), spans_of(text, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return (keyed.join(candidates(index, tuple(indexed)), "key", "left")
            .select("doc", F.sort_array(F.concat(*found)).alias("secrets")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each base rule, the digest of their spans, and all spans as text."""
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc.doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones become one."""
    text = F.col("doc.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        between = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], between, F.lit(mask)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))
    masked = F.aggregate("secrets", start, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    clean = F.when(F.size("secrets") > 0, masked).otherwise(text)
    return find_secrets(docs).select(*(clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
