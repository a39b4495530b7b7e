"""URL verdicts: fixed rules first, then the reputation of the host.

Reputation is estimated from pages with a known outcome.  Few hosts have many,
so each host's share of good pages is shrunk towards that of its registered
domain, the domain's towards its suffix and the suffix's towards the whole.
How strongly is learned from the data at each level: the less groups under one
parent differ, the more weight the parent gets (beta-binomial priors).  A page
is blocked where even the upper bound of the host's good share is low.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of two labels under which domains are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx", "gov.uk", "org.uk")
#: A host is blocked if its good share is below LEAST_GOOD with a one-sided certainty of about 95 %.
LEAST_GOOD = 0.5
BOUND_DEVIATIONS = 1.645

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query or fragment, A-Z lower-cased; empty without a ``://`` or url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``, verdict) that fits: struct of rule and verdict, null if none does.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Of equally long ones the last in text order wins.
    """
    def fit(rule: str, verdict: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    if not rules:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(*(fit(*r) for r in rules)))


def _prior_weight(groups: DataFrame) -> float:
    """How many pages the parent's share counts for, from how much groups (n, good, parent) differ from their parents."""
    p = F.least(F.greatest(F.col("parent"), F.lit(1e-6)), F.lit(1 - 1e-6))
    noise = p * (1 - p)
    spread, expected, room = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - p, F.lit(2.0))), F.sum(noise), F.sum(noise * (F.col("n") - 1))).first()
    likeness = min(max((spread - expected) / room, 0.001), 0.9) if room else 0.5
    return (1 - likeness) / likeness


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of the good share per host, domain and suffix: (level, name, mean, upper).

    ``outcomes`` needs ``host`` and the boolean ``good``; rows with a null in
    either are left out.  Level ``all`` has one row, also without outcomes.
    """
    host = F.col("host")
    hosts = (outcomes.filter(host.isNotNull() & F.col("good").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
             .select("host", domain_of(host).alias("domain"), suffix_of(host).alias("suffix"), "n", "good"))
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    levels = [outcomes.sparkSession.createDataFrame([("all", "", overall, 1.0)], "level string, name string, mean double, upper double")]
    parents = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = list(dict.fromkeys([level, above or level]))
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parents is None:
            groups = groups.withColumn("parent", F.lit(overall))
        else:
            groups = groups.join(parents.select(F.col("name").alias(above), F.col("mean").alias("parent")), above)
        weight = _prior_weight(groups)
        size = F.col("n") + weight
        mean = (F.col("good") + weight * F.col("parent")) / size
        parents = groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), mean.alias("mean"),
                                (mean + BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (size + 1))).alias("upper"))
        levels.append(parents)
    return levels[0].unionByName(levels[1]).unionByName(levels[2]).unionByName(levels[3])


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, host, path, the rule that decides (if any) and the verdict, one row per row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``.  A host without outcomes is judged
    by its domain, then its suffix; without any of these a page is allowed.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    known = host_reputation(outcomes)
    bound = lambda level, key: known.filter(F.col("level") == level).select(F.col("name").alias(key), F.col("upper").alias(f"{level}_upper"))
    # Judged once per host: a host with a large share of all pages is one row here.
    hosts = (parts.select("host").distinct().withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host")))
             .join(bound("host", "host"), "host", "left").join(bound("domain", "domain"), "domain", "left")
             .join(bound("suffix", "suffix"), "suffix", "left")
             .select("host", F.coalesce("host_upper", "domain_upper", "suffix_upper", F.lit(1.0)).alias("upper")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")
    return (parts.join(hosts, "host").select("page_id", "host", "path", rule.alias("rule"), by_reputation.alias("reputation"))
            .select("page_id", "host", "path", "rule.rule", F.coalesce("rule.verdict", "reputation").alias("verdict")))
