"""The operators applied to a folder of corpus tables, one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.llm import (bloom_model, bpe, chat, contamination, hosts, lexical_search, near_dedup, perplexity, pseudonyms, repetition, secrets,
                          sharding, whitening)
from mergeway.llm.tables import read

#: URL rules that come before a host's reputation; the longest that fits decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]
VOCABULARY = "word_bpe_49k.json"


def vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token counts and digests."""
    return bpe.encoding_report(read(spark, folder, "documents"), vocabulary())


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    return sharding.assign_shards(read(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition.repetition_report(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages it holds."""
    return contamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome of pages whose document is labelled; the number in a page's path is its document's id."""
    url = F.col("url")
    doc_id = F.try_to_number(F.nullif(F.regexp_extract(hosts.path_of(url), r"/(\d{1,18})(?:\D|$)", 1), F.lit("")), F.lit("9" * 18))
    known = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return pages.select(hosts.host_of(url).alias("host"), doc_id.cast("long").alias("doc_id")).join(known, "doc_id").select("host", "good")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or else by the reputation of its host."""
    pages = read(spark, folder, "pages")
    return hosts.judge_urls(pages, page_outcomes(pages, read(spark, folder, "labels")), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, as counts and spans."""
    return secrets.secrets_report(read(spark, folder, "documents"))


def pseudonymized_texts(spark: SparkSession, folder: str, key: str = "rotate this key") -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced; pass a secret key for real data."""
    return pseudonyms.pseudonymize(read(spark, folder, "documents").select("doc_id", "text"), key).select("doc.doc_id", "replaced.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by two-word shingles at a similarity of 0.8; one document of each group is kept."""
    groups = near_dedup.link_groups(read(spark, folder, "documents"), shingle=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, by a model of the documents labelled good and not toxic."""
    trusted = read(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return perplexity.rate_quality(read(spark, folder, "documents"), trusted)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What every rendered conversation says when read back."""
    return chat.formatting_report(conversations)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight widest components of every embedding, each scaled to variance 1."""
    return whitening.whitening_report(read(spark, folder, "embeddings"))


def lexical_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), places=50)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by the words and word pairs of nine tenths of all documents."""
    return bloom_model.score_report(read(spark, folder, "documents"))
