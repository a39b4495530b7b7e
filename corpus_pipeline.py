"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it as Parquet in the cluster's shared folder and reads it back as the next
stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergeway.llm import bpe, contamination, near_dedup, repetition, secrets
from mergeway.llm.queries import vocabulary
from mergeway.llm.tables import read
from mergeway.session import Workspace


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short or too repetitive."""
    return repetition.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is alike in five-word shingles."""
    return near_dedup.keep_one_each(docs, shingle=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    work = Workspace(spark, "corpus")
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.settle(stage(spark, docs, folder))
    return docs
