"""Recent destination write failures, reported every few minutes.

A failure event has an id, a time and a destination.  The report at each
tick lists the failures of the preceding window, one row per failure id,
newest first.  The batch form uses sliding windows over the whole event
table; the streaming form adds a watermark so that the state of old windows
and of seen ids is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURE_SCHEMA = "failure_id string, failed_at timestamp, destination string, reason string"


def recent_failures(failures: DataFrame, window: str = "15 minutes", every: str = "5 minutes") -> DataFrame:
    """Per report time (end of each sliding window): its failures, one row per id, newest first."""
    w = F.window("failed_at", window, every)
    per_report = failures.withColumn("_w", w).groupBy(F.col("_w.end").alias("report_at"), "failure_id").agg(
        F.max_by(F.struct("failed_at", "destination", "reason"), F.col("failed_at")).alias("_f"))
    return per_report.select("report_at", "failure_id", "_f.failed_at", "_f.destination", "_f.reason").orderBy(
        F.col("report_at").desc(), F.col("failed_at").desc(), F.col("failure_id"))


def recent_failures_stream(failures: DataFrame, window: str = "15 minutes", every: str = "5 minutes") -> DataFrame:
    """Streaming form: duplicates of an id within the window are dropped under a watermark of ``window``."""
    deduped = failures.withWatermark("failed_at", window).dropDuplicatesWithinWatermark(["failure_id"])
    w = F.window("failed_at", window, every)
    return deduped.select(w.end.alias("report_at"), "failure_id", "failed_at", "destination", "reason")
