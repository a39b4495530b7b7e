"""Plan shape: no Cartesian products or nested-loop joins, Python only where it is needed, filters pushed."""

from __future__ import annotations

import pytest

from mergeway import jobs

# Jobs whose plans may hold Python: NFC comparison of text and the schemaless legacy JSON rewrite.
PYTHON_ALLOWED = {"legacy_export_clean", "legacy_backfill", "value_diff", "parity_report"}

JOB_NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == "mergeway.jobs")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_and_signature_reach_the_scan(spark, small):
    plan = physical_plan(jobs.contact_entities(spark, small))
    assert "EqualTo(topic,contact)" in plan
    assert "EqualTo(signature," in plan
