"""Workflow engine feed: current project and measure process instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Process-definition key prefixes published to the destination.
PROCESS_PREFIXES = ["prosjekt", "tiltak"]
TERMINATED_STATE = "EXTERNALLY_TERMINATED"


def workflow_feed(instances: DataFrame) -> DataFrame:
    """Current instances of project and measure processes, externally terminated ones left out."""
    prefix = F.col("proc_def_key_").startswith(PROCESS_PREFIXES[0])
    for p in PROCESS_PREFIXES[1:]:
        prefix = prefix | F.col("proc_def_key_").startswith(p)
    keep = F.col("id_").isNotNull() & prefix & (F.col("state_").isNull() | (F.col("state_") != TERMINATED_STATE))
    return instances.filter(keep).select("id_", "proc_inst_id_", "proc_def_key_", "business_key_", "start_time_",
                                         "end_time_", "duration_", "state_")


# Reference SQL (DuckDB); the tests compare the job with it.
WORKFLOW_FEED_SQL = """
SELECT id_, proc_inst_id_, proc_def_key_, business_key_, start_time_, end_time_, duration_, state_
FROM (SELECT *, row_number() OVER (PARTITION BY id_ ORDER BY lsn DESC) AS rn
      FROM process_changes WHERE id_ IS NOT NULL)
WHERE rn = 1 AND op <> 'd'
  AND (proc_def_key_ LIKE 'prosjekt%' OR proc_def_key_ LIKE 'tiltak%')
  AND (state_ IS NULL OR state_ <> 'EXTERNALLY_TERMINATED')
"""
