"""Change-data-capture logs applied to keyed tables.

A change log row carries ``op`` (``r`` snapshot read, ``c`` insert, ``u``
update, ``d`` delete), a rising log position and the row's columns.  The
current table holds, per key, the change with the highest position unless that
change is a delete.  Because the result only depends on the highest position
per key, the log can be applied in any arrival order and replayed without
effect; copies of one change (equal position) collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one

DELETE_OP = "d"

PROCESS_COLUMNS = ["id_", "proc_inst_id_", "business_key_", "proc_def_key_", "proc_def_id_", "start_time_",
                   "end_time_", "duration_", "start_user_id_", "state_"]


def apply_cdc(changes: DataFrame, key: str, seq: str, columns: Sequence[str], op: str = "op") -> DataFrame:
    """Current rows after applying ``changes``: the highest-``seq`` change per key, deletes removed.

    A grouped ``max_by`` (partially aggregated before the shuffle) picks the
    last change; a key whose last change is a delete disappears.
    """
    rest = [c for c in columns if c != key]
    last = pick_one(changes.filter(F.col(key).isNotNull()).select(key, op, seq, *rest), key, [F.col(seq)])
    return last.filter(F.col(op) != DELETE_OP).select(key, *rest, seq)


def process_instances(changes: DataFrame) -> DataFrame:
    """Current workflow process instances from the engine's change log."""
    return apply_cdc(changes, "id_", "lsn", PROCESS_COLUMNS)


def merge_state(state: DataFrame, batch: DataFrame, key: str, seq: str, columns: Sequence[str],
                op: str = "op") -> DataFrame:
    """Fold one batch of changes into a stored state of last changes (tombstones kept).

    ``state`` holds the last change per key including deletes, so that a
    replayed older change cannot revive a deleted key.  Used by the streaming
    job; the batch result is ``apply_cdc`` over all changes.
    """
    rest = [c for c in columns if c != key]
    both = state.select(key, op, seq, *rest).unionByName(batch.select(key, op, seq, *rest))
    return pick_one(both.filter(F.col(key).isNotNull()), key, [F.col(seq)])


# Reference SQL (DuckDB) for the current process instances; the tests compare the jobs with it.
PROCESS_INSTANCES_SQL = """
SELECT id_, proc_inst_id_, business_key_, proc_def_key_, proc_def_id_, start_time_, end_time_, duration_,
       start_user_id_, state_, lsn
FROM (SELECT *, row_number() OVER (PARTITION BY id_ ORDER BY lsn DESC) AS rn
      FROM process_changes WHERE id_ IS NOT NULL)
WHERE rn = 1 AND op <> 'd'
"""
