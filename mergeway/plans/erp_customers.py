"""Jobs over the ERP customer polls.

The ERP customer table arrives as full polls, each identified by
``polled_at``.  These jobs load the polls into a keyed table, derive change
feeds between polls and check the latest poll.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators import changes as CH
from mergeway.operators import parity as PA
from mergeway.operators.destinations import run_changes
from mergeway.operators.resolve import pick_one
from mergeway.sources import polls as P

KEY = "kundenummer"
CUSTOMER_COLUMNS = ["kundenummer", "navn", "navn_alias", "adresse", "postnummer", "by", "region_id",
                    "kontakt_tlf", "kontakt_epost", "kundegruppe", "kundegruppe_navn", "mva_nummer",
                    "opprettet_dato", "polled_at"]
# Columns compared between polls: everything but the record id and the poll time.
COMPARED = [c for c in CUSTOMER_COLUMNS if c not in (KEY, "polled_at")]


def customer_sync(erp_customers: DataFrame) -> DataFrame:
    """The keyed customer table after applying every poll in time order (see ``polls.sync_polls``)."""
    return P.sync_polls(erp_customers.select(*CUSTOMER_COLUMNS), KEY).select(*CUSTOMER_COLUMNS)


def _side(erp_customers: DataFrame, which: str) -> DataFrame:
    """Loadable rows of the earliest or latest poll, one per trimmed key."""
    rows = P.loadable(P.poll(erp_customers, which), KEY).select(*CUSTOMER_COLUMNS)
    return P.one_per_key(rows, KEY, exclude=["polled_at"])


def snapshot_reconcile(erp_customers: DataFrame) -> DataFrame:
    """Keys of the earliest poll that the latest poll no longer holds, as deletes."""
    state = P.loadable(P.poll(erp_customers, "earliest"), KEY)
    snapshot = P.loadable(P.poll(erp_customers, "latest"), KEY)
    return P.reconcile(state.select(KEY), snapshot.select(KEY), KEY)


def snapshot_upsert(erp_customers: DataFrame) -> DataFrame:
    """The latest poll upserted into the earliest one by customer number; untouched earlier keys stay."""
    state = _side(erp_customers, "earliest")
    batch = _side(erp_customers, "latest")
    cols = ["kundenummer", "navn", "kontakt_epost", "mva_nummer", "opprettet_dato", "polled_at"]
    return P.upsert(state.select(*cols), batch.select(*cols), KEY)


def poll_load_counts(erp_customers: DataFrame) -> DataFrame:
    """Per poll: rows that load, rows skipped for an empty key, distinct loadable keys."""
    return P.load_counts(erp_customers, KEY)


def change_feed(erp_customers: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between the earliest and the latest poll; no-op updates dropped."""
    before = _side(erp_customers, "earliest")
    after = _side(erp_customers, "latest")
    return CH.diff_changes(before, after, KEY, COMPARED,
                           carried=["navn", "kontakt_epost", "mva_nummer", "kontakt_tlf"])


def feed_start(erp_customers: DataFrame, snapshot: bool = True) -> DataFrame:
    """A customer feed that starts with the earliest poll as inserts (seq 1), then the changes (seq 2)."""
    before = _side(erp_customers, "earliest")
    cols = ["kundenummer", "op", "navn", "kontakt_epost"]
    return CH.feed_start(before, change_feed(erp_customers), cols, snapshot=snapshot).select(
        "kundenummer", F.col("seq").cast("int").alias("seq"), "op", "navn", "kontakt_epost")


def messages_of_all_polls(erp_customers: DataFrame) -> DataFrame:
    """What every poll changed since the one before it, as messages; ``seq`` is the poll's number, from 1."""
    polls = sorted(r[0] for r in erp_customers.select(F.unix_micros("polled_at")).distinct().collect() if r[0] is not None)
    run = F.array_position(F.lit(polls), F.unix_micros("polled_at")).cast("int")
    rows = erp_customers.filter(F.col("polled_at").isNotNull() & (F.trim(KEY) != "")).select(run.alias("run"), KEY, *COMPARED)
    states = pick_one(rows, [KEY, "run"], [F.struct(*COMPARED)])
    changes = run_changes(states, KEY, len(polls)).withColumnRenamed("run", "seq")
    return outbox_messages(changes, carried=["seq"])


def outbox_messages(changes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Customer changes as append-only JSON messages with explicit nulls; deletes give no message."""
    from mergeway.operators.publish import to_messages
    return to_messages(changes.filter(F.col("op") != CH.DELETE), "kundenummer",
                       ["kundenummer", "navn", "kontakt_epost", "mva_nummer", "kontakt_tlf"], carried)


def unkeyed_diff(erp_customers: DataFrame) -> DataFrame:
    """Surplus copies of each row value between the earliest and the latest poll, without a key."""
    cols = [c for c in ["_id"] + CUSTOMER_COLUMNS if c != "polled_at"]
    first = P.poll(erp_customers, "earliest").select(*cols)
    second = P.poll(erp_customers, "latest").select(*cols)
    return PA.unkeyed_diff(first, second).select("side", "n", *cols)


def constraint_checks(erp_customers: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Not-null, unique, accepted-values and relationship checks on the latest poll, with failure counts."""
    latest = P.poll(erp_customers, "latest")
    numbers = crm_contacts.select(F.col("number").alias("kundenummer")).filter(
        F.col("kundenummer").isNotNull() & (F.col("kundenummer") != ""))
    return PA.check_constraints(latest, [
        PA.not_null("kundenummer"),
        PA.unique("kundenummer"),
        PA.accepted_values("kundegruppe", ["10", "20", "30", "90"]),
        PA.relationship("number", numbers, latest, "kundenummer"),
    ])


# Reference SQL (DuckDB, tables registered as views under their names) for the results above that
# SQL states exactly; the tests compare the jobs with it.

POLL_LOAD_COUNTS_SQL = """
SELECT polled_at,
       count(*) FILTER (WHERE nullif(trim(kundenummer), '') IS NOT NULL) AS loaded,
       count(*) FILTER (WHERE nullif(trim(kundenummer), '') IS NULL) AS skipped,
       count(DISTINCT nullif(trim(kundenummer), '')) AS distinct_keys
FROM erp_customers
GROUP BY polled_at
"""

SNAPSHOT_RECONCILE_SQL = """
WITH state AS (
    SELECT DISTINCT nullif(trim(kundenummer), '') AS k FROM erp_customers
    WHERE polled_at = (SELECT min(polled_at) FROM erp_customers)),
snap AS (
    SELECT DISTINCT nullif(trim(kundenummer), '') AS k FROM erp_customers
    WHERE polled_at = (SELECT max(polled_at) FROM erp_customers))
SELECT k AS kundenummer FROM state
WHERE k IS NOT NULL
  AND k NOT IN (SELECT k FROM snap WHERE k IS NOT NULL)
  AND EXISTS (SELECT 1 FROM snap WHERE k IS NOT NULL)
"""

UNKEYED_DIFF_SQL = """
WITH f AS (SELECT * EXCLUDE (polled_at) FROM erp_customers
           WHERE polled_at = (SELECT min(polled_at) FROM erp_customers)),
s AS (SELECT * EXCLUDE (polled_at) FROM erp_customers
      WHERE polled_at = (SELECT max(polled_at) FROM erp_customers)),
u AS (SELECT *, 1 AS d FROM f UNION ALL SELECT *, -1 AS d FROM s),
g AS (SELECT _id, kundenummer, navn, navn_alias, adresse, postnummer, "by", region_id, kontakt_tlf,
             kontakt_epost, kundegruppe, kundegruppe_navn, mva_nummer, opprettet_dato, sum(d) AS net
      FROM u GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'first' ELSE 'second' END AS side, abs(net)::BIGINT AS n,
       _id, kundenummer, navn, navn_alias, adresse, postnummer, "by", region_id, kontakt_tlf,
       kontakt_epost, kundegruppe, kundegruppe_navn, mva_nummer, opprettet_dato
FROM g WHERE net <> 0
"""

CONSTRAINT_CHECKS_SQL = """
WITH l AS (SELECT * FROM erp_customers WHERE polled_at = (SELECT max(polled_at) FROM erp_customers)),
c AS (
    SELECT 'not_null kundenummer' AS name, count(*) FILTER (WHERE kundenummer IS NULL) AS failures FROM l
    UNION ALL
    SELECT 'unique kundenummer', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM l WHERE kundenummer IS NOT NULL GROUP BY kundenummer HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values kundegruppe',
           count(*) FILTER (WHERE kundegruppe IS NOT NULL AND kundegruppe NOT IN ('10', '20', '30', '90')) FROM l
    UNION ALL
    SELECT 'relationships number', count(*) FROM (
        SELECT DISTINCT number FROM crm_contacts
        WHERE number IS NOT NULL AND number <> ''
          AND number NOT IN (SELECT kundenummer FROM l WHERE kundenummer IS NOT NULL)))
SELECT name AS "check", failures::BIGINT AS failures, failures = 0 AS passed FROM c
"""
