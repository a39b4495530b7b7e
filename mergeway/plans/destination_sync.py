"""The customer destinations, kept in step with every ERP poll.

Each poll is a run.  A run sees the ERP customers of its poll and the webhooks
received until then; polled CRM contacts and contracts count whole.  All runs
are worked out together: every input row is given the runs that it is valid
for, and the run is part of every key from then on.  The rows this makes are
as many per run as a poll holds, like the polls themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeway.operators import destinations as DE
from mergeway.plans import contracts as CO
from mergeway.plans import customers as CU
from mergeway.plans.entities import contact_rows, newest_contacts
from mergeway.session import Workspace
from mergeway.sources import webhooks as W

#: Each destination and the column that identifies its rows.
KEYS = {"customer_feed": "kundenummer", "customer_orgnr_feed": "orgnr_key", "customer_lease_totals": "kundenummer"}
BY = ("run",)


def contacts_by_run(events: DataFrame, runs: Sequence[int]) -> DataFrame:
    """The pushed contacts that each run sees, one row per ``run`` (from 1) and contact.

    A delivery counts from the first run after its receipt until a run that
    sees a later arrival of the same key.  A delivery received early but
    landed late therefore replaces those landed before it, and no others.
    """
    received = F.unix_micros("received_at")
    seen = events.filter((F.col("topic") == "contact") & (F.col("received_at") <= F.timestamp_micros(F.lit(runs[-1]))))
    first = F.size(F.filter(F.lit(list(runs)), lambda run: run < received)) + 1
    landed = W.latest_per_key(W.parsed(seen).withColumn("run", first), ("entity_key", "run"))
    in_time = Window.partitionBy("entity_key").orderBy("run")
    newest = landed.withColumn("newest", F.max("arrival_seq").over(in_time)).filter("arrival_seq = newest")
    until = F.coalesce(F.lead("run").over(in_time), F.lit(len(runs) + 1))
    typed = contact_rows(newest.withColumn("until", until), wide=True, by=["run", "until"]).drop("v")
    valid = typed.withColumn("run", F.explode(F.sequence("run", F.col("until") - 1))).drop("until")
    return newest_contacts(valid, BY)


def feeds_by_run(erp_customers: DataFrame, crm_contacts: DataFrame, events: DataFrame, contracts: DataFrame, lines: DataFrame,
                 runs: list[int], work: Workspace) -> dict[str, DataFrame]:
    """What each destination should hold after each of the ``runs``, polls given by their time; with column ``run``, from 1."""
    run = F.array_position(F.lit(runs), F.unix_micros("polled_at")).cast("int")
    polled = erp_customers.filter(F.col("polled_at") >= F.timestamp_micros(F.lit(runs[0]))).withColumn("run", run).filter("run > 0")
    always = crm_contacts.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(len(runs)))))
    contacts = work.settle(CU.merged_contacts(always, contacts_by_run(events, runs), BY))
    master = work.settle(CU.master_from(CU.one_per_number(polled, BY), contacts, BY))
    return {"customer_feed": CU.customer_feed(master, BY), "customer_orgnr_feed": CU.customer_orgnr_feed(master, BY),
            "customer_lease_totals": CO.lease_totals(polled, contracts, lines, BY)}


def sync_destinations(spark: SparkSession, folder: str, erp_customers: DataFrame, crm_contacts: DataFrame, events: DataFrame,
                      contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring the destinations under ``folder`` up to date with every poll; one row per run and destination says what changed.

    A poll that was synced before is not repeated, whatever arrived since; the next poll brings that.
    """
    runs = [r[0] for r in erp_customers.select(F.unix_micros("polled_at")).distinct().filter("unix_micros(polled_at) is not null").collect()]
    work = Workspace(spark, "destination_sync")
    ledger = DE.sync(spark, folder, runs, KEYS, lambda new: feeds_by_run(erp_customers, crm_contacts, events, contracts, lines, new, work))
    return ledger.drop("parts")
