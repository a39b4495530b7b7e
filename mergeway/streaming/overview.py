"""The customer overview, kept current while webhooks stream in.

Every micro-batch first refreshes the customer master, then stores its tickets
and sales as typed rows, and then works out the overview anew for the customers
it touched: those whose master rows changed, and those that a changed ticket or
sale belonged to before or belongs to now.  All earlier tickets and sales stay
in the log, so when a customer's latest ticket is deleted or moves away, the one
before it takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one
from mergeway.plans import overview as OV
from mergeway.sources import webhooks as W
from mergeway.streaming import jobs as ST
from mergeway.streaming import log as LOG

LOG_SCHEMA = f"{OV.OVERVIEW_SCHEMA}, gone boolean, batch_id bigint"


def _newest(rows: DataFrame) -> DataFrame:
    return pick_one(rows, "kundenummer", [F.col("batch_id")])


def _touched_customers(spark: SparkSession, folder: str, batch_id: int, master: DataFrame, earlier: DataFrame,
                       arrived: DataFrame) -> DataFrame:
    """Numbers of all customers whose overview the batch may change; one too many does no harm."""
    changed = LOG.read_batches(spark, f"{folder}/master", ST.MASTER_LOG_SCHEMA, only=[batch_id])
    before = LOG.read_batches(spark, f"{folder}/master", ST.MASTER_LOG_SCHEMA, before=batch_id)
    moved = before.join(changed.select("row_key"), "row_key", "left_semi").unionByName(changed).select("kundenummer")
    # A sale may have come under several delivery keys: when one of them changes, another may count instead.
    rows = earlier.unionByName(arrived)
    ids = rows.join(arrived.select("topic", "entity_key"), ["topic", "entity_key"], "left_semi").select("topic", "id")
    contacts = rows.join(ids, ["topic", "id"], "left_semi").select("contactId")
    owners = master.join(contacts, "contactId", "left_semi").select("kundenummer")
    return moved.unionByName(owners).filter(F.col("kundenummer").isNotNull()).distinct()


def refresh_overview(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, erp_customers: DataFrame,
                     crm_contacts: DataFrame, amounts: DataFrame, secret: str = W.DEFAULT_SECRET, snapshot_every: int = 50) -> None:
    """Fold one micro-batch of webhook deliveries into the overview; repeating a batch gives the same table."""
    ST.refresh_master(spark, batch, batch_id, folder, erp_customers, crm_contacts, secret, snapshot_every)
    facts_log, overview_log = f"{folder}/facts", f"{folder}/overview"
    landed = W.latest_per_key(W.parsed(batch.filter(F.col("topic").isin("ticket", "sale")), secret))
    LOG.write_batch(OV.facts(landed), facts_log, batch_id)

    earlier = LOG.read_batches(spark, facts_log, OV.FACT_SCHEMA, before=batch_id)
    arrived = LOG.read_batches(spark, facts_log, OV.FACT_SCHEMA, only=[batch_id])
    counting = OV.current_facts(earlier.unionByName(arrived))
    master = ST.read_master(spark, folder, erp_customers, crm_contacts, before=batch_id + 1)
    if LOG.has_history(spark, overview_log, before=batch_id):
        touched = _touched_customers(spark, folder, batch_id, master, earlier, arrived).persist()
        try:
            rows = OV.customer_overview(master.join(touched, "kundenummer", "left_semi"), counting, amounts)
            rows = touched.join(rows.withColumn("gone", F.lit(False)), "kundenummer", "left").fillna(True, ["gone"])
            LOG.write_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), overview_log, batch_id)
        finally:
            touched.unpersist()
    else:
        rows = OV.customer_overview(master, counting, amounts).withColumn("gone", F.lit(False))
        LOG.write_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), overview_log, batch_id)
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        LOG.write_snapshot(pick_one(earlier.unionByName(arrived), ["topic", "entity_key"], [F.col("arrival_seq")]), facts_log, batch_id)
        LOG.write_snapshot(_newest(LOG.read_batches(spark, overview_log, LOG_SCHEMA, before=batch_id + 1)), overview_log, batch_id)


def read_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The overview after the last finished batch; empty before any."""
    return _newest(LOG.read_batches(spark, f"{folder}/overview", LOG_SCHEMA)).filter(~F.col("gone")).drop("gone", "batch_id")


def keep_overview(spark: SparkSession, source: str, folder: str, erp_customers: DataFrame, crm_contacts: DataFrame,
                  amounts: DataFrame, *, max_files_per_trigger: int | None = None, available_now: bool = True,
                  snapshot_every: int = 50):
    """Stream webhook deliveries into the overview under ``folder``.

    ``amounts`` (see ``plans.overview.money``) is worked out once per folder and stored there.
    """
    stored = LOG.read_newest(spark, f"{folder}/amounts")
    if stored is None:
        stored = LOG.write_version(amounts, f"{folder}/amounts", 0)

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_overview(spark, batch, batch_id, folder, erp_customers, crm_contacts, stored, snapshot_every=snapshot_every)

    return ST.run_stream(ST.table_stream(spark, source, "hook_events", max_files_per_trigger), each, folder, available_now)
