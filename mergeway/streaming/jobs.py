"""Structured Streaming jobs with checkpointed progress and batch-numbered state.

Each job reads its source as a stream with an explicit schema, processes every
micro-batch in ``foreachBatch`` with the same DataFrame functions the batch
jobs use, and writes the batch's output to ``<folder>/<table>/batch=<id>``.
The checkpoint under ``<folder>/_checkpoint`` records which input has been
processed, so a restart resumes after the last committed batch; a replayed
batch id rewrites only its own folder.  Readers compact the batches into the
current table, which therefore equals one batch run over all input seen.

The folder lives under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``) unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one
from mergeway.plans import customers as CU
from mergeway.plans.entities import contact_fields, newest_contacts
from mergeway.session import run_folder
from mergeway.sources import cdc as CDC
from mergeway.sources import webhooks as W
from mergeway.sources.tables import SCHEMAS, read_table, table_path
from mergeway.streaming import log as LOG

LANDING_SCHEMA = ("topic string, entity_key string, arrival_seq bigint, received_at timestamp, "
                  "payload string, deleted boolean")
QUARANTINE_SCHEMA = "arrival_seq bigint, topic string, entity_key string, reason string"
CDC_LOG_SCHEMA = ("id_ string, op string, lsn bigint, proc_inst_id_ string, business_key_ string, "
                  "proc_def_key_ string, proc_def_id_ string, start_time_ timestamp_ntz, "
                  "end_time_ timestamp_ntz, duration_ bigint, start_user_id_ string, state_ string")
MASTER_SCHEMA = ("contactId bigint, kundenummer string, navn string, nameDepartment string, orgnr string, "
                 "category string, kontakt_epost string, mva_nummer string, updatedDate timestamp, source string")


def stream_source(spark: SparkSession, source: str) -> str:
    """The path to stream from: a landing folder as it is; a single file through a glob matching only it.

    Spark's file stream source treats a plain path as the base folder of its
    files, so one landed file is named by a one-file glob instead.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        trimmed = source.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return source


def table_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def run_stream(stream: DataFrame, each, folder: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/_checkpoint")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


# Webhook landing ------------------------------------------------------------------------------

def land_webhooks(spark: SparkSession, source: str, folder: str, *, secret: str = W.DEFAULT_SECRET,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  snapshot_every: int = 50):
    """Stream webhook deliveries into a quarantine log and a keyed landing log, per topic.

    Every ``snapshot_every`` batches the landing log is compacted into a
    snapshot (latest row per key, tombstones kept), so reading the current
    table costs one snapshot plus the batches after it.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # Parse the micro-batch once; both outputs read the persisted rows.
        classified = W.classify(batch, secret).persist()
        try:
            LOG.write_batch(W.quarantine_of(classified), f"{folder}/quarantine", batch_id)
            landed = W.latest_per_key(classified.select("arrival_seq", "received_at", "topic", "entity_key", "v"))
            LOG.write_batch(landed.select("topic", "entity_key", "arrival_seq", "received_at",
                                          F.to_json("v").alias("payload"), "deleted"),
                            f"{folder}/landing", batch_id, partition_by=["topic"])
        finally:
            classified.unpersist()
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            LOG.write_snapshot(read_landing(spark, folder, before=batch_id + 1), f"{folder}/landing", batch_id)

    return run_stream(table_stream(spark, source, "hook_events", max_files_per_trigger), each, folder, available_now)


def compact_landing(rows: DataFrame) -> DataFrame:
    """Latest landed row per (topic, entity_key) by ``arrival_seq``; tombstones stay."""
    return pick_one(rows, ["topic", "entity_key"], [F.col("arrival_seq")]).select(
        "topic", "entity_key", "arrival_seq", "received_at", "payload", "deleted")


def read_landing(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    return compact_landing(LOG.read_batches(spark, f"{folder}/landing", LANDING_SCHEMA, before))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = LOG.read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    return rows.groupBy("arrival_seq").agg(F.max("topic").alias("topic"), F.max("entity_key").alias("entity_key"),
                                           F.max("reason").alias("reason"))


def webhook_landing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Run the landing stream over ``base``'s webhook log to its end and return the keyed landing table."""
    folder = folder or run_folder(spark, "webhook_landing")
    land_webhooks(spark, table_path(base, "hook_events"), folder)
    return read_landing(spark, folder)


# Change-data capture ----------------------------------------------------------------------------

def cdc_batch(batch: DataFrame) -> DataFrame:
    """The last change per key within one micro-batch, deletes included."""
    cols = CDC.PROCESS_COLUMNS
    return pick_one(batch.filter(F.col("id_").isNotNull()).select("id_", "op", "lsn", *cols[1:]), "id_",
                    [F.col("lsn")])


def apply_cdc_stream(spark: SparkSession, source: str, folder: str, *, max_files_per_trigger: int | None = None,
                     available_now: bool = True, snapshot_every: int = 50):
    """Stream the change log into a log of last changes per key and batch, snapshotted every few batches."""

    def each(batch: DataFrame, batch_id: int) -> None:
        LOG.write_batch(cdc_batch(batch), f"{folder}/changes", batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            rows = LOG.read_batches(spark, f"{folder}/changes", CDC_LOG_SCHEMA, before=batch_id + 1)
            LOG.write_snapshot(cdc_batch(rows), f"{folder}/changes", batch_id)

    return run_stream(table_stream(spark, source, "process_changes", max_files_per_trigger), each, folder, available_now)


def read_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows: the highest-``lsn`` change per key over all batches, keys whose last change is a delete removed."""
    rows = LOG.read_batches(spark, f"{folder}/changes", CDC_LOG_SCHEMA)
    return CDC.apply_cdc(rows, "id_", "lsn", CDC.PROCESS_COLUMNS)


def cdc_apply(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Run the CDC stream over ``base``'s change log to its end and return the current process instances."""
    folder = folder or run_folder(spark, "cdc_apply")
    apply_cdc_stream(spark, table_path(base, "process_changes"), folder)
    return read_cdc(spark, folder)


# Customer master kept current under contact webhooks ------------------------------------------

CONTACT_LOG_SCHEMA = ("entity_key string, arrival_seq bigint, contactId bigint, number string, nameDepartment string, "
                      "orgnr string, category string, updatedDate timestamp, emailAddress string, deleted boolean")


MASTER_LOG_SCHEMA = MASTER_SCHEMA + ", row_key string, deleted boolean, batch_id bigint, rank int"

# Within one batch a refreshed row outranks the tombstone written for the same row key.
_TOMBSTONE, _LIVE = 1, 2


def _row_key(contact_id: str = "contactId", number: str = "kundenummer"):
    """A master row's identity: its contact, or for an ERP-only row its customer number."""
    return F.when(F.col(contact_id).isNotNull(), F.concat(F.lit("c:"), F.col(contact_id).cast("string"))) \
        .otherwise(F.concat(F.lit("e:"), F.col(number)))


def _as_log(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.select(*CU.MASTER_COLUMNS, _row_key().alias("row_key"), F.lit(False).alias("deleted"),
                       F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(_LIVE).alias("rank"))


def _tombstones(keys: DataFrame, batch_id: int) -> DataFrame:
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             [("contactId", "bigint"), ("kundenummer", "string"), ("navn", "string"), ("nameDepartment", "string"),
              ("orgnr", "string"), ("category", "string"), ("kontakt_epost", "string"), ("mva_nummer", "string"),
              ("updatedDate", "timestamp"), ("source", "string")]]
    return keys.select(*nulls, "row_key", F.lit(True).alias("deleted"),
                       F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(_TOMBSTONE).alias("rank"))


def compact_master(log_rows: DataFrame) -> DataFrame:
    """The master from its change log: the latest entry per row key, tombstoned keys dropped."""
    latest = pick_one(log_rows, "row_key", [F.col("batch_id"), F.col("rank")])
    return latest.filter(~F.col("deleted"))


def _master_log(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    return LOG.read_batches(spark, f"{folder}/master", MASTER_LOG_SCHEMA, before)


def refresh_master(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, erp_customers: DataFrame,
                   crm_contacts: DataFrame, secret: str = W.DEFAULT_SECRET, snapshot_every: int = 50) -> None:
    """Fold one micro-batch of webhook deliveries into the maintained customer master.

    Only affected keys are recomputed: the contacts whose delivery keys arrived
    (under their old and their new contactId) and the customer numbers those
    contacts held before and hold now, so that a contact moving from one
    customer to another refreshes both.  Payloads are typed once, when they
    arrive; later batches read the typed rows.  The batch writes only a delta
    to the master's log: tombstones for the affected row keys and the refreshed
    rows (which outrank the tombstones).  Every ``snapshot_every`` batches the
    compacted tables are written as snapshots.
    """
    contacts_log = f"{folder}/contacts"
    master_log = f"{folder}/master"
    landed = W.latest_per_key(W.parsed(batch.filter(F.col("topic") == "contact"), secret), ("entity_key",))
    columns = spark.createDataFrame([], CONTACT_LOG_SCHEMA).columns
    LOG.write_batch(contact_fields(landed).select(*columns), contacts_log, batch_id)

    # This batch's rows, read back from its written output rather than recomputed.
    arrived = LOG.read_batches(spark, contacts_log, CONTACT_LOG_SCHEMA, only=[batch_id])
    earlier = LOG.read_batches(spark, contacts_log, CONTACT_LOG_SCHEMA, before=batch_id)
    now = pick_one(earlier.unionByName(arrived), "entity_key", [F.col("arrival_seq")])
    with_id = now.filter(F.col("contactId").isNotNull())
    if not LOG.has_history(spark, master_log, before=batch_id):
        # No earlier master: every key is affected, and building the master outright is exact.
        merged = CU.merged_contacts(crm_contacts, newest_contacts(with_id))
        LOG.write_batch(_as_log(CU.master_from(CU.erp_current_customers(erp_customers), merged), batch_id), master_log, batch_id)
    else:
        # Every contact that a touched key ever held in the log; recomputing one too many changes nothing.
        affected = (earlier.join(arrived.select("entity_key"), "entity_key", "left_semi").unionByName(arrived)
                    .select("contactId").filter(F.col("contactId").isNotNull()).distinct().persist())
        previous = compact_master(_master_log(spark, folder, before=batch_id)).select("contactId", "kundenummer")
        merged = CU.merged_contacts(crm_contacts.join(affected, "contactId", "left_semi"),
                                    newest_contacts(with_id.join(affected, "contactId", "left_semi"))).persist()
        numbers = (previous.join(affected, "contactId", "left_semi").select("kundenummer")
                   .unionByName(CU.linked_numbers(merged))
                   .filter(F.col("kundenummer").isNotNull()).distinct().persist())
        try:
            erp = CU.erp_current_customers(erp_customers).join(numbers, "kundenummer", "left_semi")
            still_linked = (previous.filter(F.col("contactId").isNotNull())
                            .join(affected, "contactId", "left_anti").select("kundenummer")
                            .join(numbers, "kundenummer", "left_semi")
                            .unionByName(CU.linked_numbers(merged)).distinct())
            refreshed = CU.contact_master_rows(erp, merged).unionByName(CU.erp_only_rows(erp, still_linked))
            removed = affected.select(F.concat(F.lit("c:"), F.col("contactId").cast("string")).alias("row_key")) \
                .unionByName(numbers.select(F.concat(F.lit("e:"), F.col("kundenummer")).alias("row_key")))
            delta = _tombstones(removed, batch_id).unionByName(_as_log(refreshed, batch_id))
            LOG.write_batch(delta, master_log, batch_id)
        finally:
            for df in (numbers, merged, affected):
                df.unpersist()
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        LOG.write_snapshot(now, contacts_log, batch_id)
        LOG.write_snapshot(compact_master(_master_log(spark, folder, before=batch_id + 1)), master_log, batch_id)


def refresh_customer_master(spark: SparkSession, source: str, folder: str, erp_customers: DataFrame,
                            crm_contacts: DataFrame, *, max_files_per_trigger: int | None = None,
                            available_now: bool = True, snapshot_every: int = 50):
    """Stream webhook deliveries and keep the customer master current, one micro-batch at a time."""

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_master(spark, batch, batch_id, folder, erp_customers, crm_contacts, snapshot_every=snapshot_every)

    return run_stream(table_stream(spark, source, "hook_events", max_files_per_trigger), each, folder, available_now)


def read_master(spark: SparkSession, folder: str, erp_customers: DataFrame, crm_contacts: DataFrame,
                before: int | None = None) -> DataFrame:
    """The maintained master after the last committed batch below ``before`` (the poll-only master before any batch)."""
    master_log = f"{folder}/master"
    if LOG.has_history(spark, master_log, before):
        return compact_master(_master_log(spark, folder, before)).select(*CU.MASTER_COLUMNS)
    empty = spark.createDataFrame([], "contactId bigint, number string, nameDepartment string, orgnr string, "
                                      "category string, updatedDate timestamp, emailAddress string, "
                                      "arrival_seq bigint")
    return CU.master_from(CU.erp_current_customers(erp_customers), CU.merged_contacts(crm_contacts, empty))


def view_refresh(spark: SparkSession, base: str, folder: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the master refresh stream over ``base``'s webhook log and return the maintained master."""
    folder = folder or run_folder(spark, "view_refresh")
    erp = read_table(spark, base, "erp_customers")
    crm = read_table(spark, base, "crm_contacts")
    refresh_customer_master(spark, table_path(base, "hook_events"), folder, erp, crm,
                            max_files_per_trigger=max_files_per_trigger)
    return read_master(spark, folder, erp, crm)
