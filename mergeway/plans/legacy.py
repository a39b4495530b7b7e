"""Backfill from the replaced hub and parity of the new tables against it.

Expected values come from the hub's current entities (newest version per id,
deleted ones removed, prefixes and tags stripped); actual values from the new
keyed tables.  The datasets compared are ``customer`` (the synced ERP customer
table), ``contract-line`` (contract lines) and ``building`` (ERP buildings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions import clean as C
from mergeway.functions import json as J
from mergeway.operators import parity as PA
from mergeway.sources import legacy as L
from mergeway.streaming.log import complete_versions, write_version

DATASETS = ["customer", "contract-line", "building"]

CUSTOMER_FIELDS = [PA.Field("navn", "text"), PA.Field("kontakt_epost", "text"), PA.Field("opprettet_dato", "time")]
CONTRACT_LINE_FIELDS = [PA.Field("aarlig_beloep", "number"), PA.Field("areal", "number"),
                        PA.Field("kontrakt_nummer", "text")]


def cleaned_current(export: DataFrame, dataset: str | None = None) -> DataFrame:
    """Current entities, optionally of one dataset, with the entity cleaned and parsed as ``v``."""
    cur = L.current_entities(export if dataset is None else export.filter(F.col("dataset") == dataset))
    return cur.withColumn("v", F.try_parse_json(L.clean_entity("entity")))


def backfill_rows(export: DataFrame) -> DataFrame:
    """Current customers of the hub, renamed and typed for the customer table."""
    v = F.col("v")
    return cleaned_current(export, "customer").select(
        J.text(v, "$.kundenummer").alias("kundenummer"),
        J.text(v, "$.navn").alias("navn"),
        J.text(v, "$.kontakt_epost").alias("kontakt_epost"),
        C.utc_wall_clock(J.instant(v, "$.opprettet_dato")).alias("opprettet_dato"),
    )


def legacy_backfill(export: DataFrame) -> DataFrame:
    """The backfill rows, or no rows at all when any key is null or empty.

    The check is a scalar subquery counting bad keys over all rows; the
    decision is made by Spark without collecting any row.
    """
    rows = backfill_rows(export)
    bad = rows.agg(F.count_if(F.col("kundenummer").isNull() | (F.col("kundenummer") == ""))).scalar()
    return rows.filter(bad == 0)


def write_backfill(export: DataFrame, target: str) -> bool:
    """Write the backfill as the newest version of the table at ``target``, only if every key is present.

    Readers take the newest complete version (``read_newest``), so the table
    changes in one step.  Returns False, writing nothing, when a key is missing.
    """
    rows = backfill_rows(export)
    bad = rows.filter(F.col("kundenummer").isNull() | (F.col("kundenummer") == "")).limit(1).count()
    if bad:
        return False
    write_version(rows, target, max(complete_versions(export.sparkSession, target), default=-1) + 1)
    return True


def expected_counts(export: DataFrame) -> DataFrame:
    return L.current_entities(export).groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))


def actual_keys(customers: DataFrame, contract_lines: DataFrame, buildings: DataFrame) -> DataFrame:
    """``dataset, key`` of the new tables (distinct per dataset)."""
    return (customers.select(F.lit("customer").alias("dataset"), F.col("kundenummer").alias("key"))
            .unionByName(contract_lines.select(F.lit("contract-line").alias("dataset"), F.col("_id").alias("key")))
            .unionByName(buildings.select(F.lit("building").alias("dataset"), F.col("bygg_id").alias("key")))
            .filter(F.col("key").isNotNull()))


def count_parity(export: DataFrame, customers: DataFrame, contract_lines: DataFrame, buildings: DataFrame,
                 tolerance: int = 5) -> DataFrame:
    """Row counts of the new tables against the hub's current entities, per dataset."""
    a = (customers.agg(F.count(F.lit(1)).alias("n")).select(F.lit("customer").alias("dataset"), "n")
         .unionByName(contract_lines.agg(F.count_distinct("_id").alias("n"))
                      .select(F.lit("contract-line").alias("dataset"), "n"))
         .unionByName(buildings.agg(F.count_distinct("bygg_id").alias("n"))
                      .select(F.lit("building").alias("dataset"), "n")))
    return PA.count_parity(expected_counts(export), a, "dataset", tolerance)


def key_parity(export: DataFrame, customers: DataFrame, contract_lines: DataFrame, buildings: DataFrame) -> DataFrame:
    """Keys the new tables miss (``missing``) or add (``extra``), per dataset, compared exactly."""
    expected = L.current_entities(export).select("dataset", F.col("_id").alias("key"))
    return PA.key_parity(expected, actual_keys(customers, contract_lines, buildings), ["dataset", "key"])


def value_diff(export: DataFrame, customers: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Differing field values for keys present on both sides, per dataset."""
    v = F.col("v")
    exp_cust = cleaned_current(export, "customer").select(
        F.col("_id").alias("key"),
        J.text(v, "$.navn").alias("navn"), J.text(v, "$.kontakt_epost").alias("kontakt_epost"),
        J.instant(v, "$.opprettet_dato").alias("opprettet_dato"))
    act_cust = customers.select(
        F.col("kundenummer").alias("key"), "navn", "kontakt_epost",
        # UTC wall-clock time read back as an instant.
        C.instant_from_utc("opprettet_dato").alias("opprettet_dato"))
    exp_line = cleaned_current(export, "contract-line").select(
        F.col("_id").alias("key"),
        J.number(v, "$.aarlig_beloep").alias("aarlig_beloep"), J.number(v, "$.areal").alias("areal"),
        J.text(v, "$.kontrakt_nummer").alias("kontrakt_nummer"))
    act_line = contract_lines.select(F.col("_id").alias("key"), "aarlig_beloep", "areal", "kontrakt_nummer")
    return (PA.value_diff(exp_cust, act_cust, "key", CUSTOMER_FIELDS).withColumn("dataset", F.lit("customer"))
            .unionByName(PA.value_diff(exp_line, act_line, "key", CONTRACT_LINE_FIELDS)
                         .withColumn("dataset", F.lit("contract-line")))
            .select("dataset", "key", "field", "expected", "actual"))


def parity_report(counts: DataFrame, keys: DataFrame, values: DataFrame) -> DataFrame:
    """One status per dataset: an id mismatch outranks value differences, which outrank parity."""
    k = keys.groupBy("dataset").agg(F.count_if(F.col("side") == "missing").alias("missing"),
                                    F.count_if(F.col("side") == "extra").alias("extra"))
    d = values.groupBy("dataset").agg(F.count(F.lit(1)).alias("diff_fields"))
    j = counts.select("dataset", "expected", "actual").join(k, "dataset", "left").join(d, "dataset", "left")
    j = j.select("dataset", "expected", "actual",
                 F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                 F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra"),
                 F.coalesce("diff_fields", F.lit(0)).cast("bigint").alias("diff_fields"))
    return j.withColumn("status", PA.parity_status(F.col("expected"), F.col("actual"), F.col("missing"),
                                                   F.col("extra"), F.col("diff_fields")))


def write_report(report: DataFrame, diffs: DataFrame, folder: str) -> None:
    """Write the summary and the differences as CSV files under ``folder``, which must hold no earlier report."""
    report.orderBy("dataset").coalesce(1).write.option("header", True).csv(f"{folder}/summary")
    diffs.write.option("header", True).csv(f"{folder}/differences")


# Reference SQL (DuckDB) for the results above; the tests compare the jobs with it.

LEGACY_CURRENT_ENTITIES_SQL = """
SELECT dataset, _id, _ts, entity
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, _id ORDER BY _ts DESC, _deleted DESC, entity DESC) AS rn
      FROM legacy_export)
WHERE rn = 1 AND NOT _deleted
"""

_SYNCED_CUSTOMER_KEYS = """
    SELECT DISTINCT trim(kundenummer) AS key FROM erp_customers
    WHERE nullif(trim(kundenummer), '') IS NOT NULL
      AND polled_at = (SELECT max(polled_at) FROM erp_customers WHERE nullif(trim(kundenummer), '') IS NOT NULL)
"""

COUNT_PARITY_SQL = f"""
WITH cur AS ({LEGACY_CURRENT_ENTITIES_SQL}),
exp AS (SELECT dataset, count(*) AS n FROM cur GROUP BY dataset),
act AS (
    SELECT 'customer' AS dataset, count(*) AS n FROM ({_SYNCED_CUSTOMER_KEYS})
    UNION ALL SELECT 'contract-line', count(DISTINCT _id) FROM contract_lines
    UNION ALL SELECT 'building', count(DISTINCT bygg_id) FROM erp_buildings),
j AS (SELECT coalesce(e.dataset, a.dataset) AS dataset, coalesce(e.n, 0)::BIGINT AS expected,
             coalesce(a.n, 0)::BIGINT AS actual
      FROM exp e FULL JOIN act a ON e.dataset = a.dataset)
SELECT dataset, expected, actual, actual - expected AS diff,
       CASE WHEN actual = expected THEN 'OK' WHEN abs(actual - expected) <= 5 THEN 'WARN' ELSE 'MISMATCH' END AS status
FROM j
"""

KEY_PARITY_SQL = f"""
WITH cur AS ({LEGACY_CURRENT_ENTITIES_SQL}),
exp AS (SELECT DISTINCT dataset, _id AS key FROM cur),
act AS (
    SELECT 'customer' AS dataset, key FROM ({_SYNCED_CUSTOMER_KEYS})
    UNION SELECT 'contract-line', _id FROM contract_lines WHERE _id IS NOT NULL
    UNION SELECT 'building', bygg_id FROM erp_buildings WHERE bygg_id IS NOT NULL)
SELECT coalesce(e.dataset, a.dataset) AS dataset, coalesce(e.key, a.key) AS key,
       CASE WHEN a.key IS NULL THEN 'missing' ELSE 'extra' END AS side
FROM exp e FULL JOIN act a ON e.dataset = a.dataset AND e.key = a.key
WHERE e.key IS NULL OR a.key IS NULL
"""
