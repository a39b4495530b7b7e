"""Lease contracts and contract lines: owning-contract keys, portal details, lease totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions import clean as C
from mergeway.functions.keys import concat_key
from mergeway.operators.resolve import pick_one
from mergeway.sources.polls import poll


def contract_key(number: Column, lessor: Column) -> Column:
    """``number.LESSOR`` with a missing part read as empty text (no trimming)."""
    return concat_key(number, F.lit("."), F.upper(lessor))


def contract_line_keys(lines: DataFrame) -> DataFrame:
    """Each line's owning-contract key and its lower-case match key."""
    key = contract_key(F.col("kontrakt_nummer"), F.col("firma"))
    return lines.select("_id", key.alias("contract_key"), F.lower(key).alias("match_key"))


def _months_before(ts: Column, months_text: Column) -> Column:
    """``ts`` minus a whole number of months given as text, time of day kept; non-numeric text gives NULL."""
    n = F.when(months_text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(months_text).try_cast("int"))
    return F.when(n.isNotNull(), ts - F.make_ym_interval(F.lit(0), n))


def _deadline(notice: str, first_possible: str) -> Column:
    """Notice deadline: the stored date for buildings starting with ``D``; NULL unless an active,
    non-rolling rent line; the stored date when no notice period is given; else expiry minus the period."""
    text = F.col(notice)
    return (
        F.when(F.col("byggnummer").startswith("D"), F.col(first_possible))
        .when((F.col("status_kode") != 2) | F.col("status_kode").isNull(), F.lit(None))
        .when(F.coalesce(F.col("leie_art_gruppe_n1") != "Leie", F.lit(True)), F.lit(None))
        .when(F.coalesce(F.lower("lopende") == "ja", F.lit(False)), F.lit(None))
        .when(F.coalesce(text, F.lit("")) == "", F.col(first_possible))
        .otherwise(C.instant_from_utc(_months_before(F.col("gyldig_til"), text)))
    )


def contract_details(lines: DataFrame, contracts: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Contract lines with their owning contract, amounts and notice deadlines, and the line's columns ``carried``.

    The owning contract is found by ``lower(number.lessor) = lower(contract _id)``;
    contracts are first reduced to one per lower-cased id, so a line never
    fans out across case variants.
    """
    owners = pick_one(
        contracts.select(F.lower("_id").alias("_match"), "_id", "kundenummer", "byggnummer"),
        "_match", [F.col("_id")], highest=False).drop("_id")
    keyed = lines.filter(F.col("unik_id").isNotNull()).withColumn(
        "_match", F.lower(F.concat(F.col("kontrakt_nummer"), F.lit("."), F.col("firma"))))
    j = keyed.join(owners, "_match", "inner").filter(F.col("kundenummer").isNotNull()).filter(
        F.col("leie_kost_gruppe_id").isNull() | (F.col("leie_kost_gruppe_id") != 2))
    return j.select(
        "_id",
        F.concat(F.col("kontrakt_nummer"), F.lit("."), F.upper("firma")).alias("kontrakt_nummer_out"),
        "kundenummer", "byggnummer",
        F.coalesce("aarlig_beloep", F.lit(0.0)).alias("amount"),
        F.coalesce("areal", F.lit(0.0)).alias("areal"),
        "status_kode", "gyldig_til",
        _deadline("frist_oppsigelse_leietaker", "FirstPossibleTerminationDate").alias("tenant_deadline"),
        _deadline("frist_oppsigelse_utleier", "FirstPossibleTerminationDateLessor").alias("lessor_deadline"),
        *carried,
    )


def customer_lease_totals(erp_customers: DataFrame, contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """``lease_totals`` for the customers of the latest ERP poll."""
    return lease_totals(poll(erp_customers, "latest"), contracts, lines)


def lease_totals(rows: DataFrame, contracts: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Annual rent over all contracts and countable area over active lines per ERP customer (and ``by``), to 2 places.

    Two grouped sums (area per contract number, then rent and area per
    customer) and left joins; customers without contracts get 0.
    """
    countable = (F.coalesce(F.col("_is_active"), F.lit(False)) | F.col("gyldig_til").isNull()) & \
        (F.col("areal_ikke_medregnet") == 0) & (F.col("leie_kost_gruppe_id") == 1) & (F.col("antall") == 0)
    area_per_contract = lines.groupBy(F.col("kontrakt_nummer").alias("kontrakt_id")).agg(
        F.sum(F.when(countable, F.coalesce("areal", F.lit(0.0))).otherwise(F.lit(0.0))).alias("_area"))
    per_contract = contracts.filter(F.col("kundenummer").isNotNull()).select("kundenummer", "kontrakt_id", "leie") \
        .join(area_per_contract, "kontrakt_id", "left")
    per_customer = per_contract.groupBy("kundenummer").agg(
        F.sum("leie").alias("_leie"), F.sum(F.coalesce("_area", F.lit(0.0))).alias("_areal"))
    customers = rows.select(*by, "kundenummer").filter(F.col("kundenummer").isNotNull()).distinct()
    return customers.join(per_customer, "kundenummer", "left").select(
        *by, "kundenummer",
        F.round(F.coalesce(F.col("_leie"), F.lit(0)).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
        .alias("aarsinntekt"),
        F.round(F.coalesce(F.col("_areal"), F.lit(0.0)).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
        .alias("leieareal"),
    )


# Reference SQL (DuckDB) for the results above; the tests compare the jobs with it.

CONTRACT_LINE_KEYS_SQL = """
SELECT _id,
       coalesce(kontrakt_nummer, '') || '.' || upper(coalesce(firma, '')) AS contract_key,
       lower(coalesce(kontrakt_nummer, '') || '.' || upper(coalesce(firma, ''))) AS match_key
FROM contract_lines
"""

CUSTOMER_LEASE_TOTALS_SQL = """
WITH area AS (
    SELECT kontrakt_nummer AS kontrakt_id,
           sum(CASE WHEN (coalesce(_is_active, false) OR gyldig_til IS NULL) AND areal_ikke_medregnet = 0
                         AND leie_kost_gruppe_id = 1 AND antall = 0
                    THEN coalesce(areal, 0) ELSE 0 END) AS a
    FROM contract_lines GROUP BY kontrakt_nummer),
per AS (
    SELECT c.kundenummer, sum(c.leie) AS leie, sum(coalesce(area.a, 0)) AS areal
    FROM lease_contracts c LEFT JOIN area ON area.kontrakt_id = c.kontrakt_id
    WHERE c.kundenummer IS NOT NULL GROUP BY c.kundenummer),
cust AS (
    SELECT DISTINCT kundenummer FROM erp_customers
    WHERE polled_at = (SELECT max(polled_at) FROM erp_customers) AND kundenummer IS NOT NULL)
SELECT cust.kundenummer,
       round(coalesce(per.leie, 0)::DECIMAL(38, 10), 2)::DECIMAL(38, 2) AS aarsinntekt,
       round(coalesce(per.areal, 0)::DECIMAL(38, 10), 2)::DECIMAL(38, 2) AS leieareal
FROM cust LEFT JOIN per ON per.kundenummer = cust.kundenummer
"""
