"""Typed readers for the landed source tables.

Every table is read with an explicit schema so that a source that grows a
column, or loses one, never changes the types a job sees; Parquet's own footer
only serves for column pruning and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column sets of the landed tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "hook_events": (
        "arrival_seq BIGINT, received_at TIMESTAMP, topic STRING, entity_key STRING, "
        "signature STRING, payload STRING"
    ),
    "erp_customers": (
        "_id STRING, kundenummer STRING, navn STRING, navn_alias STRING, adresse STRING, "
        "postnummer STRING, by STRING, region_id STRING, kontakt_tlf STRING, kontakt_epost STRING, "
        "kundegruppe STRING, kundegruppe_navn STRING, mva_nummer STRING, "
        "opprettet_dato TIMESTAMP_NTZ, polled_at TIMESTAMP"
    ),
    "crm_contacts": (
        "_id STRING, contactId BIGINT, category STRING, business STRING, country STRING, "
        "number STRING, code STRING, orgnr STRING, stop BOOLEAN, registeredDate TIMESTAMP, "
        "nameDepartment STRING, updatedDate TIMESTAMP, contactPhoneFormattedNumber STRING, "
        "urlURLAddress STRING"
    ),
    "vendor_accounts": (
        "_id STRING, leverandor_id STRING, navn STRING, organisasjonsnummer STRING, adresse STRING, "
        "postnummer STRING, by STRING, kontakt_epost STRING, kontakt_tlf STRING, "
        "leverandorgruppe_navn STRING, leverandorsperre INT, merknad STRING, underAvvikling STRING, "
        "land STRING, aktiv STRING, engangsleverandor STRING"
    ),
    "erp_buildings": (
        "_id STRING, bygg_id STRING, bygg_navn STRING, adresse STRING, postnummer STRING, "
        "sted STRING, byggeaar BIGINT, bruksareal DOUBLE, eiendom_id STRING, firma_id STRING, "
        "bygg_type STRING, gyldig_fra DATE, gyldig_til DATE, region STRING"
    ),
    "facility_buildings": (
        "_id STRING, byggNavnId STRING, byggnr STRING, byggNavn STRING, eiendnr STRING, "
        "bygningskategori STRING, energiforbruk DOUBLE, andelfossilt DOUBLE, energiskalaid BIGINT, "
        "totAreal DOUBLE, byggeaar STRING, bildearkivLink STRING"
    ),
    "energy_bands": (
        "id INT, energiskalaid INT, buildingcategoryname STRING, value INT, grade STRING, "
        "arealkorrektsjon INT"
    ),
    "lease_areas": (
        "_id STRING, grunn_id STRING, sone_id STRING, leieobjekt_id STRING, areal_type STRING, "
        "etasje STRING, firma STRING, kontrakt_id STRING, fysisk_areal DOUBLE, bygg_id STRING, "
        "fra_dato TIMESTAMP_NTZ, til_dato TIMESTAMP_NTZ, ledig_areal DOUBLE, "
        "markedspris_ledig_areal DOUBLE"
    ),
    "lease_contracts": (
        "_id STRING, kundenummer STRING, utleier_id STRING, kontrakt_id STRING, byggnummer STRING, "
        "kontrakt_navn STRING, fra_dato TIMESTAMP_NTZ, opphoersdato TIMESTAMP_NTZ, lopende STRING, "
        "leie DECIMAL(38,10), felleskost DECIMAL(38,10), status_kode INT, status_navn STRING"
    ),
    "contract_lines": (
        "_id STRING, kontrakt_nummer STRING, firma STRING, unik_id BIGINT, navn STRING, "
        "leie_objekt_id STRING, leie_kost_type_navn STRING, areal_type_navn STRING, areal DOUBLE, "
        "fysisk_areal DOUBLE, areal_ikke_medregnet DOUBLE, leie_enhet STRING, leie_antall DOUBLE, "
        "leie_kost_gruppe_id BIGINT, aarlig_beloep DOUBLE, status_kode INT, status_navn STRING, "
        "gyldig_fra TIMESTAMP_NTZ, gyldig_til TIMESTAMP_NTZ, leie_art_gruppe_n1 STRING, lopende STRING, "
        "frist_oppsigelse_leietaker STRING, frist_oppsigelse_utleier STRING, "
        "FirstPossibleTerminationDate TIMESTAMP, FirstPossibleTerminationDateLessor TIMESTAMP, "
        "antall DOUBLE, lokal_valuta STRING, _is_active BOOLEAN"
    ),
    "process_changes": (
        "id_ STRING, op STRING, lsn BIGINT, commit_ts TIMESTAMP, proc_inst_id_ STRING, "
        "business_key_ STRING, proc_def_key_ STRING, proc_def_id_ STRING, "
        "start_time_ TIMESTAMP_NTZ, end_time_ TIMESTAMP_NTZ, duration_ BIGINT, "
        "start_user_id_ STRING, state_ STRING"
    ),
    "vendor_records": (
        "_id STRING, kind STRING, leverandorgruppe STRING, omsetning_belop_i_aar DOUBLE, omsetning_belop_i_fjor DOUBLE, "
        "lokasjon STRING, evalueringskommentar STRING, organisationId STRING, name STRING, isActive BOOLEAN, phoneNo STRING, "
        "email STRING, userDefinedFields ARRAY<STRUCT<name: STRING, values: ARRAY<STRING>>>"
    ),
    "invoices": (
        "_id STRING, kind STRING, firma_id STRING, kunde_nummer STRING, faktura_nummer STRING, purring_nummer STRING, "
        "fakturadato TIMESTAMP, forfallsdato TIMESTAMP, betalt_dato TIMESTAMP, sum DECIMAL(38,10), sum_innbetalt DECIMAL(38,10), "
        "sum_utestaaende DECIMAL(38,10), kontraktsnummer STRING, bygg_nummer STRING, kid STRING, faktura_sendt_elektronisk INT, "
        "siste_innbetaling TIMESTAMP, purring_kode STRING, status STRING, pdf_filnavn STRING, fil_finnes BOOLEAN"
    ),
    "meter_readings": (
        "_id STRING, BuildingId STRING, MeteringpointId STRING, Mnd BIGINT, kind STRING, Type STRING, unit STRING, Sum DOUBLE"
    ),
    "building_profiles": (
        "_id STRING, kind STRING, bygg STRING, byggtype STRING, eiendomtype STRING, firma_id STRING, forvalter_epost STRING, "
        "adresse STRING, bygningsnavn STRING, eier STRING, tegninger ARRAY<STRUCT<id: STRING, Created: TIMESTAMP_NTZ, Navn: STRING, "
        "BucketFilnavn: STRING, Type: STRING, Fag: STRING>>"
    ),
    "legacy_export": "_id STRING, dataset STRING, _ts BIGINT, _deleted BOOLEAN, entity STRING",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, base).erp_customers``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def read_snapshot(spark: SparkSession, path: str, schema: str, where=None) -> DataFrame:
    """A full snapshot of a source table with an optional source-side predicate.

    The predicate is a Column; with Parquet it reaches the scan as a pushed
    filter.  A snapshot used for reconciliation must be read without one.
    """
    df = spark.read.schema(schema).parquet(path)
    return df if where is None else df.filter(where)


def read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small typed lookup table from a CSV file with a header row."""
    return spark.read.schema(schema).option("header", True).csv(path)
