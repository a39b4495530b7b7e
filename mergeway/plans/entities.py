"""Typed views of current webhook payloads.

Each view reads the landed state of one topic and turns the JSON body into
typed columns.  Contacts, tickets, envelopes and documents drop tombstoned
records; users keep the tombstone as a flag; company and sanction records
ignore it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions import json as J
from mergeway.operators.resolve import pick_one
from mergeway.sources import webhooks as W


def _year_one_to_null(ts: Column) -> Column:
    return F.when(F.year(ts) != 1, ts)


CONTACT_COLUMNS = ["contactId", "name", "nameDepartment", "number", "orgnr", "category", "department",
                   "emailAddress", "street", "postal", "stop", "registeredDate", "updatedDate", "interests"]
USER_COLUMNS = ["personId", "contactId", "email", "firstName", "lastName", "fullName", "mobilePhone",
                "retired", "user_deleted", "tombstone", "interest_ids"]
TICKET_COLUMNS = ["ticketId", "title", "created_at", "closed_at", "person_id", "contact_id", "category_id",
                  "category_name", "status_id", "x_kategori", "message_count"]
ENVELOPE_COLUMNS = ["envelope_id", "completed", "created", "modified", "sender_email", "owners",
                    "recipients", "documents", "signatures", "last_signed"]


def _narrow(df: DataFrame, columns: list[str], wide: bool) -> DataFrame:
    return df if wide else df.select(*columns)


def contact_rows(landed: DataFrame, wide: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Typed contacts that have an id, one row per delivery key; ``wide`` rows keep the columns ``by``."""
    return _narrow(contact_fields(landed, by).filter(F.col("contactId").isNotNull()), CONTACT_COLUMNS, wide)


def contact_fields(landed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Type landed contact payloads (``entity_key, arrival_seq, v, deleted``); every delivery key keeps its row."""
    v = F.col("v")
    interests = J.array(v, "$.interests")
    selected = F.filter(interests, lambda x: F.coalesce(J.boolean(x, "$.selected"), F.lit(False)))
    return landed.select(
        *by, J.integer(v, "$.contactId").alias("contactId"),
        J.text(v, "$.name").alias("name"),
        J.text(v, "$.nameDepartment").alias("nameDepartment"),
        J.text(v, "$.number").alias("number"),
        J.text(v, "$.orgnr").alias("orgnr"),
        J.text(v, "$.category").alias("category"),
        J.text(v, "$.department").alias("department"),
        J.text(v, "$.emailAddress").alias("emailAddress"),
        J.text(v, "$.address.street.formatted").alias("street"),
        J.text(v, "$.address.postal.formatted").alias("postal"),
        J.boolean(v, "$.stop").alias("stop"),
        J.instant(v, "$.registeredDate").alias("registeredDate"),
        J.instant(v, "$.updatedDate").alias("updatedDate"),
        F.when(interests.isNull(), F.lit(0)).otherwise(F.size(selected)).cast("int").alias("interests"),
        "entity_key", "arrival_seq", "v", "deleted",
    )


def newest_contacts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per contact (and ``by``) of wide contact rows: the last arrival, or none where that deletes the contact."""
    return pick_one(rows, [*by, "contactId"], [F.col("arrival_seq")]).filter(~F.col("deleted")).drop("deleted")


def contact_entities(events: DataFrame, wide: bool = False) -> DataFrame:
    """Current CRM contacts pushed by webhook, tombstones removed; one row per contact.

    ``wide`` keeps ``entity_key``, ``arrival_seq`` and the parsed body ``v`` for further reads.
    """
    return _narrow(newest_contacts(contact_rows(W.current(events, "contact", with_deleted=True), wide=True)), CONTACT_COLUMNS, wide)


def user_entities(events: DataFrame, wide: bool = False) -> DataFrame:
    """Current CRM users pushed by webhook, tombstoned ones included and flagged."""
    v = F.col("v")
    contact = J.integer(v, "$.contactId")
    df = (
        W.current(events, "user", with_deleted=True)
        .select(
            J.integer(v, "$.personId").alias("personId"),
            F.when(contact != 0, contact).alias("contactId"),
            J.text(v, "$.email").alias("email"),
            J.text(v, "$.firstName").alias("firstName"),
            J.text(v, "$.lastName").alias("lastName"),
            J.text(v, "$.fullName").alias("fullName"),
            J.text(v, "$.mobilePhone").alias("mobilePhone"),
            J.boolean(v, "$.retired").alias("retired"),
            J.boolean(v, "$.deleted").alias("user_deleted"),
            F.col("deleted").alias("tombstone"),
            J.array_size(v, "$.personInterestIds").alias("interest_ids"),
            "entity_key", "arrival_seq", "v",
        )
        .filter(F.col("personId").isNotNull())
    )
    return _narrow(df, USER_COLUMNS, wide)


def user_date_coercion(events: DataFrame) -> DataFrame:
    """Text dates of current users as UTC instants; a ``~t`` tag is dropped, year 1 and bad text give NULL."""
    v = F.col("v")

    def coerce(path: str) -> Column:
        raw = J.string(v, path)
        untagged = F.when(raw.startswith("~t"), F.substring(raw, 3, 1 << 30)).otherwise(raw)
        zoned = F.when(untagged.rlike(r"\d:\d.*(Z|[+-]\d{2}(:?\d{2})?)$"), untagged)
        return _year_one_to_null(J.parse_instant(zoned))

    current = W.current(events, "user").select(
        J.integer(v, "$.personId").alias("personId"),
        coerce("$.registered").alias("registered"),
        coerce("$.updated").alias("updated"),
        "arrival_seq",
    ).filter(F.col("personId").isNotNull())
    # Several delivery keys may carry one personId: keep the latest delivery.
    best = F.max_by(F.struct("registered", "updated"), F.col("arrival_seq"))
    return current.groupBy("personId").agg(best.alias("b")).select("personId", "b.registered", "b.updated")


def ticket_entities(events: DataFrame, wide: bool = False) -> DataFrame:
    """Current support tickets, read in PascalCase or camelCase, tombstones removed."""
    df = ticket_fields(W.current(events, "ticket")).drop("deleted").filter(F.col("ticketId").isNotNull())
    return _narrow(df, TICKET_COLUMNS, wide)


def ticket_fields(landed: DataFrame) -> DataFrame:
    """Type landed ticket payloads; every delivery key keeps its row."""
    v = F.col("v")

    def pc(path, reader):
        return J.pascal_or_camel(v, path, reader)

    messages = F.coalesce(J.array(v, "$.TicketMessages"), J.array(v, "$.ticketMessages"))
    return landed.select(
        pc("$.TicketId", J.integer).alias("ticketId"),
        pc("$.Title", J.text).alias("title"),
        _year_one_to_null(pc("$.CreatedAt", J.instant)).alias("created_at"),
        _year_one_to_null(pc("$.ClosedAt", J.instant)).alias("closed_at"),
        pc("$.Person.PersonId", J.integer).alias("person_id"),
        pc("$.Person.ContactId", J.integer).alias("contact_id"),
        pc("$.Category.TicketCategoryId", J.integer).alias("category_id"),
        pc("$.Category.Name", J.text).alias("category_name"),
        pc("$.Status.TicketStatusId", J.integer).alias("status_id"),
        pc("$.CustomFields.x_kategori", J.integer).alias("x_kategori"),
        F.when(messages.isNull(), F.lit(0)).otherwise(F.size(messages)).cast("int").alias("message_count"),
        messages.alias("messages"),
        "entity_key", "arrival_seq", "deleted",
    )


def envelope_entities(events: DataFrame, wide: bool = False) -> DataFrame:
    """Current e-signature envelopes with party, document and signature counts, tombstones removed."""
    v = F.col("v")
    docs = J.array(v, "$.documents")
    sigs_per_doc = F.transform(docs, lambda d: F.coalesce(J.array(d, "$.signatures"),
                                                          F.array().cast("array<variant>")))
    all_sigs = F.flatten(sigs_per_doc)
    df = (
        W.current(events, "envelope")
        .select(
            F.col("entity_key").alias("envelope_id"),
            J.boolean(v, "$.completed").alias("completed"),
            J.instant(v, "$.created").alias("created"),
            J.instant(v, "$.modified").alias("modified"),
            J.text(v, "$.sender.email").alias("sender_email"),
            J.array_size(v, "$.owners").alias("owners"),
            J.array_size(v, "$.recipients").alias("recipients"),
            J.array_size(v, "$.documents").alias("documents"),
            F.coalesce(F.size(all_sigs), F.lit(0)).cast("int").alias("signatures"),
            F.array_max(F.transform(all_sigs, lambda s: J.instant(s, "$.date"))).alias("last_signed"),
            "v",
        )
    )
    return _narrow(df, ENVELOPE_COLUMNS, wide)


def document_entities(events: DataFrame) -> DataFrame:
    """Current CRM documents with their contact, project, sale, template and signing references."""
    v = F.col("v")
    return (
        W.current(events, "document")
        .select(
            J.integer(v, "$.documentId").alias("documentId"),
            J.text(v, "$.name").alias("name"),
            J.text(v, "$.header").alias("header"),
            J.instant(v, "$.createdDate").alias("created"),
            J.integer(v, "$.contact.contactId").alias("contact_id"),
            J.integer(v, "$.project.projectId").alias("project_id"),
            J.text(v, "$.project.name").alias("project_name"),
            J.text(v, "$.project.type").alias("project_type"),
            J.integer(v, "$.sale.saleId").alias("sale_id"),
            J.text(v, "$.documentTemplate.name").alias("template"),
            J.text(v, "$.customFields.EnvelopeId").alias("envelope_ref"),
            J.text(v, "$.customFields.DocumentId").alias("document_ref"),
        )
        .filter(F.col("documentId").isNotNull())
    )


def company_registry(events: DataFrame, wide: bool = False) -> DataFrame:
    """Credit-bureau company records in one schema, from the old and the new payload format; ``wide`` adds the ``auditor``."""
    v = F.col("v")
    old = ~J.is_null_or_missing(v, "$.identifikasjon")
    figures = J.array(v, "$.finance.financialStatements.keyFigures")
    ranked = F.filter(
        F.transform(figures, lambda e: F.struct(
            J.integer(e, "$.closingPeriod.year").alias("year"),
            J.number(e, "$.equityAssetsRatio").alias("ratio"))),
        lambda s: s["ratio"].isNotNull(),
    )
    latest = F.array_max(ranked)
    auditor = F.get(J.array(v, "$.management.auditors.currentAuditors"), 0)
    more = [F.coalesce(J.text(auditor, "$.name"), J.text(auditor, "$.entity.name")).alias("auditor")] if wide else []
    return (
        W.land(events, topics=["company"])
        .select(
            F.col("entity_key").alias("company_id"),
            F.when(old, F.lit("old")).otherwise(F.lit("new")).alias("format"),
            F.coalesce(J.text(v, "$.identifikasjon.orgnr"),
                       J.text(v, "$.companyInformation.identifiers.registrationNumber")).alias("orgnr"),
            F.coalesce(J.text(v, "$.identifikasjon.dunsnr"),
                       J.text(v, "$.companyInformation.identifiers.dunsNumber")).alias("duns"),
            J.text(v, "$.companyInformation.identifiers.vatNumber").alias("vat"),
            J.text(v, "$.navnAdresse.navn").alias("name"),
            F.coalesce(J.text(v, "$.rating.rating1"),
                       J.text(v, "$.risk.creditRatings.currentCreditRating.code")).alias("rating"),
            J.integer(v, "$.rating.limit").alias("credit_limit"),
            latest["ratio"].alias("equity_ratio"),
            latest["year"].cast("int").alias("closing_year"), *more,
        )
    )


def sanction_screenings(events: DataFrame) -> DataFrame:
    """Sanction-screening results, one per screening, with the screened company's numbers."""
    v = F.col("v")
    reg_no = J.text(v, "$.companyInput.regNo")
    return (
        W.land(events, topics=["sanction"])
        .select(
            F.col("entity_key").alias("screening_id"),
            J.text(v, "$.companyInput.name").alias("company_name"),
            reg_no.alias("reg_no"),
            F.nullif(F.regexp_replace(reg_no, r"[^0-9]", ""), F.lit("")).alias("reg_no_clean"),
            J.text(v, "$.verifiedCompany.dunsNo").alias("duns_no"),
            J.integer(v, "$.screeningSummary.noOfSanctionMatches").cast("int").alias("matches"),
            J.boolean(v, "$.screeningSummary.obmsSummary.withSanctionMatches").alias("sanctioned"),
        )
    )
