"""CRM users: user master, portal logins and their customer links, internal users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions import clean as C
from mergeway.functions import json as J
from mergeway.operators.resolve import blank_to_null, pick_one
from mergeway.plans.entities import user_entities


def user_master(events: DataFrame) -> DataFrame:
    """Master users from pushed user payloads (tombstoned ones left out), one per personId."""
    users = user_entities(events, wide=True).filter(~F.col("tombstone"))
    ids = F.array_sort(F.array_distinct(F.transform(J.array(F.col("v"), "$.personInterestIds"),
                                                    lambda x: J.integer(x, "$"))))
    ids = F.filter(ids, lambda x: x.isNotNull())
    joined = F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
    rows = users.select(
        "personId", "contactId",
        blank_to_null(F.col("email")).alias("email"),
        blank_to_null(F.col("fullName")).alias("fullName"),
        blank_to_null(F.col("mobilePhone")).alias("mobilePhone"),
        F.when(F.size(ids) > 0, joined).alias("interests"),
        "retired", "user_deleted", "arrival_seq")
    return pick_one(rows, "personId", [F.col("arrival_seq")]).select(
        "personId", "contactId", "email", "fullName", "mobilePhone", "interests", "retired", "user_deleted")


def portal_users(master: DataFrame) -> DataFrame:
    """One portal login per e-mail: the active user with the lowest id, else the lowest id.

    ``inactive`` is true only when no user with that address is active.
    """
    key = F.lower(F.trim("email"))
    rows = master.withColumn("email_key", key).filter(C.valid_email(F.col("email_key"))).withColumn(
        "_active", ~F.coalesce(F.col("retired"), F.lit(False)) & ~F.coalesce(F.col("user_deleted"), F.lit(False)))
    return rows.groupBy("email_key").agg(
        F.min_by(F.struct("personId", "contactId"), F.struct(~F.col("_active"), F.col("personId"))).alias("_s"),
        (~F.bool_or("_active")).alias("inactive"),
        F.count_distinct("personId").alias("users"),
    ).select("email_key", "_s.personId", "_s.contactId", "inactive", F.col("users").cast("bigint"))


def portal_user_customers(portal: DataFrame, master: DataFrame) -> DataFrame:
    """Links from surviving portal users to the customer numbers of their contacts."""
    p = portal.filter(F.col("contactId").isNotNull()).select("personId", "contactId", "email_key")
    numbers = master.filter(F.col("contactId").isNotNull() & F.col("kundenummer").isNotNull()).select(
        "contactId", "kundenummer").distinct()
    return p.join(numbers, "contactId").select("personId", "kundenummer", "email_key").distinct()


def customer_with_users(feed: DataFrame, links: DataFrame) -> DataFrame:
    """Each customer with the ascending list of its portal users and the e-mail of the lowest one."""
    per_customer = links.groupBy("kundenummer").agg(
        F.array_sort(F.collect_set("personId")).alias("user_ids"),
        F.min_by("email_key", "personId").alias("first_email"))
    j = feed.select("kundenummer", "navn").join(per_customer, "kundenummer", "left")
    ids = F.coalesce(F.col("user_ids"), F.array().cast("array<bigint>"))
    return j.select("kundenummer", "navn", F.size(ids).cast("int").alias("user_count"), ids.alias("user_ids"),
                    "first_email")


def internal_users(events: DataFrame, employees: DataFrame | None = None,
                   interest: str = "Dashboard") -> DataFrame:
    """Internal users: all ERP employees plus CRM users whose contact has the ``interest`` selected.

    One row per e-mail (strict staff validation): active first, then
    interested, then the highest id.  Retired users stay; deleted ones go.
    ``employees`` (``bruker_id, epost, fult_navn``) is optional; without it
    only the CRM side contributes.
    """
    from mergeway.plans.entities import contact_entities
    users = user_entities(events).filter(~F.col("tombstone") & ~F.coalesce(F.col("user_deleted"), F.lit(False)))
    contacts = contact_entities(events, wide=True)
    interested = contacts.select(
        "contactId", F.exists(J.array(F.col("v"), "$.interests"),
                              lambda x: (J.text(x, "$.name") == interest) &
                              F.coalesce(J.boolean(x, "$.selected"), F.lit(False))).alias("_interested"))
    interested = pick_one(interested, "contactId", [F.col("_interested")])
    crm = users.join(interested, "contactId", "left").filter(F.coalesce(F.col("_interested"), F.lit(False))).select(
        F.col("personId").cast("string").alias("user_id"), F.lower(F.trim("email")).alias("email"),
        F.col("fullName").alias("name"), (~F.coalesce(F.col("retired"), F.lit(False))).alias("active"),
        F.lit(True).alias("interested"), F.lit("crm").alias("source"))
    rows = crm
    if employees is not None:
        emp = employees.select(F.col("bruker_id").alias("user_id"), F.lower(F.trim("epost")).alias("email"),
                               F.col("fult_navn").alias("name"), F.lit(True).alias("active"),
                               F.lit(False).alias("interested"), F.lit("erp").alias("source"))
        # An employee with an account in the CRM is listed as an employee.
        rows = emp.unionByName(crm.join(emp.select("email").distinct(), "email", "left_anti"))
    rows = rows.filter(C.valid_email(F.col("email"), strict=True))
    # Ids compare as numbers where they are numbers, so 10 ranks above 9.
    return pick_one(rows, "email", [F.col("active"), F.col("interested"),
                                    F.col("user_id").try_cast("bigint"), F.col("user_id")])
