"""Vendor write-back: desired vendor states shaped into PATCH requests for the destination system.

The destination is a maintenance system with vendor records of its own
(``company_id``, ``organisation_id`` and ``custom_fields``: named items with a
list of values).  A desired state reaches a destination record only through an
organisation id that exactly one record holds.  The request body carries the
desired top-level fields, the address nested under ``address``, and the
custom fields patched by name; null properties are left out and the body is
wrapped under ``data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators import publish as PU
from mergeway.operators.resolve import lookup_unambiguous

# Destination custom fields written from the desired state: item name -> desired-state column.
CUSTOM_FIELDS = {"Klassifisering": "classification", "Org.nr.": "organisasjonsnummer", "Lokasjon": "location",
                 "Vurderingskommentar": "review_comment"}

URL_TEMPLATE = "/companies/{id}"


def destination_vendors(records: DataFrame) -> DataFrame:
    """The maintenance system's own vendor records."""
    return records.filter("kind = 'maintenance'").select(
        F.col("_id").alias("company_id"), F.col("organisationId").alias("organisation_id"), F.col("userDefinedFields").alias("custom_fields"))


def targeted(desired: DataFrame, destination: DataFrame) -> DataFrame:
    """Desired states joined to the one destination record holding their organisation id."""
    dest = destination.filter(F.col("organisation_id").isNotNull() & (F.trim("organisation_id") != ""))
    return lookup_unambiguous(desired, dest.withColumnRenamed("organisation_id", "_dest_org"),
                              "organisation_id", "_dest_org").drop("_dest_org")


def named_item_patch(desired: DataFrame, destination: DataFrame) -> DataFrame:
    """Each targeted destination record's custom fields with the desired values patched in.

    ``patched`` is NULL when nothing is written; ``absent`` lists desired
    names the record has no item for (they are reported, never created).
    """
    t = targeted(desired, destination)
    wanted = F.create_map(*[x for name, col in CUSTOM_FIELDS.items() for x in (F.lit(name), F.col(col))])
    patched, absent = PU.patch_named_items(F.col("custom_fields"), wanted)
    return t.select("company_id", "organisation_id", "custom_fields", patched.alias("patched"),
                    absent.alias("absent"))


def request_shaping(desired: DataFrame, destination: DataFrame) -> DataFrame:
    """PATCH requests ``(request_key, method, url, body)`` for the targeted destination records."""
    t = targeted(desired, destination)
    wanted = F.create_map(*[x for name, col in CUSTOM_FIELDS.items() for x in (F.lit(name), F.col(col))])
    patched, _ = PU.patch_named_items(F.col("custom_fields"), wanted)
    body = [
        F.col("name"), F.col("email"), F.col("phone_no").alias("phoneNo"), F.col("is_active").alias("isActive"),
        PU.nest("address", {"road": "address_road", "zipCode": "address_zipcode", "city": "address_city"})
        .alias("address"),
        patched.alias("userDefinedFields"),
    ]
    return PU.shape_requests(t, "company_id", URL_TEMPLATE, body, wrap="data")


def current_bodies(destination_requests: DataFrame) -> DataFrame:
    """``(request_key, body_sha256)`` of bodies taken as last sent successfully."""
    return destination_requests.select("request_key", F.sha2("body", 256).alias("body_sha256"))


def unchanged_suppression(requests: DataFrame, sent: DataFrame, enabled: bool = True) -> DataFrame:
    """Requests left after dropping those whose body equals the last successful send for the key."""
    return PU.suppress_unchanged(requests, sent, enabled=enabled)
