"""One row per customer for account managers: contacts, tickets, sales, rent and unpaid invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one
from mergeway.plans import customers as CU
from mergeway.plans.entities import ticket_fields
from mergeway.plans.projects import sale_fields

#: A ticket or sale as far as the overview needs it; ``id`` is null for one that doesn't count.
FACT_SCHEMA = ("topic string, entity_key string, arrival_seq bigint, id bigint, contactId bigint, is_open boolean, "
               "amount double, created_at timestamp")
OVERVIEW_SCHEMA = ("kundenummer string, navn string, contactId bigint, contacts bigint, open_tickets bigint, latest_ticket bigint, "
                   "open_sales double, annual_rent decimal(38,2), outstanding decimal(38,10)")


def facts(landed: DataFrame) -> DataFrame:
    """Tickets and sales of landed deliveries, one row per delivery key, so that each replaces its predecessor."""
    tickets = ticket_fields(landed.filter("topic = 'ticket'")).select(
        F.lit("ticket").alias("topic"), "entity_key", "arrival_seq", F.when(~F.col("deleted"), F.col("ticketId")).alias("id"),
        F.when(F.col("contact_id") != 0, F.col("contact_id")).alias("contactId"), F.col("closed_at").isNull().alias("is_open"),
        F.lit(None).cast("double").alias("amount"), "created_at")
    sales = sale_fields(landed.filter("topic = 'sale'")).select(
        F.lit("sale").alias("topic"), "entity_key", "arrival_seq", F.col("saleId").alias("id"), "contactId",
        F.coalesce(F.col("status") == "Open", F.lit(False)).alias("is_open"), "amount",
        F.lit(None).cast("timestamp").alias("created_at"))
    return tickets.unionByName(sales)


def current_facts(rows: DataFrame) -> DataFrame:
    """The tickets and sales that count: the last arrival per delivery key, and of several keys with one sale the last."""
    latest = pick_one(rows, ["topic", "entity_key"], [F.col("arrival_seq")]).filter(F.col("id").isNotNull())
    own_key = F.when(F.col("topic") == "ticket", F.col("entity_key"))
    return pick_one(latest.withColumn("own_key", own_key), ["topic", "id", "own_key"], [F.col("arrival_seq")])


def money(lease_totals: DataFrame, receivables: DataFrame) -> DataFrame:
    """Annual rent and unpaid invoices by customer number, for every customer that has either."""
    rent = lease_totals.select("kundenummer", F.col("aarsinntekt").alias("annual_rent"))
    unpaid = receivables.select(F.col("kunde_nummer").alias("kundenummer"), "outstanding")
    return rent.join(unpaid, "kundenummer", "full")


def customer_overview(master: DataFrame, counting: DataFrame, amounts: DataFrame) -> DataFrame:
    """One row per customer of the customer feed.

    ``master`` may be narrowed to some customer numbers, which gives their
    rows alone.  It holds one row per contact, so tickets and sales find at
    most one customer.  Sums are taken anew from the customer's own rows
    rather than adjusted, so they don't drift; Spark adds them up before the
    shuffle, however many rows one customer has.
    """
    feed = CU.customer_feed(master).select("kundenummer", "navn", "contactId")
    contacts = master.groupBy("kundenummer").agg(F.count_distinct("contactId").alias("contacts"))
    numbers = master.filter(F.col("contactId").isNotNull() & F.col("kundenummer").isNotNull()).select("contactId", "kundenummer")
    is_ticket, is_open = F.col("topic") == "ticket", F.col("is_open")
    activity = counting.join(numbers, "contactId").groupBy("kundenummer").agg(
        F.count_if(is_ticket & is_open).alias("open_tickets"),
        F.max_by("id", F.when(is_ticket, F.struct("created_at", "id"))).alias("latest_ticket"),
        F.sum(F.when(~is_ticket & is_open, F.col("amount"))).alias("open_sales"))
    rows = feed.join(contacts, "kundenummer", "left").join(activity, "kundenummer", "left").join(amounts, "kundenummer", "left")
    or_zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return rows.select("kundenummer", "navn", "contactId", or_zero("contacts", "bigint"), or_zero("open_tickets", "bigint"),
                       "latest_ticket", or_zero("open_sales", "double"), or_zero("annual_rent", "decimal(38,2)"),
                       or_zero("outstanding", "decimal(38,10)"))
