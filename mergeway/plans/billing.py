"""ERP billing and consumption: invoices with reminders, receivables, and meter readings by month and year.

``documents`` hold invoices and the reminders sent for them, told apart by ``kind``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.functions.clean import utc_wall_clock
from mergeway.functions.keys import concat_key
from mergeway.operators.resolve import pick_one

# Only invoices dated after this day are published.
FIRST_INVOICE_DATE = dt.datetime(2008, 1, 1)
EPOCH = dt.datetime(1970, 1, 1)


def _pdf_name(name: Column, present: Column) -> Column:
    """The PDF file name, blanked when the file is known to be missing."""
    return F.when(present.isNull() | present, name).otherwise(F.lit(""))


def common_invoice_id(firm: Column, customer: Column, number: Column) -> Column:
    """``FIRM-CUSTOMER-NUMBER`` in upper case; a missing part reads as empty text."""
    return F.upper(concat_key(firm, F.lit("-"), customer, F.lit("-"), number))


def invoice_feed(documents: DataFrame) -> DataFrame:
    """Electronic invoices dated after 2008-01-01 and all numbered reminders, under one schema and a common id.

    What an invoice lacks stays NULL, but its paid amount is absolute and 0
    when unknown.  A reminder has no amounts; its missing dates are the epoch
    and its missing codes 0.  One row per ``id``.
    """
    reminder = F.col("kind") == "reminder"
    number = F.when(reminder, F.col("purring_nummer")).otherwise(F.col("faktura_nummer"))
    due = F.when(reminder, F.col("purring_nummer").isNotNull()).otherwise(
        (utc_wall_clock("fakturadato") > F.lit(FIRST_INVOICE_DATE)) & (F.col("faktura_sendt_elektronisk") == 1))
    or_in_reminders = lambda value, default: F.coalesce(value, F.when(reminder, F.lit(default)))
    day = lambda column: or_in_reminders(utc_wall_clock(column), EPOCH).cast("timestamp_ntz")
    code = lambda column: or_in_reminders(F.col(column).try_cast("int"), 0)
    paid = F.when(~reminder, F.coalesce(F.abs("sum_innbetalt"), F.lit(0)))
    return documents.filter(due).select(
        "kind", F.col("_id").alias("id"), common_invoice_id(F.col("firma_id"), F.col("kunde_nummer"), F.col("faktura_nummer")).alias("common_id"),
        F.col("kunde_nummer").alias("kundenummer"), number.alias("number"), "kid",
        day("fakturadato").alias("invoice_date"), day("forfallsdato").alias("due_date"),
        F.col("sum").alias("amount"), paid.cast("decimal(38,10)").alias("paid_amount"),
        _pdf_name(F.col("pdf_filnavn"), F.col("fil_finnes")).alias("pdf_file_name"),
        code("status").alias("status"), code("purring_kode").alias("reminder_type"))


def customer_receivables(documents: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid invoices per customer at ``as_of``, by days overdue, and the reminders sent for them.

    Credits count with their sign; an invoice without a due date is not due.
    Reminders match invoices by lessor, customer and invoice number in any case.
    """
    day = lambda c: utc_wall_clock(c).cast("date")
    is_open = ((F.col("kind") == "invoice") & F.col("kunde_nummer").isNotNull() & (F.col("sum_utestaaende") != 0)
               & (F.col("fakturadato").isNull() | (day("fakturadato") <= F.lit(as_of))))
    keys = [F.lower(c).alias(f"key_{c}") for c in ("firma_id", "kunde_nummer", "faktura_nummer")]
    names = [f"key_{c}" for c in ("firma_id", "kunde_nummer", "faktura_nummer")]
    unpaid = documents.filter(is_open).withColumn("late", F.coalesce(F.datediff(F.lit(as_of), day("forfallsdato")), F.lit(0)))
    late, amount = F.col("late"), F.col("sum_utestaaende")
    parts = {"not_due": late <= 0, "days_1_30": late.between(1, 30), "days_31_60": late.between(31, 60),
             "days_61_90": late.between(61, 90), "days_over_90": late > 90}
    total = lambda rows: F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast("decimal(38,10)")
    sums = unpaid.groupBy("kunde_nummer").agg(F.count("*").alias("open_invoices"), total(F.lit(True)).alias("outstanding"),
                                              *(total(rows).alias(name) for name, rows in parts.items()))
    sent = documents.filter("kind = 'reminder'").select(*keys).groupBy(*names).agg(F.count("*").alias("n"))
    reminded = (unpaid.select("kunde_nummer", *keys).distinct().join(sent, names)
                .groupBy("kunde_nummer").agg(F.sum("n").alias("reminders")))
    return sums.join(reminded, "kunde_nummer", "left").fillna(0, ["reminders"])


def building_consumption(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Yearly energy, water and waste per building, energy per square metre and its change from the year before.

    The change compares only calendar months read in both years.
    """
    used = {"energy_kwh": ("energy", "kWh"), "water_m3": ("water", "m3"), "waste_kg": ("waste", "kg")}
    fits = lambda name: (F.col("kind") == used[name][0]) & (F.col("unit") == used[name][1])
    monthly = (readings.filter(F.col("BuildingId").isNotNull() & F.col("Sum").isNotNull() & (fits("energy_kwh") | fits("water_m3") | fits("waste_kg")))
               .groupBy("BuildingId", "Mnd").agg(*(F.sum(F.when(fits(name), F.col("Sum"))).alias(name) for name in used)))
    before = monthly.select("BuildingId", (F.col("Mnd") + 100).alias("Mnd"), F.col("energy_kwh").alias("before"))
    both = F.col("energy_kwh").isNotNull() & F.col("before").isNotNull()
    yearly = (monthly.join(before, ["BuildingId", "Mnd"], "left")
              .groupBy("BuildingId", F.floor(F.col("Mnd") / 100).cast("int").alias("year"))
              .agg(*(F.sum(name).alias(name) for name in used), F.sum(F.when(both, F.col("energy_kwh"))).alias("now"),
                   F.sum(F.when(both, F.col("before"))).alias("then")))
    area = pick_one(buildings.select("bygg_id", "_id", "bruksareal"), "bygg_id", [F.col("_id")])
    area = area.filter("bruksareal > 0").select(F.col("bygg_id").alias("BuildingId"), "bruksareal")
    return yearly.join(area, "BuildingId", "left").select(
        "BuildingId", "year", *used, (F.col("energy_kwh") / F.col("bruksareal")).alias("energy_per_m2"),
        F.when(F.col("then") != 0, 100 * (F.col("now") - F.col("then")) / F.col("then")).alias("energy_change"))


def meter_feeds(readings: DataFrame) -> DataFrame:
    """What each meter of a building measured per month; readings without a building, and temperatures, are left out.

    ``reading_key`` joins building, meter, month, type and unit.  A month may
    hold several readings of one key, such as waste collected twice: they add
    up, and the sum is null only if all are.  Waste types that start with a
    number are split into that ``code`` and the text after it.
    """
    parts = ["BuildingId", "MeteringpointId", "Mnd", "Type", "unit"]
    monthly = (readings.filter(F.col("BuildingId").isNotNull() & ~F.col("unit").eqNullSafe("C"))
               .groupBy("kind", *parts).agg(F.sum("Sum").alias("amount")))
    key = F.array_join(F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in parts)), "/")
    waste = F.col("kind") == "waste"
    numbered = F.when(waste, F.regexp_extract("Type", r"^(\d+)\s", 1))
    text = F.when(waste, F.regexp_replace("Type", r"^\d+\s+", "")).otherwise(F.col("Type"))
    return monthly.select("kind", key.alias("reading_key"), F.col("BuildingId").alias("building_id"), F.col("MeteringpointId").alias("meter_id"),
                          F.col("Mnd").alias("month"), F.nullif(numbered, F.lit("")).alias("code"), text.alias("description"), "unit", "amount")
