"""Reports for those who run the buildings: unusual energy use, and the income that contracts promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeway.plans.contracts import contract_details

#: Fewer months than this say too little about how a building's energy use follows the temperature.
LEAST_MONTHS = 12
#: A month stands out beyond this many root mean squares of the building's deviations ...
SPREADS = 2
#: ... and beyond this share of its mean use, so that a building that follows its line exactly has none.
LEAST_SHARE = 0.01


def energy_anomalies(readings: DataFrame) -> DataFrame:
    """Each building's monthly energy use, the use its outdoor temperature explains, and whether the month stands out.

    The explained use lies on the least-squares line through all the
    building's months that have both figures.
    """
    energy = readings.filter((F.col("kind") == "energy") & F.col("BuildingId").isNotNull() & F.col("Sum").isNotNull())
    months = energy.groupBy("BuildingId", F.col("Mnd").cast("int").alias("Mnd")).agg(
        F.sum(F.when(F.col("unit") == "kWh", F.col("Sum"))).alias("kwh"),
        F.avg(F.when(F.col("unit") == "C", F.col("Sum"))).alias("temperature")).filter("kwh is not null and temperature is not null")
    building = Window.partitionBy("BuildingId")
    spread = F.max("temperature").over(building) - F.min("temperature").over(building)
    # Means of equal readings may differ in their last bits.
    usable = months.withColumns({"months": F.count("*").over(building), "spread": spread}).filter(
        (F.col("months") >= LEAST_MONTHS) & (F.col("spread") > 1e-9))
    line = F.regr_intercept("kwh", "temperature").over(building) + F.regr_slope("kwh", "temperature").over(building) * F.col("temperature")
    fitted = usable.withColumn("expected", line).withColumn("deviation", F.col("kwh") - F.col("expected"))
    usual = F.sqrt(F.avg(F.col("deviation") * F.col("deviation")).over(building))
    size = F.abs("deviation")
    stands_out = (size > SPREADS * usual) & (size > LEAST_SHARE * F.abs(F.avg("kwh").over(building)))
    return fitted.withColumn("stands_out", stands_out).select(
        "BuildingId", "Mnd", "kwh", "temperature", "expected",
        F.when(F.col("stands_out"), F.when(F.col("deviation") > 0, "high").otherwise("low")).alias("anomaly"))


def rent_forecast(lines: DataFrame, contracts: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Contracted income per building and month from ``first`` on, what of it expires, and the largest tenant's share.

    A line counts in the months whose first day lies within its validity; an
    open start or end doesn't limit it.  A line becomes at most ``months``
    rows, which are added up per tenant before they are shuffled.
    """
    starts = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]
    begun = lambda month: F.coalesce(month.cast("timestamp_ntz") >= F.col("gyldig_fra").cast("timestamp_ntz"), F.lit(True))
    not_over = lambda month: F.coalesce(month.cast("timestamp_ntz") <= F.col("gyldig_til").cast("timestamp_ntz"), F.lit(True))
    counts = lambda month: begun(month) & not_over(month)
    active = contract_details(lines, contracts, carried=["gyldig_fra"]).filter("status_kode = 2")
    due = active.withColumn("month", F.explode(F.filter(F.lit(starts[:-1]), counts)))
    income = F.col("amount") / 12
    ends = ~counts(F.add_months("month", 1))
    tenants = due.groupBy("byggnummer", "month", "kundenummer").agg(
        F.sum(income).alias("income"), F.sum(F.when(ends, income).otherwise(0.0)).alias("expiring"))
    largest = F.min(F.struct((-F.col("income")).alias("less"), "kundenummer"))
    return tenants.groupBy("byggnummer", "month").agg(
        F.sum("income").alias("income"), F.sum("expiring").alias("expiring"), F.count("*").alias("tenants"), largest.alias("top")).select(
        "byggnummer", "month", "income", "expiring", "tenants", F.col("top.kundenummer").alias("top_tenant"),
        F.when(F.col("income") != 0, -F.col("top.less") / F.col("income")).alias("top_share"))
