"""Property master and its inputs: energy grades, area figures and facility links.

ERP buildings drive the master.  Facility-system buildings attach either by
building number or through their comma-separated property list; the energy
grade comes from a fixed-size threshold table, which is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.operators.resolve import pick_one, split_list, threshold_lookup

# Substring of the lower-cased facility category -> energy-band category name; first match wins.
CATEGORY_RULES = [
    ("kontor", "Kontorbygning"),
    ("forret", "Forretningsbygning"),
    ("hotell", "Hotellbygning"),
    ("industri", "Lett industribygning, verksted"),
    ("skole", "Skolebygning"),
    ("barne", "Barnehage"),
    ("kultur", "Kulturbygning"),
    ("univ", "Universitets- og høgskolebygning"),
]

# Upper bounds (fossil share of heating, %) of heating classes 1 to 4; above the last is class 5.
HEATING_BOUNDS = [(30.0, "1"), (47.5, "2"), (65.0, "3"), (82.5, "4")]

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def classify(c: Column, rules: list[tuple[str, str]]) -> Column:
    """First rule whose substring occurs in ``c`` gives the label; no match gives NULL."""
    out = None
    for needle, label in rules:
        out = (F.when(c.contains(needle), F.lit(label)) if out is None
               else out.when(c.contains(needle), F.lit(label)))
    return out


def heating_class(share: Column) -> Column:
    out = F.when(share.isNull() | (share == 0), F.lit(None).cast("string"))
    for bound, label in HEATING_BOUNDS:
        out = out.when(share <= bound, F.lit(label))
    return out.otherwise(F.lit("5"))


def energy_rating(facility: DataFrame, bands: DataFrame) -> DataFrame:
    """Energy grade and heating class per facility building.

    Grade: the band of the same scale and category with the lowest upper bound
    at or above the usage, ``G`` when none, NULL for missing or zero usage.
    Buildings with neither usage nor fossil share are dropped.
    """
    rows = facility.filter(F.col("eiendnr").isNotNull()).filter(
        (F.col("energiforbruk") > 0) | (F.col("andelfossilt") > 0)).select(
        "_id", "eiendnr", "energiforbruk", "andelfossilt", "energiskalaid",
        classify(F.lower("bygningskategori"), CATEGORY_RULES).alias("_category"))
    graded = threshold_lookup(rows, bands, "_id",
                              [("energiskalaid", "energiskalaid"), ("_category", "buildingcategoryname")],
                              "energiforbruk", "value", "grade", "_grade", default="G")
    usage = F.col("energiforbruk")
    return graded.select(
        "_id", "eiendnr", usage.alias("energy_usage"),
        F.when(usage.isNull() | (usage == 0), F.lit(None)).otherwise(F.col("_grade")).alias("energy_grade"),
        heating_class(F.col("andelfossilt")).alias("heating_class"),
    )


def area_summary(areas: DataFrame) -> DataFrame:
    """Total, rented and vacant area and vacant market rent per building, in one aggregation."""
    rented = F.col("kontrakt_id") != "-"
    return areas.filter(F.col("bygg_id").isNotNull()).groupBy("bygg_id").agg(
        F.sum("fysisk_areal").alias("total_areal"),
        F.when(F.count_if(rented) == 0, F.lit(0.0))
        .otherwise(F.sum(F.when(rented, F.col("fysisk_areal")))).alias("utleid_areal"),
        F.sum(F.coalesce("ledig_areal", F.lit(0.0))).alias("ledig_areal"),
        F.sum(F.coalesce("markedspris_ledig_areal", F.lit(0.0))).alias("markedspris_ledig"),
        F.count(F.lit(1)).alias("areas"),
    )


def one_building_per_id(buildings: DataFrame) -> DataFrame:
    """ERP buildings, one row per ``bygg_id`` (lowest record id)."""
    return pick_one(buildings, "bygg_id", [F.col("_id")], highest=False)


def vacant_areas(areas: DataFrame, buildings: DataFrame) -> DataFrame:
    """Rentable areas without a contract (``kontrakt_id`` is ``-``), with the building name."""
    names = one_building_per_id(buildings.select("bygg_id", "_id", "bygg_navn")).select("bygg_id", "bygg_navn")
    vacant = areas.filter((F.col("kontrakt_id") == "-") & F.col("bygg_id").isNotNull())
    return vacant.join(names, "bygg_id", "left").select(
        "_id", "bygg_id", "bygg_navn", "leieobjekt_id", "areal_type", "etasje", "fysisk_areal", "ledig_areal",
        "markedspris_ledig_areal", "fra_dato", "til_dato")


def building_property_links(facility: DataFrame, buildings: DataFrame) -> DataFrame:
    """ERP buildings matched to a facility building through its comma-separated property list.

    The list is exploded into an equi-join key (no nested-loop membership
    test); per property id the facility record with the lowest id wins, so
    the join cannot fan out.
    """
    props = facility.select("_id", "byggNavn", F.explode(split_list(F.col("eiendnr"))).alias("eiendom_id"))
    winners = pick_one(props, "eiendom_id", [F.col("_id")], highest=False)
    return buildings.select("bygg_id", "eiendom_id").join(winners, "eiendom_id", "inner").select(
        "bygg_id", "eiendom_id", F.col("_id").alias("facility_id"), "byggNavn")


def building_active_flag(buildings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active on ``as_of``: no end date, or an end date on or after it."""
    return one_building_per_id(buildings.select("bygg_id", "_id", "gyldig_til")).select(
        "bygg_id", "gyldig_til", active_on("gyldig_til", as_of).alias("active"))


def active_on(until: str, as_of: dt.date) -> Column:
    return F.col(until).isNull() | (F.to_date(until) >= F.lit(as_of))


def property_master(buildings: DataFrame, facility: DataFrame, bands: DataFrame, areas: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One master row per ERP building with facility data, energy grade and area figures.

    Every lookup is first reduced to one row per key, so no join fans out.
    """
    b = one_building_per_id(buildings)
    by_number = pick_one(facility.filter(F.col("byggnr").isNotNull()).select(
        F.col("byggnr").alias("bygg_id"), F.col("_id").alias("_by_number")), "bygg_id",
        [F.col("_by_number")], highest=False)
    by_property = building_property_links(facility, buildings).select(
        "bygg_id", F.col("facility_id").alias("_by_property"))
    by_property = pick_one(by_property, "bygg_id", [F.col("_by_property")], highest=False)
    rating = energy_rating(facility, bands).select(
        F.col("_id").alias("facility_id"), "energy_usage", "energy_grade", "heating_class")
    images = facility.select(F.col("_id").alias("facility_id"), F.col("bildearkivLink").alias("image_link"))
    summary = area_summary(areas).select("bygg_id", "total_areal", "utleid_areal", "ledig_areal")
    return (
        b.join(by_number, "bygg_id", "left").join(by_property, "bygg_id", "left")
        .withColumn("facility_id", F.coalesce("_by_number", "_by_property"))
        .join(rating, "facility_id", "left")
        .join(images, "facility_id", "left")
        .join(summary, "bygg_id", "left")
        .select("bygg_id", "bygg_navn", "eiendom_id", "firma_id", "region", "bruksareal", "facility_id",
                "energy_usage", "energy_grade", "heating_class", "image_link", "total_areal", "utleid_areal",
                "ledig_areal", active_on("gyldig_til", as_of).alias("active"), "adresse", "postnummer", "sted",
                "bygg_type", "byggeaar")
    )


PROPERTY_MASTER_COLUMNS = ["bygg_id", "bygg_navn", "eiendom_id", "firma_id", "region", "bruksareal", "facility_id",
                           "energy_usage", "energy_grade", "heating_class", "image_link", "total_areal",
                           "utleid_areal", "ledig_areal", "active"]


def property_feeds(master: DataFrame, facility: DataFrame) -> DataFrame:
    """The property master shaped for each destination, each with its own fallback chain.

    * ``forvalter`` (property management): ERP name, else the facility name;
      floor area from the ERP, else the leased-area total.
    * ``kundeportal`` (customer portal): active buildings only, address with
      post code and place, image link.
    * ``miljoprofil`` (environmental reporting): energy grade and heating
      class, area from the leased-area total, else the ERP floor area.

    Output: ``destination, bygg_id, name, address, area, energy_grade,
    heating_class, image_link, active``.
    """
    fac_names = facility.select(F.col("_id").alias("facility_id"), F.col("byggNavn").alias("_fac_name"),
                                F.col("totAreal").alias("_fac_area"))
    m = master.join(fac_names, "facility_id", "left")
    address = F.concat_ws(" ", F.col("adresse"), F.concat_ws(" ", "postnummer", "sted"))
    base = [F.col("bygg_id")]
    forvalter = m.select(
        F.lit("forvalter").alias("destination"), *base,
        F.coalesce(F.col("bygg_navn"), F.col("_fac_name")).alias("name"),
        F.col("adresse").alias("address"),
        F.coalesce(F.col("bruksareal"), F.col("total_areal"), F.col("_fac_area")).alias("area"),
        "energy_grade", "heating_class", "image_link", "active")
    portal = m.filter(F.col("active")).select(
        F.lit("kundeportal").alias("destination"), *base,
        F.coalesce(F.col("_fac_name"), F.col("bygg_navn")).alias("name"),
        F.nullif(address, F.lit("")).alias("address"),
        F.coalesce(F.col("total_areal"), F.col("bruksareal")).alias("area"),
        "energy_grade", "heating_class", "image_link", "active")
    miljo = m.select(
        F.lit("miljoprofil").alias("destination"), *base,
        F.coalesce(F.col("bygg_navn"), F.col("_fac_name")).alias("name"),
        F.col("adresse").alias("address"),
        F.coalesce(F.col("total_areal"), F.col("bruksareal"), F.col("_fac_area")).alias("area"),
        F.coalesce(F.col("energy_grade"), F.lit("G")).alias("energy_grade"),
        "heating_class", "image_link", "active")
    return forvalter.unionByName(portal).unionByName(miljo)


# Reference SQL (DuckDB) for the results above; the tests compare the jobs with it.

AREA_SUMMARY_SQL = """
SELECT bygg_id,
       sum(fysisk_areal) AS total_areal,
       CASE WHEN count(*) FILTER (WHERE kontrakt_id <> '-') = 0 THEN 0.0
            ELSE sum(fysisk_areal) FILTER (WHERE kontrakt_id <> '-') END AS utleid_areal,
       sum(coalesce(ledig_areal, 0)) AS ledig_areal,
       sum(coalesce(markedspris_ledig_areal, 0)) AS markedspris_ledig,
       count(*) AS areas
FROM lease_areas WHERE bygg_id IS NOT NULL GROUP BY bygg_id
"""

BUILDING_ACTIVE_FLAG_SQL = """
SELECT bygg_id, gyldig_til, (gyldig_til IS NULL OR gyldig_til >= DATE '2025-12-31') AS active
FROM (SELECT *, row_number() OVER (PARTITION BY bygg_id ORDER BY _id) AS rn FROM erp_buildings)
WHERE rn = 1
"""

VACANT_AREAS_SQL = """
WITH b AS (SELECT bygg_id, bygg_navn FROM (
    SELECT bygg_id, bygg_navn, row_number() OVER (PARTITION BY bygg_id ORDER BY _id) AS rn FROM erp_buildings)
    WHERE rn = 1)
SELECT a._id, a.bygg_id, b.bygg_navn, a.leieobjekt_id, a.areal_type, a.etasje, a.fysisk_areal,
       a.ledig_areal, a.markedspris_ledig_areal, a.fra_dato, a.til_dato
FROM lease_areas a LEFT JOIN b ON b.bygg_id = a.bygg_id
WHERE a.kontrakt_id = '-' AND a.bygg_id IS NOT NULL
"""

ENERGY_RATING_SQL = """
WITH f AS (
    SELECT _id, eiendnr, energiforbruk, andelfossilt, energiskalaid,
           CASE WHEN lower(bygningskategori) LIKE '%kontor%' THEN 'Kontorbygning'
                WHEN lower(bygningskategori) LIKE '%forret%' THEN 'Forretningsbygning'
                WHEN lower(bygningskategori) LIKE '%hotell%' THEN 'Hotellbygning'
                WHEN lower(bygningskategori) LIKE '%industri%' THEN 'Lett industribygning, verksted'
                WHEN lower(bygningskategori) LIKE '%skole%' THEN 'Skolebygning'
                WHEN lower(bygningskategori) LIKE '%barne%' THEN 'Barnehage'
                WHEN lower(bygningskategori) LIKE '%kultur%' THEN 'Kulturbygning'
                WHEN lower(bygningskategori) LIKE '%univ%' THEN 'Universitets- og høgskolebygning'
           END AS cat
    FROM facility_buildings
    WHERE eiendnr IS NOT NULL AND (energiforbruk > 0 OR andelfossilt > 0))
SELECT _id, eiendnr, energiforbruk AS energy_usage,
       CASE WHEN energiforbruk IS NULL OR energiforbruk = 0 THEN NULL
            ELSE coalesce((SELECT b.grade FROM energy_bands b
                           WHERE b.energiskalaid = f.energiskalaid AND b.buildingcategoryname = f.cat
                             AND b.value >= f.energiforbruk
                           ORDER BY b.value LIMIT 1), 'G') END AS energy_grade,
       CASE WHEN andelfossilt IS NULL OR andelfossilt = 0 THEN NULL
            WHEN andelfossilt <= 30 THEN '1' WHEN andelfossilt <= 47.5 THEN '2'
            WHEN andelfossilt <= 65 THEN '3' WHEN andelfossilt <= 82.5 THEN '4' ELSE '5' END AS heating_class
FROM f
"""

BUILDING_PROPERTY_LINKS_SQL = """
WITH p AS (
    SELECT _id, byggNavn, trim(x) AS eid
    FROM facility_buildings, unnest(string_split(eiendnr, ',')) AS t(x)),
w AS (SELECT eid, _id AS fid, byggNavn AS navn FROM (
    SELECT eid, _id, byggNavn, row_number() OVER (PARTITION BY eid ORDER BY _id) AS rn FROM p WHERE eid <> '')
    WHERE rn = 1)
SELECT b.bygg_id, b.eiendom_id, w.fid AS facility_id, w.navn AS byggNavn
FROM erp_buildings b JOIN w ON w.eid = b.eiendom_id
"""


CONTRACT_DISCIPLINE = "Kontraktsvedlegg"
# Building types whose contract drawings are published, in the order of their label.
DRAWING_TYPES = ("Handel", "Kontor")


def facility_building_types(master: DataFrame, buildings: DataFrame, facility: DataFrame) -> DataFrame:
    """The ERP buildings that each facility building (``byggNavnId``) stands for, and all their types."""
    linked = (facility.select(F.col("_id").alias("facility_id"), "byggNavnId")
              .join(master.select("facility_id", "bygg_id"), "facility_id"))
    typed = one_building_per_id(buildings.select("bygg_id", "_id", "bygg_type"))
    return linked.join(typed, "bygg_id", "left").groupBy("byggNavnId").agg(
        F.sort_array(F.collect_set("bygg_id")).alias("building_ids"), F.collect_set("bygg_type").alias("types"))


def building_drawings(profiles: DataFrame, facility: DataFrame) -> DataFrame:
    """One row per drawing in the facility system's building profiles."""
    drawn = profiles.filter("kind = 'facility'").select("_id", F.explode("tegninger").alias("d")).join(facility.select("_id", "byggNavnId"), "_id")
    return drawn.select("d.id", F.col("d.Created").alias("created"), F.col("d.Navn").alias("name"), F.col("d.BucketFilnavn").alias("path"),
                        F.col("d.Type").alias("type"), F.col("byggNavnId").alias("facility_building_id"), F.col("d.Fag").alias("discipline"))


def contract_drawings(drawings: DataFrame, types: DataFrame, published: tuple[str, ...] = DRAWING_TYPES) -> DataFrame:
    """Contract drawings of buildings with a ``published`` type, labelled with those types."""
    labelled = types.select(F.col("byggNavnId").alias("facility_building_id"), "building_ids",
                            F.array_join(F.array_intersect(F.lit(list(published)), "types"), ",").alias("building_type"))
    return (drawings.filter(F.col("discipline") == CONTRACT_DISCIPLINE)
            .join(labelled.filter("building_type != ''"), "facility_building_id")
            .select("id", "created", "name", "path", "type", "building_ids", "building_type"))
