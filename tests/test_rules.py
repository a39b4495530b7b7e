"""Single value rules, and reports on made-up rows or against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mergeway import jobs
from mergeway.functions import clean, json
from mergeway.plans import users
from mergeway.sources.legacy import clean_entity_text
from mergeway.sources.polls import trimmed_key


def values(spark, column, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", column("t").alias("v"))
    return [r.v for r in rows.orderBy("i").collect()]


def test_a_body_is_exactly_one_object(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}} ', '"{\\"a\\":1}"']
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', '[1]', '1', '', None, '"{\\"a\\":1} x"', '{"a":1,"a":2}']
    found = values(spark, lambda c: json.parse_object(c).isNotNull(), good + bad)
    assert found == [True] * len(good) + [False] * len(bad)


def test_keys_lose_all_surrounding_white_space(spark):
    assert values(spark, trimmed_key, ["\t K 1 \n", " K", " \t", None]) == ["K 1", "K", None, None]


def test_coded_dates_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
        got = values(spark, lambda c: clean.coded_datetime(c).cast("string"), ["[D:03/31/2024 02:30:00.0]", "[D:13/31/2024 02:30:00.0]"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-31 02:30:00", None]


def test_first_of_repeated_legacy_fields_wins():
    assert clean_entity_text('{"a:x":1,"a:x":2,"b:x":3,"l":[{"c:y":"~f1.5","d:y":0}],"n":"~fNaN"}') == '{"x": 1, "l": [{"y": 1.5}], "n": "NaN"}'


def test_employees_come_before_crm_users(spark, small):
    events = spark.read.parquet(f"{small}/hook_events.parquet")
    crm = users.internal_users(events)
    email = crm.agg(F.min("email")).first()[0]
    staff = spark.createDataFrame([("7", email.upper(), "Made Up"), ("8", "new.person@example.com", "Also Made Up")],
                                  "bruker_id string, epost string, fult_navn string")
    got = {r.email: r.source for r in users.internal_users(events, staff).collect()}
    assert got[email] == got["new.person@example.com"] == "erp" and len(got) == crm.count() + 1


NO_OBJECTION = {"leverandor_id": "1", "navn": "Made Up AS", "adresse": " ", "postnummer": None, "by": "Oslo", "kontakt_tlf": None, "emailAddress": "",
                "orgnr": "1", "classification": None, "blocked": False, "in_liquidation": None, "aktiv": "Ja", "stop": None,
                "engangsleverandor": " ", "sanctioned": None}


def test_receivables(spark, small):
    as_of, rows = dt.date(2025, 12, 31), spark.read.parquet(f"{small}/invoices.parquet").collect()
    want, keys = defaultdict(lambda: defaultdict(Decimal)), defaultdict(set)
    low = lambda r: tuple(x and x.lower() for x in (r.firma_id, r.kunde_nummer, r.faktura_nummer))
    for r in rows:
        if r.kind == "invoice" and r.kunde_nummer is not None and r.sum_utestaaende and (r.fakturadato is None or r.fakturadato.date() <= as_of):
            late = (as_of - r.forfallsdato.date()).days if r.forfallsdato else 0
            part = next(name for name, most in [("not_due", 0), ("days_1_30", 30), ("days_31_60", 60), ("days_61_90", 90), ("days_over_90", 10**9)] if late <= most)
            for name, value in ((part, r.sum_utestaaende), ("outstanding", r.sum_utestaaende), ("open_invoices", 1)):
                want[r.kunde_nummer][name] += value
            keys[r.kunde_nummer].add(low(r))
    sent = Counter(low(r) for r in rows if r.kind == "reminder" and None not in low(r))
    got = jobs.customer_receivables(spark, small).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert r.reminders == sum(sent[k] for k in keys[r.kunde_nummer])
        assert all(r[name] == want[r.kunde_nummer][name] for name in r.__fields__ if name not in ("kunde_nummer", "reminders"))


def test_consumption(spark, small):
    months, years = defaultdict(float), defaultdict(lambda: defaultdict(float))
    names = {("energy", "kWh"): "energy_kwh", ("water", "m3"): "water_m3", ("waste", "kg"): "waste_kg"}
    for r in spark.read.parquet(f"{small}/meter_readings.parquet").collect():
        name = names.get((r.kind, r.unit))
        if name and r.BuildingId is not None and r.Sum is not None:
            years[r.BuildingId, r.Mnd // 100][name] += r.Sum
            if name == "energy_kwh":
                months[r.BuildingId, r.Mnd] += r.Sum
    area = {r.bygg_id: r.bruksareal for r in spark.read.parquet(f"{small}/erp_buildings.parquet").collect()}
    got = jobs.building_consumption(spark, small).collect()
    assert len(got) == len(years) > 0
    for r in got:
        own = years[r.BuildingId, r.year]
        assert all(r[n] == pytest.approx(own[n]) if n in own else r[n] is None for n in names.values())
        size = area.get(r.BuildingId)
        assert r.energy_per_m2 == (pytest.approx(own["energy_kwh"] / size) if size and size > 0 and "energy_kwh" in own else None)
        pairs = [(months[b, m], months[b, m - 100]) for b, m in list(months) if (b, m // 100) == (r.BuildingId, r.year) and (b, m - 100) in months]
        now, then = (sum(p[i] for p in pairs) for i in (0, 1))
        assert r.energy_change == (pytest.approx(100 * (now - then) / then, abs=1e-6) if pairs and then else None)
