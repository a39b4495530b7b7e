"""Energy anomalies and the rent forecast against plain Python over the landed tables and made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from mergeway import jobs
from mergeway.plans.building_reports import energy_anomalies, rent_forecast


def plain_anomalies(readings):
    sums, temperatures = defaultdict(float), defaultdict(list)
    for r in readings:
        if r.kind == "energy" and r.BuildingId is not None and r.Sum is not None:
            if r.unit == "kWh":
                sums[r.BuildingId, r.Mnd] += r.Sum
            elif r.unit == "C":
                temperatures[r.BuildingId, r.Mnd].append(r.Sum)
    buildings = defaultdict(list)
    for building, month in sums.keys() & temperatures.keys():
        buildings[building].append((month, sums[building, month], float(np.mean(temperatures[building, month]))))
    out = {}
    for building, months in buildings.items():
        _, kwh, warmth = map(np.array, zip(*months))
        if len(months) < 12 or np.ptp(warmth) < 1e-9:
            continue
        expected = np.polyval(np.polyfit(warmth, kwh, 1), warmth)
        off = kwh - expected
        limit = max(2 * np.sqrt(np.mean(off ** 2)), 0.01 * abs(kwh.mean()))
        for (month, *_), e, d in zip(months, expected, off):
            out[building, month] = (e, None if abs(d) <= limit else "high" if d > 0 else "low")
    return out


def same_anomalies(result, readings):
    want = plain_anomalies(readings)
    got = {(r.BuildingId, r.Mnd): r for r in result.collect()}
    assert got.keys() == want.keys()
    for key, (expected, anomaly) in want.items():
        assert got[key].expected == pytest.approx(expected, rel=1e-6, abs=1e-6) and got[key].anomaly == anomaly
    return got


def test_energy_of_landed_readings(spark, small):
    readings = spark.read.parquet(f"{small}/meter_readings.parquet").collect()
    got = same_anomalies(jobs.energy_anomalies(spark, small), readings)
    assert {r.anomaly for r in got.values()} >= {None, "high"}


def test_months_that_stand_out(spark):
    def building(name, months, odd=(), warmth=lambda m: float(m)):
        for m in range(1, months + 1):
            yield name, 202400 + m, "energy", "kWh", 1000.0 - 20 * m + (400 if m in odd else 0)
            yield name, 202400 + m, "energy", "C", warmth(m)
    rows = [*building("exact", 12), *building("odd", 12, odd=[6]), *building("short", 11), *building("even", 12, warmth=lambda m: 0.1),
            (None, 202401, "energy", "kWh", 5.0), ("odd", 202413, "energy", "kWh", None), ("odd", 202401, "water", "m3", 9.0)]
    table = spark.createDataFrame(rows, "BuildingId string, Mnd bigint, kind string, unit string, Sum double")
    got = same_anomalies(energy_anomalies(table), table.collect())
    assert {k for k, r in got.items() if r.anomaly} == {("odd", 202406)} and {k[0] for k in got} == {"exact", "odd"}
    assert energy_anomalies(table.limit(0)).count() == 0


def test_rent_of_landed_contracts(spark, small):
    starts = {r._id: r.gyldig_fra for r in spark.read.parquet(f"{small}/contract_lines.parquet").select("_id", "gyldig_fra").collect()}
    lines = [(r.byggnummer, r.kundenummer, r.amount / 12, starts[r._id] or dt.datetime.min, r.gyldig_til or dt.datetime.max)
             for r in jobs.contract_details(spark, small).collect() if r.status_kode == 2]
    months = [dt.datetime(2026 + i // 12, i % 12 + 1, 1) for i in range(61)]
    want = {}
    for month, following in zip(months, months[1:]):
        tenants, expiring = defaultdict(lambda: defaultdict(float)), defaultdict(float)
        for building, tenant, income, start, end in lines:
            if start <= month <= end:
                tenants[building][tenant] += income
                expiring[building] += 0 if following <= end else income
        for building, shares in tenants.items():
            want[building, month.date()] = (sum(shares.values()), expiring[building], len(shares), max(shares.values()))
    got = {(r.byggnummer, r.month): r for r in jobs.rent_forecast(spark, small).collect()}
    assert got and got.keys() == want.keys()
    for key, (income, expiring, tenants, top) in want.items():
        r = got[key]
        assert (r.income, r.expiring, r.tenants) == (pytest.approx(income), pytest.approx(expiring, abs=1e-6), tenants)
        assert r.top_share == (pytest.approx(top / income) if income else None)


def test_no_contracts_give_no_forecast(spark, small):
    lines, contracts = (spark.read.parquet(f"{small}/{t}.parquet").limit(0) for t in ("contract_lines", "lease_contracts"))
    assert rent_forecast(lines, contracts, dt.date(2026, 12, 1), 2).count() == 0
