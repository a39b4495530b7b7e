"""Webhook landing rules on small deliveries built here (all payloads are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from mergeway.plans import entities as E
from mergeway.plans import hooks as H
from mergeway.sources import webhooks as W
from mergeway.sources.tables import SCHEMAS

SECRET = W.DEFAULT_SECRET
T0 = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def events(spark, rows):
    data = [Row(arrival_seq=s, received_at=T0 + dt.timedelta(minutes=s), topic=t, entity_key=k, signature=g,
                payload=p) for s, t, k, g, p in rows]
    return spark.createDataFrame(data, SCHEMAS["hook_events"])


def test_signature_and_parse_rules(spark):
    ev = events(spark, [
        (1, "contact", "1", SECRET, '{"contactId": 1, "nameDepartment": "A"}'),
        (2, "contact", "2", SECRET + " ", '{"contactId": 2}'),             # padded signature
        (3, "contact", "3", None, '{"contactId": 3}'),                     # missing signature
        (4, "contact", "4", SECRET, '{"contactId": 4, "contactId": 5}'),   # repeated key
        (5, "contact", "5", SECRET, '{"contactId": 5, "a": {"b": 1, "b": 2}}'),  # repeated nested key
        (6, "contact", "6", SECRET, '{"contactId": 6'),                     # cut off
        (7, "contact", "7", SECRET, None),                                  # null body
        (8, "company", "c1", SECRET, '"{\\"identifikasjon\\": {\\"orgnr\\": \\"9\\"}}"'),  # encoded twice
        (9, "contact", "9", SECRET, '[1, 2]'),                              # not an object
        (9, "contact", "9", SECRET, '[1, 2]'),                              # identical copy
    ])
    q = {r.arrival_seq: r.reason for r in W.quarantine(ev, SECRET).collect()}
    assert q == {2: "signature", 3: "signature", 4: "parse", 5: "parse", 6: "parse", 7: "parse", 9: "parse"}
    landed = {(r.topic, r.entity_key) for r in W.landing_table(ev, SECRET).collect()}
    assert landed == {("contact", "1"), ("company", "c1")}
    # Accepted and quarantined rows partition the distinct input rows.
    assert len(landed) + len(q) == ev.select("arrival_seq").distinct().count()


def test_latest_delivery_wins_and_tombstones_stay(spark):
    ev = events(spark, [
        (1, "contact", "1", SECRET, '{"contactId": 1, "nameDepartment": "old"}'),
        (3, "contact", "1", SECRET, '{"contactId": 1, "_deleted": true}'),
        (2, "contact", "1", SECRET, '{"contactId": 1, "nameDepartment": "replayed"}'),
        (4, "contact", "2", SECRET, '{"contactId": 2, "nameDepartment": "x", "_deleted": "true"}'),
    ])
    rows = {r.entity_key: r for r in W.landing_table(ev, SECRET).collect()}
    assert rows["1"].arrival_seq == 3 and rows["1"].deleted is True
    assert rows["2"].deleted is False  # only JSON true counts as a tombstone
    assert [r.contactId for r in E.contact_entities(ev).collect()] == [2]


def test_typed_contact_fields(spark):
    body = ('{"contactId": 7, "name": " Keep  Spaces ", "stop": "yes", "registeredDate": "2023-01-02T03:04:05Z",'
            ' "updatedDate": "not a date", "address": {"street": null}, "interests": [{"name": "A", "selected": true},'
            ' {"name": "B", "selected": false}, {"selected": "true"}]}')
    ev = events(spark, [(1, "contact", "7", SECRET, body),
                        (2, "contact", "8", SECRET, '{"contactId": 8.5, "interests": null}')])
    rows = E.contact_entities(ev).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.name == " Keep  Spaces " and r.stop is None and r.street is None
    assert r.registeredDate == dt.datetime(2023, 1, 2, 3, 4, 5) and r.updatedDate is None
    assert r.interests == 1


def test_ticket_case_variants_and_year_one(spark):
    pascal = '{"TicketId": 1, "Title": "P", "ClosedAt": "0001-01-01T00:00:00Z", "TicketMessages": [{}, {}]}'
    camel = '{"ticketId": 2, "title": "c", "person": {"personId": 5}, "ticketMessages": null}'
    ev = events(spark, [(1, "ticket", "1", SECRET, pascal), (2, "ticket", "2", SECRET, camel)])
    rows = {r.ticketId: r for r in E.ticket_entities(ev).collect()}
    assert rows[1].closed_at is None and rows[1].message_count == 2 and rows[1].title == "P"
    assert rows[2].person_id == 5 and rows[2].message_count == 0 and rows[2].title == "c"


def test_company_formats_and_latest_equity_ratio(spark):
    new = ('{"companyInformation": {"identifiers": {"registrationNumber": "1", "dunsNumber": "3"}},'
           ' "finance": {"financialStatements": {"keyFigures": [{"equityAssetsRatio": 1.5, "closingPeriod": {"year": 2020}},'
           ' {"equityAssetsRatio": null, "closingPeriod": {"year": 2023}}, {"equityAssetsRatio": -2.0, "closingPeriod": {"year": 2021}}]}}}')
    old = '{"identifikasjon": {"orgnr": "2", "dunsnr": "4"}, "rating": {"rating1": "A", "limit": 100}}'
    ev = events(spark, [(1, "company", "n", SECRET, new), (2, "company", "o", SECRET, old)])
    rows = {r.company_id: r for r in E.company_registry(ev).collect()}
    assert rows["n"].format == "new" and rows["n"].equity_ratio == -2.0 and rows["n"].closing_year == 2021
    assert rows["o"].format == "old" and rows["o"].credit_limit == 100 and rows["o"].rating == "A"


def test_payload_field_types_first_non_null_value(spark):
    ev = events(spark, [
        (1, "sale", "1", SECRET, '{"saleId": 1, "amount": null, "note": null}'),
        (1, "sale", "1", SECRET, '{"saleId": 1, "amount": null, "note": null}'),   # a repeated delivery
        (2, "sale", "2", SECRET, '{"saleId": 2.0, "amount": 10, "flag": true}'),
        (3, "sale", "3", SECRET, '{"saleId": 3, "amount": 1.5, "items": []}'),
    ])
    got = {(r.field): (r.json_type, r.seen) for r in H.payload_field_types(ev).collect()}
    assert got["saleId"] == ("bigint", 3)
    assert got["amount"] == ("bigint", 3)
    assert got["note"] == ("string", 1)
    assert got["flag"] == ("boolean", 1) and got["items"] == ("array", 1)


def test_message_routing(spark):
    ev = events(spark, [
        (1, "contact", "1", None, '{"contactId": 11}'),
        (1, "contact", "1", None, '{"contactId": 11}'),   # a repeated delivery
        (2, "contact", "2", None, '{"ContactId": 12, "_deleted": true}'),
        (3, "contact", "3", None, '{"payload": {"contactId": 13}}'),
        (4, "contact", "4", None, '{"name": "no id"}'),
        (5, "contact", "5", None, '{"id": ""}'),
        (6, "contact", "6", None, 'cut {'),
    ])
    got = {r.arrival_seq: (r.msg_id, r.status) for r in H.message_routing(ev).collect()}
    assert got == {1: ("11", "routed"), 2: ("12", "tombstone"), 3: ("13", "routed"),
                   4: (None, "dead_letter"), 5: ("", "dead_letter"), 6: (None, "dead_letter")}
