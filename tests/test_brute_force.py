"""Webhook landing and typed views compared with a plain-Python version of the same rules, on sf0.01."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from mergeway import jobs

SECRET = "whk-7f3a9c21"


class Duplicate(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def parse_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dupes)
    except ValueError:
        return None
    if isinstance(v, str):
        try:
            v = json.loads(v, object_pairs_hook=_no_dupes)
        except ValueError:
            return None
    return v if isinstance(v, dict) else None


def load(folder):
    rows = pq.read_table(f"{folder}/hook_events.parquet").to_pylist()
    distinct = {}
    for r in rows:
        distinct[r["arrival_seq"]] = r
    return list(distinct.values())


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hooks(folder):
    return load(folder)


def brute_landing(rows):
    best = {}
    for r in rows:
        if r["signature"] != SECRET:
            continue
        v = parse_object(r["payload"])
        if v is None:
            continue
        k = (r["topic"], r["entity_key"])
        if k not in best or r["arrival_seq"] > best[k][0]["arrival_seq"]:
            best[k] = (r, v)
    return best


def test_landing_and_quarantine_match_brute_force(spark, folder, hooks):
    best = brute_landing(hooks)
    got = {(r.topic, r.entity_key): r for r in jobs.webhook_landing_batch(spark, folder).collect()}
    assert set(got) == set(best)
    for k, (r, v) in best.items():
        assert got[k].arrival_seq == r["arrival_seq"]
        assert json.loads(got[k].payload) == v
        assert got[k].deleted == (v.get("_deleted") is True)
    want_q = {}
    for r in hooks:
        if r["signature"] != SECRET:
            want_q[r["arrival_seq"]] = "signature"
        elif parse_object(r["payload"]) is None:
            want_q[r["arrival_seq"]] = "parse"
    got_q = {r.arrival_seq: r.reason for r in jobs.webhook_quarantine(spark, folder).collect()}
    assert got_q == want_q


def _int(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float) and x.is_integer():
        return int(x)
    return None


def _text(x):
    if x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def _path(v, *keys):
    for k in keys:
        if not isinstance(v, dict) or k not in v:
            return None
        v = v[k]
    return v


def _instant(x):
    if not isinstance(x, str):
        return None
    try:
        t = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_contact_entities_match_brute_force(spark, folder, hooks):
    want = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "contact" or v.get("_deleted") is True:
            continue
        cid = _int(v.get("contactId"))
        if cid is None:
            continue
        interests = v.get("interests")
        n = sum(1 for i in interests if isinstance(i, dict) and i.get("selected") is True) \
            if isinstance(interests, list) else 0
        want[key] = (cid, _text(v.get("name")), _text(v.get("number")), _text(v.get("orgnr")),
                     _text(_path(v, "address", "street", "formatted")),
                     v.get("stop") if isinstance(v.get("stop"), bool) else None,
                     _instant(v.get("updatedDate")), n)
    got = sorted((r.contactId, r.name, r.number, r.orgnr, r.street, r.stop, r.updatedDate, r.interests)
                 for r in jobs.contact_entities(spark, folder).collect())
    assert got == sorted(want.values())


def test_ticket_entities_match_brute_force(spark, folder, hooks):
    def pc(v, *keys):
        x = _path(v, *keys)
        if x is None:
            x = _path(v, *[k[:1].lower() + k[1:] for k in keys])
        return x

    want = []
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "ticket" or v.get("_deleted") is True:
            continue
        tid = _int(pc(v, "TicketId"))
        if tid is None:
            continue
        closed = _instant(pc(v, "ClosedAt"))
        if closed is not None and closed.year == 1:
            closed = None
        msgs = pc(v, "TicketMessages")
        want.append((tid, _text(pc(v, "Title")), closed, _int(pc(v, "Person", "PersonId")),
                     _int(pc(v, "Category", "TicketCategoryId")), len(msgs) if isinstance(msgs, list) else 0))
    got = sorted((r.ticketId, r.title, r.closed_at, r.person_id, r.category_id, r.message_count)
                 for r in jobs.ticket_entities(spark, folder).collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _blank_to_none(x):
    return x if isinstance(x, str) and x.strip() != "" else (None if isinstance(x, str) or x is None else x)


def test_customer_master_matches_brute_force(spark, folder, hooks):
    erp_rows = pq.read_table(f"{folder}/erp_customers.parquet").to_pylist()
    latest = max(r["polled_at"] for r in erp_rows)
    erp, erp_variants = {}, {}
    for r in erp_rows:
        k = r["kundenummer"]
        if r["polled_at"] != latest or k is None or k.strip() == "":
            continue
        erp_variants.setdefault(k, set()).add((r["navn"], r["kontakt_epost"], r["mva_nummer"]))
        erp[k] = r
    ambiguous = {k for k, v in erp_variants.items() if len(v) > 1}

    def usable(cid, dept):
        return cid is not None and cid > 0 and isinstance(dept, str) and dept.strip() != ""

    pushed = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "contact" or v.get("_deleted") is True:
            continue
        cid = _int(v.get("contactId"))
        if not usable(cid, _text(v.get("nameDepartment"))):
            continue
        if cid not in pushed or r["arrival_seq"] > pushed[cid][0]:
            pushed[cid] = (r["arrival_seq"], v)
    polled = {}
    for r in pq.read_table(f"{folder}/crm_contacts.parquet").to_pylist():
        if not usable(r["contactId"], r["nameDepartment"]):
            continue
        cur = polled.get(r["contactId"])
        if cur is None or (r["updatedDate"], r["_id"]) > (cur["updatedDate"], cur["_id"]):
            polled[r["contactId"]] = r

    def utc(t):
        return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    want, linked = [], set()
    for cid in set(pushed) | set(polled):
        p = pushed.get(cid, (None, {}))[1]
        q = polled.get(cid, {})

        def pick(name, p=p, q=q):
            return _blank_to_none(_text(p.get(name))) or _blank_to_none(q.get(name))

        number, dept, orgnr, category = pick("number"), pick("nameDepartment"), pick("orgnr"), pick("category")
        updated = _instant(p.get("updatedDate")) or utc(q.get("updatedDate"))
        email = _text(p.get("emailAddress"))
        e = erp.get(number) if number is not None else None
        if number is not None:
            linked.add(number)
        if e is not None and number in ambiguous:
            continue
        want.append((cid, e["kundenummer"] if e else number, (e["navn"] if e and e["navn"] is not None else dept),
                     dept, orgnr, category, e["kontakt_epost"] if e and e["kontakt_epost"] is not None else email,
                     e["mva_nummer"] if e and e["mva_nummer"] is not None else orgnr, updated,
                     "both" if e else "crm"))
    for k, e in erp.items():
        if k not in linked and k not in ambiguous:
            want.append((None, k, e["navn"], None, None, None, e["kontakt_epost"], e["mva_nummer"], None, "erp"))
    got = [tuple(r) for r in jobs.customer_master(spark, folder).collect()
           if r.kundenummer not in ambiguous]
    got = [g[:8] + (g[8].replace(tzinfo=None) if g[8] else None,) + g[9:] for g in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _user_master_rows(hooks):
    users = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "user" or v.get("_deleted") is True:
            continue
        pid = _int(v.get("personId"))
        if pid is None:
            continue
        if pid not in users or r["arrival_seq"] > users[pid][0]:
            users[pid] = (r["arrival_seq"], v)
    out = {}
    for pid, (_, v) in users.items():
        cid = _int(v.get("contactId"))
        ids = v.get("personInterestIds")
        ids = sorted({_int(x) for x in ids if _int(x) is not None}) if isinstance(ids, list) else []
        out[pid] = (pid, None if cid == 0 else cid, _blank_to_none(_text(v.get("email"))),
                    _blank_to_none(_text(v.get("fullName"))), _blank_to_none(_text(v.get("mobilePhone"))),
                    ",".join(map(str, ids)) if ids else None,
                    v.get("retired") if isinstance(v.get("retired"), bool) else None,
                    v.get("deleted") if isinstance(v.get("deleted"), bool) else None)
    return out


def test_user_master_and_portal_users_match_brute_force(spark, folder, hooks):
    users = _user_master_rows(hooks)
    got = sorted((tuple(r) for r in jobs.user_master(spark, folder).collect()), key=repr)
    assert got == sorted(users.values(), key=repr)
    by_email = {}
    for pid, cid, email, *_rest, retired, deleted in users.values():
        if email is None:
            continue
        k = email.strip().lower()
        if not _like_email(k):
            continue
        by_email.setdefault(k, []).append((pid, cid, retired is not True and deleted is not True))
    want = []
    for k, rows in by_email.items():
        active = sorted(r for r in rows if r[2])
        survivor = active[0] if active else sorted(rows)[0]
        want.append((k, survivor[0], survivor[1], not active, len({r[0] for r in rows})))
    got = sorted((tuple(r) for r in jobs.portal_users(spark, folder).collect()), key=repr)
    assert got == sorted(want, key=repr)


def _like_email(s):
    """SQL ``s LIKE '%@%.%'``: an '@' followed later by a '.'."""
    i = s.find("@")
    return i >= 0 and "." in s[i + 1:] and "/" not in s


def test_ticket_messages_match_brute_force(spark, folder, hooks):
    def pc(v, *keys):
        x = _path(v, *keys)
        if x is None:
            x = _path(v, *[k[:1].lower() + k[1:] for k in keys])
        return x

    landed = brute_landing(hooks)
    embedded = {}
    for (topic, key), (r, v) in landed.items():
        if topic != "ticket" or v.get("_deleted") is True:
            continue
        tid = _int(pc(v, "TicketId"))
        msgs = pc(v, "TicketMessages")
        if tid is None or not isinstance(msgs, list):
            continue
        for m in msgs:
            mid = _int(pc(m, "EjMessageId")) if isinstance(m, dict) else None
            if mid is None:
                continue
            embedded.setdefault(mid, []).append(_text(pc(m, "Slevel")))
    want = {}
    for mid, levels in embedded.items():
        level = "Internal" if "Internal" in levels else None
        want[mid] = ("embedded", level, False)
    updates = {}
    for (topic, key), (r, v) in landed.items():
        if topic != "ticketmessage":
            continue
        mid = _int(pc(v, "EjMessageId"))
        if mid is None or mid in embedded:
            continue
        if mid not in updates or r["arrival_seq"] > updates[mid][0]:
            updates[mid] = (r["arrival_seq"], v)
    for mid, (_, v) in updates.items():
        want[mid] = ("update", _text(pc(v, "Slevel")), v.get("_deleted") is True)
    got = {r.message_id: r for r in jobs.ticket_messages(spark, folder).collect()}
    assert set(got) == set(want)
    for mid, (source, level, deleted) in want.items():
        assert got[mid].source == source and got[mid].deleted == deleted
        if level == "Internal" or source == "update":
            assert got[mid].slevel == level
        assert got[mid].visible == (got[mid].slevel == "External")


def test_envelope_parties_match_brute_force(spark, folder, hooks):
    import hashlib

    owners, recipients = set(), {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "envelope" or v.get("_deleted") is True:
            continue
        created = _instant(v.get("created"))
        for o in v.get("owners") if isinstance(v.get("owners"), list) else []:
            email = _text(o.get("email")) if isinstance(o, dict) else None
            if not email:
                continue
            e = email.lower()
            pid = hashlib.md5(f"{e}_{key}_o".encode()).hexdigest()
            owners.add((pid, "owner", key, e, _text(o.get("givenName")), _text(o.get("familyName")), created))
        for p in v.get("recipients") if isinstance(v.get("recipients"), list) else []:
            email = _text(p.get("email")) if isinstance(p, dict) else None
            if not email:
                continue
            k = (email.lower(), key)
            uid = _text(p.get("uid"))
            cur = recipients.get(k)
            if cur is None or (uid is not None and (cur[0] is None or uid < cur[0])):
                recipients[k] = (uid, p, created)
    want = set(owners)
    for (e, key), (uid, p, created) in recipients.items():
        want.add((uid.rsplit("/", 1)[-1] if uid else None, "recipient", key, e, _text(p.get("givenName")),
                  _text(p.get("familyName")), created))
    got = {tuple(r) for r in jobs.envelope_parties(spark, folder).collect()}
    assert got == want


def test_change_compaction_matches_brute_force(spark, folder, hooks):
    groups = {}
    for r in hooks:
        if r["signature"] != SECRET:
            continue
        v = parse_object(r["payload"])
        if v is None:
            continue
        month = r["received_at"].astimezone(dt.timezone.utc).strftime("%Y-%m")
        k = (month, r["topic"], r["entity_key"])
        g = groups.setdefault(k, [None, None, 0])
        g[2] += 1
        if g[0] is None or r["arrival_seq"] > g[0]:
            g[0], g[1] = r["arrival_seq"], v
    want = {k + (g[0], "delete" if g[1].get("_deleted") is True else "upsert", g[2]) for k, g in groups.items()}
    got = {tuple(r) for r in jobs.change_compaction(spark, folder).collect()}
    assert got == want


def _json_type(x):
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "bigint"
    if isinstance(x, float):
        return "double"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    if isinstance(x, list):
        return "array"
    return None


def test_payload_field_types_match_brute_force(spark, folder, hooks):
    first, seen = {}, {}
    for r in sorted(hooks, key=lambda r: r["arrival_seq"]):
        if r["signature"] != SECRET:
            continue
        v = parse_object(r["payload"])
        if v is None:
            continue
        for field, value in v.items():
            k = (r["topic"], field)
            seen[k] = seen.get(k, 0) + 1
            if k not in first and value is not None:
                first[k] = _json_type(value)
    want = {k + (first.get(k, "string"), n) for k, n in seen.items()}
    got = {tuple(r) for r in jobs.payload_field_types(spark, folder).collect()}
    assert got == want


def test_custom_fields_and_cleanup_match_brute_force(spark, folder, hooks):
    import re

    contacts = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "contact" or v.get("_deleted") is True:
            continue
        cid = _int(v.get("contactId"))
        if cid is None or cid <= 0:
            continue
        if cid not in contacts or r["arrival_seq"] > contacts[cid][0]:
            contacts[cid] = (r["arrival_seq"], v)

    def field(udf, n):
        if not isinstance(udf, dict):
            return None
        for k in (f"superOffice:{n}", f"SuperOffice:{n}", n):
            t = _text(udf.get(k))
            if t is not None:
                return t
        return None

    want_fields, want_ids = set(), set()
    for cid, (_, v) in contacts.items():
        udf = v.get("userDefinedFields")
        f = {n: field(udf, n) for n in ("15", "16", "16:DisplayText", "18", "19")}
        want_fields.add((cid, f["15"], f["16"], f["16:DisplayText"], f["18"], f["19"]))
        orgnr = _text(v.get("orgnr"))
        clean = re.sub(r" |-|MVA", "", orgnr) if orgnr is not None else None
        clean = clean or None
        digits = re.sub(r"[^0-9]", "", f["15"]) if f["15"] is not None else None
        vendor_no = digits if digits not in (None, "", "0") else None
        m = re.fullmatch(r"\[I:([0-9]+)\]", f["16"] or "")
        code = m.group(1) if m and int(m.group(1)) != 0 else None
        want_ids.add((cid, clean, vendor_no, code, clean if clean is not None else f"uuid-{cid}"))
    assert {tuple(r) for r in jobs.custom_field_values(spark, folder).collect()} == want_fields
    assert {tuple(r) for r in jobs.identifier_cleanup(spark, folder).collect()} == want_ids


def test_signed_documents_match_brute_force(spark, folder, hooks):
    landed = brute_landing(hooks)
    envelopes = {key: v for (topic, key), (r, v) in landed.items()
                 if topic == "envelope" and v.get("_deleted") is not True}
    want = set()
    docs = {}
    for (topic, key), (r, v) in landed.items():
        if topic != "document" or v.get("_deleted") is True:
            continue
        did = _int(v.get("documentId"))
        if did is None:
            continue
        docs[key] = (did, v)
    for key, (did, v) in docs.items():
        env_ref = _text(_path(v, "customFields", "EnvelopeId"))
        doc_ref = _text(_path(v, "customFields", "DocumentId"))
        doc_key = f"{env_ref}/{doc_ref}" if env_ref and doc_ref else None
        env = envelopes.get(env_ref) if env_ref is not None else None
        completed = env.get("completed") if env is not None and isinstance(env.get("completed"), bool) else None
        element = None
        if env is not None and isinstance(env.get("documents"), list):
            for d in env["documents"]:
                if isinstance(d, dict) and _text(d.get("uid")) == doc_ref:
                    element = d
                    break
        sigs = element.get("signatures") if isinstance(element, dict) else None
        sigs = sigs if isinstance(sigs, list) else []
        times = [t for t in (_instant(s.get("date")) if isinstance(s, dict) else None for s in sigs) if t]
        want.add((did, _text(_path(v, "documentTemplate", "name")), _int(_path(v, "contact", "contactId")), doc_key,
                  completed, len(sigs), max(times) if times else None))
    got = {tuple(r) for r in jobs.signed_documents(spark, folder).collect()}
    assert got == want


def _num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def test_company_and_sanction_records_match_brute_force(spark, folder, hooks):
    want_c, want_s = set(), set()
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic == "company":
            old = v.get("identifikasjon") is not None
            ident = _path(v, "companyInformation", "identifiers") or {}
            figs = _path(v, "finance", "financialStatements", "keyFigures")
            best = None
            if isinstance(figs, list):
                for e in figs:
                    if not isinstance(e, dict) or _num(e.get("equityAssetsRatio")) is None:
                        continue
                    cand = (_int(_path(e, "closingPeriod", "year")), _num(e.get("equityAssetsRatio")))
                    if best is None or (cand[0] is not None and (best[0] is None or cand > best)) \
                            or (cand[0] == best[0] and cand[1] > best[1]):
                        best = cand
            want_c.add((key, "old" if old else "new",
                        _text(_path(v, "identifikasjon", "orgnr")) or _text(ident.get("registrationNumber")),
                        _text(_path(v, "identifikasjon", "dunsnr")) or _text(ident.get("dunsNumber")),
                        _text(ident.get("vatNumber")), _text(_path(v, "navnAdresse", "navn")),
                        _text(_path(v, "rating", "rating1")) or
                        _text(_path(v, "risk", "creditRatings", "currentCreditRating", "code")),
                        _int(_path(v, "rating", "limit")),
                        best[1] if best else None, best[0] if best else None))
        elif topic == "sanction":
            reg = _text(_path(v, "companyInput", "regNo"))
            digits = "".join(c for c in reg if c.isdigit()) if reg is not None else None
            flag = _path(v, "screeningSummary", "obmsSummary", "withSanctionMatches")
            want_s.add((key, _text(_path(v, "companyInput", "name")), reg, digits or None,
                        _text(_path(v, "verifiedCompany", "dunsNo")),
                        _int(_path(v, "screeningSummary", "noOfSanctionMatches")),
                        flag if isinstance(flag, bool) else None))
    assert {tuple(r) for r in jobs.company_registry(spark, folder).collect()} == want_c
    assert {tuple(r) for r in jobs.sanction_screenings(spark, folder).collect()} == want_s


def test_envelopes_match_brute_force(spark, folder, hooks):
    want = set()
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "envelope" or v.get("_deleted") is True:
            continue

        def count(name, v=v):
            x = v.get(name)
            return len(x) if isinstance(x, list) else 0

        docs = v.get("documents") if isinstance(v.get("documents"), list) else []
        sigs = [s for d in docs if isinstance(d, dict) and isinstance(d.get("signatures"), list)
                for s in d["signatures"]]
        times = [t for t in (_instant(s.get("date")) if isinstance(s, dict) else None for s in sigs) if t]
        completed = v.get("completed") if isinstance(v.get("completed"), bool) else None
        want.add((key, completed, _instant(v.get("created")), _instant(v.get("modified")),
                  _text(_path(v, "sender", "email")), count("owners"), count("recipients"), count("documents"),
                  len(sigs), max(times) if times else None))
    assert {tuple(r) for r in jobs.envelope_entities(spark, folder).collect()} == want


def test_payload_conform_matches_brute_force(spark, folder, hooks):
    declared = [("saleid", "bigint"), ("heading", "string"), ("contactid", "bigint"), ("projectid", "bigint"),
                ("amount", "double"), ("status", "string")]
    want = set()
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "sale":
            continue
        # the body text keeps key order; the first case-insensitive match wins
        text = r["payload"]
        ordered = json.loads(text, object_pairs_hook=lambda p: p)
        if isinstance(ordered, str):
            ordered = json.loads(ordered, object_pairs_hook=lambda p: p)
        values, hit = [], False
        for name, t in declared:
            match = next(((k, val) for k, val in ordered if k.lower() == name), None)
            hit = hit or match is not None
            val = match[1] if match else None
            if isinstance(val, list) and val and isinstance(val[0], tuple):
                val = dict(val)
            if t == "bigint":
                values.append(_int(val))
            elif t == "double":
                values.append(_num(val))
            else:
                values.append(val if isinstance(val, str) else None)
        if hit:
            want.add((key, *values))
    assert {tuple(r) for r in jobs.payload_conform(spark, folder).collect()} == want


def test_attachments_and_projects_match_brute_force(spark, folder, hooks):
    import decimal

    def pc(v, *keys):
        x = _path(v, *keys)
        if x is None:
            x = _path(v, *[k[:1].lower() + k[1:] for k in keys])
        return x

    landed = brute_landing(hooks)
    best = {}
    for (topic, key), (r, v) in landed.items():
        if topic != "ticket" or v.get("_deleted") is True or _int(pc(v, "TicketId")) is None:
            continue
        msgs = pc(v, "TicketMessages")
        for m in msgs if isinstance(msgs, list) else []:
            mid = _int(pc(m, "EjMessageId")) if isinstance(m, dict) else None
            atts = pc(m, "Attachments") if mid is not None else None
            for a in atts if isinstance(atts, list) else []:
                aid = _int(pc(a, "AttachmentId")) if isinstance(a, dict) else None
                if aid is None:
                    continue
                size = _num(pc(a, "AttSize"))
                if size is not None:
                    size = int(decimal.Decimal(str(size)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
                row = (aid, mid, _int(pc(v, "TicketId")), _text(pc(a, "Name")), _text(pc(a, "ContentType")), size)
                if aid not in best or (mid, row[2]) < (best[aid][1], best[aid][2]):
                    best[aid] = row
    assert {tuple(r) for r in jobs.ticket_attachments(spark, folder).collect()} == set(best.values())

    buildings = {}
    for b in pq.read_table(f"{folder}/erp_buildings.parquet").to_pylist():
        if b["bygg_id"] not in buildings or b["_id"] < buildings[b["bygg_id"]]["_id"]:
            buildings[b["bygg_id"]] = b
    projects = {}
    for (topic, key), (r, v) in landed.items():
        if topic != "project" or v.get("_deleted") is True:
            continue
        pid = _int(v.get("projectId"))
        if pid is not None and (pid not in projects or r["arrival_seq"] > projects[pid][0]):
            projects[pid] = (r["arrival_seq"], v)
    want = set()
    for pid, (_, v) in projects.items():
        name = _text(v.get("name"))
        prefix = name.strip()[:6] if name is not None and len(name.strip()) >= 6 else None
        b = buildings.get(prefix)
        completed = v.get("completed") if isinstance(v.get("completed"), bool) else None
        want.add((pid, name, _text(v.get("number")), _text(v.get("type")), completed, _instant(v.get("updatedDate")),
                  b["bygg_id"] if b else None, b["firma_id"] if b else None))
    assert {tuple(r) for r in jobs.project_master(spark, folder).collect()} == want


def _strip_astral(s):
    return "".join(c for c in s if ord(c) <= 0xFFFF)


def test_customer_feeds_match_brute_force(spark, folder, hooks):
    master = [r.asDict() for r in jobs.customer_master(spark, folder).collect()]
    best = {}
    for m in master:
        cat = m["category"]
        if m["kundenummer"] is None or (cat is not None and cat.lower().startswith("utgått")):
            continue
        k = m["kundenummer"]
        rank = (m["contactId"] is not None, m["contactId"] or 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, m)
    want = set()
    for k, (_, m) in best.items():
        email = m["kontakt_epost"].strip().lower() if m["kontakt_epost"] is not None else None
        if email is not None and not _like_email(email):
            email = None
        navn = _strip_astral(m["navn"])[:100] if m["navn"] is not None else None
        want.add((k, m["contactId"], navn, m["orgnr"], email, m["mva_nummer"],
                  m["updatedDate"]))
    assert {tuple(r) for r in jobs.customer_feed(spark, folder).collect()} == want

    by_org = {}
    for m in master:
        if m["contactId"] is None or m["orgnr"] is None or m["orgnr"].strip() == "":
            continue
        k = "".join(m["orgnr"].split())
        if k not in by_org or m["contactId"] > by_org[k]["contactId"]:
            by_org[k] = m
    want_org = {(k, m["contactId"], m["kundenummer"], m["navn"], m["updatedDate"]) for k, m in by_org.items()}
    assert {tuple(r) for r in jobs.customer_orgnr_feed(spark, folder).collect()} == want_org


def test_customer_with_users_matches_brute_force(spark, folder, hooks):
    feed = {r.kundenummer: r.navn for r in jobs.customer_feed(spark, folder).collect()}
    links = [r.asDict() for r in jobs.portal_user_customers(spark, folder).collect()]
    per = {}
    for l in links:
        per.setdefault(l["kundenummer"], []).append((l["personId"], l["email_key"]))
    want = set()
    for k, navn in feed.items():
        users = sorted(set(per.get(k, [])))
        ids = sorted({u[0] for u in users})
        want.add((k, navn, len(ids), tuple(ids), users[0][1] if users else None))
    got = {(r.kundenummer, r.navn, r.user_count, tuple(r.user_ids), r.first_email)
           for r in jobs.customer_with_users(spark, folder).collect()}
    assert got == want


def _minus_months(t, n):
    import calendar

    month = t.month - 1 - n
    year = t.year + month // 12
    month = month % 12 + 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def test_contract_details_match_brute_force(spark, folder):
    import re

    contracts = {}
    for c in pq.read_table(f"{folder}/lease_contracts.parquet").to_pylist():
        k = c["_id"].lower()
        if k not in contracts or c["_id"] < contracts[k]["_id"]:
            contracts[k] = c

    def utc(t):
        return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    want = set()
    for line in pq.read_table(f"{folder}/contract_lines.parquet").to_pylist():
        if line["unik_id"] is None or line["kontrakt_nummer"] is None or line["firma"] is None:
            continue
        c = contracts.get(f"{line['kontrakt_nummer']}.{line['firma']}".lower())
        if c is None or c["kundenummer"] is None or line["leie_kost_gruppe_id"] == 2:
            continue

        def deadline(notice, first):
            first = utc(line[first])
            if c["byggnummer"].startswith("D"):
                return first
            if line["status_kode"] != 2 or line["leie_art_gruppe_n1"] != "Leie":
                return None
            if line["lopende"] is not None and line["lopende"].lower() == "ja":
                return None
            text = line[notice]
            if text is None or text == "":
                return first
            if not re.fullmatch(r"\s*-?[0-9]+\s*", text) or line["gyldig_til"] is None:
                return None
            return _minus_months(line["gyldig_til"], int(text.strip()))

        want.add((line["_id"], f"{line['kontrakt_nummer']}.{line['firma'].upper()}", c["kundenummer"],
                  c["byggnummer"], line["aarlig_beloep"] if line["aarlig_beloep"] is not None else 0.0,
                  line["areal"] if line["areal"] is not None else 0.0, line["status_kode"], line["gyldig_til"],
                  deadline("frist_oppsigelse_leietaker", "FirstPossibleTerminationDate"),
                  deadline("frist_oppsigelse_utleier", "FirstPossibleTerminationDateLessor")))
    got = {tuple(r) for r in jobs.contract_details(spark, folder).collect()}
    assert got == want


def test_sale_master_matches_brute_force(spark, folder, hooks):
    master = [r.asDict() for r in jobs.customer_master(spark, folder).collect()]
    numbers = {}
    for m in master:
        if m["contactId"] is not None and m["kundenummer"] is not None:
            numbers.setdefault(m["contactId"], set()).add(m["kundenummer"])
    projects = {r.projectId: r.name for r in jobs.project_master(spark, folder).collect()}
    sales = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "sale":
            continue
        sid = _int(v.get("saleId"))
        if sid is not None and (sid not in sales or r["arrival_seq"] > sales[sid][0]):
            sales[sid] = (r["arrival_seq"], v)
    want = set()
    for sid, (_, v) in sales.items():
        cid, pid = _int(v.get("contactId")), _int(v.get("projectId"))
        cid = None if cid == 0 else cid
        pid = None if pid == 0 else pid
        nums = numbers.get(cid, set())
        want.add((sid, _text(v.get("heading")), _text(v.get("status")), _num(v.get("amount")),
                  _instant(v.get("saleDate")), cid, pid, projects.get(pid),
                  next(iter(nums)) if len(nums) == 1 else None))
    assert {tuple(r) for r in jobs.sale_master(spark, folder).collect()} == want


def _custom_contacts(hooks):
    import re

    contacts = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic != "contact" or v.get("_deleted") is True:
            continue
        cid = _int(v.get("contactId"))
        if cid is None or cid <= 0:
            continue
        if cid not in contacts or r["arrival_seq"] > contacts[cid][0]:
            contacts[cid] = (r["arrival_seq"], v)
    out = {}
    for cid, (_, v) in contacts.items():
        udf = v.get("userDefinedFields")

        def field(n, udf=udf):
            if not isinstance(udf, dict):
                return None
            for k in (f"superOffice:{n}", f"SuperOffice:{n}", n):
                t = _text(udf.get(k))
                if t is not None:
                    return t
            return None

        orgnr = _text(v.get("orgnr"))
        clean = (re.sub(r" |-|MVA", "", orgnr) or None) if orgnr is not None else None
        f15, f16, f16t = field("15"), field("16"), field("16:DisplayText")
        digits = re.sub(r"[^0-9]", "", f15) if f15 is not None else None
        m = re.match(r'^[^\W\d_]{2}:"([^"]*)', f16t) if f16t is not None else None
        label = (m.group(1) if m else f16t) if f16t is not None else None
        out[cid] = dict(orgnr=orgnr, clean=clean, f16=f16, f16t=f16t, label=label or None,
                        vendor_no=digits if digits not in (None, "", "0") else None,
                        stop=v.get("stop") if isinstance(v.get("stop"), bool) else None,
                        email=_text(v.get("emailAddress")), f18=field("18"), f19=field("19"))
    return out


def test_vendor_master_and_match_match_brute_force(spark, folder, hooks):
    import re

    contacts = _custom_contacts(hooks)
    vendors = pq.read_table(f"{folder}/vendor_accounts.parquet").to_pylist()
    best = {}
    for cid, c in contacts.items():
        is_vendor = c["vendor_no"] is not None or (c["f16"] is not None and c["f16"] != "[I:0]" and c["orgnr"])
        if is_vendor and c["vendor_no"] is not None:
            if c["vendor_no"] not in best or cid > best[c["vendor_no"]][0]:
                best[c["vendor_no"]] = (cid, c)
    want = set()
    for v in vendors:
        cid, c = best.get(v["leverandor_id"], (None, None))
        org = v["organisasjonsnummer"]
        org = (re.sub(r" |-|MVA", "", org) or None) if org is not None else None
        want.add((v["leverandor_id"], v["navn"], v["by"], org or (c["clean"] if c else None), v["aktiv"],
                  v["engangsleverandor"], (v["leverandorsperre"] or 0) == 1, cid, c["label"] if c else None,
                  c["stop"] if c else None, c["email"] if c else None))
    assert {tuple(r) for r in jobs.vendor_master(spark, folder).collect()} == want

    holders = {}
    for cid, c in contacts.items():
        if c["clean"] is not None:
            holders.setdefault(c["clean"], set()).add(cid)
    want_m = set()
    for v in vendors:
        org = v["organisasjonsnummer"]
        org = (re.sub(r" |-|MVA", "", org) or None) if org is not None else None
        if org is not None and len(holders.get(org, ())) == 1:
            want_m.add((v["leverandor_id"], org, next(iter(holders[org]))))
    assert {tuple(r) for r in jobs.vendor_contact_match(spark, folder).collect()} == want_m


def test_labels_and_typed_text_match_brute_force(spark, folder, hooks):
    import decimal
    import re

    contacts = _custom_contacts(hooks)
    want_l = {(cid, c["f16t"], c["label"]) for cid, c in contacts.items() if c["f16t"] is not None}
    assert {tuple(r) for r in jobs.localized_label_unwrap(spark, folder).collect()} == want_l
    want_t = set()
    for cid, c in contacts.items():
        approved = None
        m = re.fullmatch(r"\[D:(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\.\d+\]", c["f18"] or "")
        if m:
            mo, d, y, h, mi, s = map(int, m.groups())
            try:
                approved = dt.datetime(y, mo, d, h, mi, s) if y != 1 else None
            except ValueError:
                approved = None
        score = None
        t = (c["f19"] or "").strip(" ")
        if re.fullmatch(r"[0-9]+([.,][0-9]*)?|[.,][0-9]+", t):
            score = decimal.Decimal(t.replace(",", ".")).quantize(decimal.Decimal("1.0000000000"))
        want_t.add((cid, approved, score))
    assert {tuple(r) for r in jobs.typed_text_values(spark, folder).collect()} == want_t


def test_credit_assessment_matches_brute_force(spark, folder, hooks):
    import re

    contacts = _custom_contacts(hooks)
    companies = {r.company_id: r for r in jobs.company_registry(spark, folder).collect()}
    by_org = {}
    for cid, c in companies.items():
        if c.orgnr is None:
            continue
        k = re.sub(r" |-|MVA", "", c.orgnr) or None
        if k is not None and (k not in by_org or cid > by_org[k].company_id):
            by_org[k] = c
    screened = {}
    for s in jobs.sanction_screenings(spark, folder).collect():
        if s.duns_no is not None:
            screened[s.duns_no] = screened.get(s.duns_no, False) or s.sanctioned is True
    want = set()
    for cid, c in contacts.items():
        if c["clean"] is None:
            continue
        co = by_org.get(c["clean"])
        duns = co.duns if co else None
        want.add((cid, c["clean"], co.company_id if co else None, duns, co.rating if co else None,
                  co.equity_ratio if co else None, co.closing_year if co else None,
                  screened.get(duns) if duns is not None else None))
    assert {tuple(r) for r in jobs.credit_assessment(spark, folder).collect()} == want


def test_user_document_views_match_brute_force(spark, folder, hooks):
    import re

    landed = brute_landing(hooks)
    want_u, want_d, dates = set(), set(), {}
    for (topic, key), (r, v) in landed.items():
        if topic == "user":
            pid = _int(v.get("personId"))
            if pid is None:
                continue
            cid = _int(v.get("contactId"))
            ids = v.get("personInterestIds")

            def b(x):
                return x if isinstance(x, bool) else None

            want_u.add((pid, None if cid == 0 else cid, _text(v.get("email")), _text(v.get("firstName")),
                        _text(v.get("lastName")), _text(v.get("fullName")), _text(v.get("mobilePhone")),
                        b(v.get("retired")), b(v.get("deleted")), v.get("_deleted") is True,
                        len(ids) if isinstance(ids, list) else 0))
            if v.get("_deleted") is not True and (pid not in dates or r["arrival_seq"] > dates[pid][0]):
                def coerce(x):
                    if not isinstance(x, str):
                        return None
                    x = x[2:] if x.startswith("~t") else x
                    if not re.search(r"(Z|[+-]\d{2}(:?\d{2})?)$", x):
                        return None
                    t = _instant(x)
                    return None if t is None or t.year == 1 else t
                dates[pid] = (r["arrival_seq"], coerce(v.get("registered")), coerce(v.get("updated")))
        elif topic == "document" and v.get("_deleted") is not True:
            did = _int(v.get("documentId"))
            if did is None:
                continue
            want_d.add((did, _text(v.get("name")), _text(v.get("header")), _instant(v.get("createdDate")),
                        _int(_path(v, "contact", "contactId")), _int(_path(v, "project", "projectId")),
                        _text(_path(v, "project", "name")), _text(_path(v, "project", "type")),
                        _int(_path(v, "sale", "saleId")), _text(_path(v, "documentTemplate", "name")),
                        _text(_path(v, "customFields", "EnvelopeId")), _text(_path(v, "customFields", "DocumentId"))))
    assert {tuple(r) for r in jobs.user_entities(spark, folder).collect()} == want_u
    assert {tuple(r) for r in jobs.document_entities(spark, folder).collect()} == want_d
    want_dates = {(pid, reg, upd) for pid, (_, reg, upd) in dates.items()}
    assert {tuple(r) for r in jobs.user_date_coercion(spark, folder).collect()} == want_dates


def test_ticket_feed_matches_brute_force(spark, folder, hooks):
    master = [r.asDict() for r in jobs.customer_master(spark, folder).collect()]
    per = {}
    for m in master:
        if m["contactId"] is not None:
            per.setdefault(m["contactId"], []).append(m["kundenummer"])
    users = {}
    for (topic, key), (r, v) in brute_landing(hooks).items():
        if topic == "user":
            pid = _int(v.get("personId"))
            if pid is not None and (pid not in users or r["arrival_seq"] > users[pid][0]):
                users[pid] = (r["arrival_seq"], _blank_to_none(_text(v.get("email"))))
    want = set()
    for t in jobs.ticket_entities(spark, folder).collect():
        cid = None if t.contact_id == 0 else t.contact_id
        pid = None if t.person_id == 0 else t.person_id
        nums = per.get(cid, [])
        number = nums[0] if nums and None not in nums and len(set(nums)) == 1 else None
        want.add((t.ticketId, t.title, t.created_at, t.closed_at, t.closed_at is not None, t.category_id,
                  t.status_id, cid, number, pid, users.get(pid, (None, None))[1]))
    assert {tuple(r) for r in jobs.ticket_feed(spark, folder).collect()} == want


def test_legacy_backfill_matches_brute_force(spark, folder):
    from mergeway.sources.legacy import clean_entity_text

    rows = pq.read_table(f"{folder}/legacy_export.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["dataset"] != "customer":
            continue
        k = r["_id"]
        rank = (r["_ts"], r["_deleted"], r["entity"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    want = []
    for _, r in best.values():
        if r["_deleted"]:
            continue
        e = json.loads(clean_entity_text(r["entity"]))
        t = _instant(e.get("opprettet_dato"))
        want.append((_text(e.get("kundenummer")), _text(e.get("navn")), _text(e.get("kontakt_epost")), t))
    if any(w[0] in (None, "") for w in want):
        want = []
    got = [tuple(r) for r in jobs.legacy_backfill(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_change_feed_matches_brute_force(spark, folder):
    rows = pq.read_table(f"{folder}/erp_customers.parquet").to_pylist()
    times = sorted({r["polled_at"] for r in rows})
    cols = ["navn", "navn_alias", "adresse", "postnummer", "by", "region_id", "kontakt_tlf", "kontakt_epost",
            "kundegruppe", "kundegruppe_navn", "mva_nummer", "opprettet_dato"]

    def side(t):
        out, variants = {}, {}
        for r in rows:
            k = r["kundenummer"].strip() if r["kundenummer"] is not None else None
            if r["polled_at"] != t or not k:
                continue
            variants.setdefault(k, set()).add(tuple(r[c] for c in cols))
            out[k] = r
        return out, {k for k, v in variants.items() if len(v) > 1}

    before, amb_b = side(times[0])
    after, amb_a = side(times[-1])
    ambiguous = amb_b | amb_a
    want = set()
    for k in set(before) | set(after):
        if k in ambiguous:
            continue
        b, a = before.get(k), after.get(k)
        if b is None:
            op, src = "insert", a
        elif a is None:
            op, src = "delete", b
        elif any(b[c] != a[c] for c in cols):
            op, src = "update", a
        else:
            continue
        want.add((k, op, src["navn"], src["kontakt_epost"], src["mva_nummer"], src["kontakt_tlf"]))
    got = {tuple(r) for r in jobs.change_feed(spark, folder).collect() if r.kundenummer not in ambiguous}
    assert got == want


def test_value_diff_and_report_match_brute_force(spark, folder):
    import unicodedata

    from mergeway.sources.legacy import clean_entity_text

    rows = pq.read_table(f"{folder}/legacy_export.parquet").to_pylist()
    best = {}
    for r in rows:
        k = (r["dataset"], r["_id"])
        rank = (r["_ts"], r["_deleted"], r["entity"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    current = {k: json.loads(clean_entity_text(r["entity"])) for k, (_, r) in best.items() if not r["_deleted"]}
    synced = {(r.kundenummer): r for r in jobs.erp_customer_sync(spark, folder).collect()}
    lines = {}
    for line in pq.read_table(f"{folder}/contract_lines.parquet").to_pylist():
        lines[line["_id"]] = line

    def text_eq(e, a):
        return unicodedata.normalize("NFC", e) == unicodedata.normalize("NFC", a)

    def num_eq(e, a):
        return abs(e - a) <= 1e-6 * max(abs(e), abs(a))

    def diff(kind, e, a):
        if e is None and a is None:
            return False
        if e is None or a is None:
            return True
        if kind == "text":
            return not text_eq(e, a)
        if kind == "number":
            return not num_eq(e, a)
        return e.replace(microsecond=0) != a.replace(microsecond=0)

    want = set()
    for (ds, key), e in current.items():
        if ds == "customer" and key in synced:
            a = synced[key]
            pairs = [("navn", "text", _text(e.get("navn")), a.navn),
                     ("kontakt_epost", "text", _text(e.get("kontakt_epost")), a.kontakt_epost),
                     ("opprettet_dato", "time", _instant(e.get("opprettet_dato")), a.opprettet_dato)]
        elif ds == "contract-line" and key in lines:
            a = lines[key]
            pairs = [("aarlig_beloep", "number", _num(e.get("aarlig_beloep")), a["aarlig_beloep"]),
                     ("areal", "number", _num(e.get("areal")), a["areal"]),
                     ("kontrakt_nummer", "text", _text(e.get("kontrakt_nummer")), a["kontrakt_nummer"])]
        else:
            continue
        for field, kind, ev, av in pairs:
            if diff(kind, ev, av):
                want.add((ds, key, field))
    got = {(r.dataset, r.key, r.field) for r in jobs.value_diff(spark, folder).collect()}
    assert got == want

    counts = {r.dataset: r for r in jobs.count_parity(spark, folder).collect()}
    keys = [r for r in jobs.key_parity(spark, folder).collect()]
    report = {r.dataset: r for r in jobs.parity_report(spark, folder).collect()}
    for ds, c in counts.items():
        missing = sum(1 for k in keys if k.dataset == ds and k.side == "missing")
        extra = sum(1 for k in keys if k.dataset == ds and k.side == "extra")
        diffs = sum(1 for w in want if w[0] == ds)
        status = ("EMPTY_EXPECTED" if c.expected == 0 else "EMPTY_ACTUAL" if c.actual == 0
                  else "ID_MISMATCH" if missing + extra > 0 else "DIFFERENCES" if diffs > 0 else "PARITY")
        r = report[ds]
        assert (r.expected, r.actual, r.missing, r.extra, r.diff_fields, r.status) == \
            (c.expected, c.actual, missing, extra, diffs, status)


def test_warehouse_export_and_outbox_match_brute_force(spark, folder):
    got = {r.company_id: r for r in jobs.warehouse_export(spark, folder).collect()}
    for c in jobs.company_registry(spark, folder).collect():
        w = got[c.company_id]
        assert (w.orgnrs, w.dunss, w.ratings, w.equity_ratio) == (
            [c.orgnr] if c.orgnr is not None else [], [c.duns] if c.duns is not None else [],
            [c.rating] if c.rating is not None else [], c.equity_ratio)
    changes = {r.kundenummer: r for r in jobs.change_feed(spark, folder).collect()}
    messages = {r.msg_key: json.loads(r.value) for r in jobs.outbox_messages(spark, folder).collect()}
    assert set(messages) == {k for k, c in changes.items() if c.op != "delete"}
    for k, m in messages.items():
        c = changes[k]
        assert m == {"kundenummer": k, "navn": c.navn, "kontakt_epost": c.kontakt_epost,
                     "mva_nummer": c.mva_nummer, "kontakt_tlf": c.kontakt_tlf}


def test_poll_tables_match_brute_force(spark, folder):
    rows = pq.read_table(f"{folder}/erp_customers.parquet").to_pylist()
    cols = ["navn", "navn_alias", "adresse", "postnummer", "by", "region_id", "kontakt_tlf", "kontakt_epost",
            "kundegruppe", "kundegruppe_navn", "mva_nummer", "opprettet_dato"]

    def utc(t):
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    def loadable(poll):
        out, variants = {}, {}
        for r in rows:
            k = r["kundenummer"].strip() if r["kundenummer"] is not None else None
            if r["polled_at"] != poll or not k:
                continue
            variants.setdefault(k, set()).add(tuple(r[c] for c in cols))
            out[k] = r
        return out, {k for k, v in variants.items() if len(v) > 1}

    polls = sorted({r["polled_at"] for r in rows})
    latest_loaded = max(p for p in polls if loadable(p)[0])
    synced, amb = loadable(latest_loaded)
    want = {(k, *[r[c] for c in cols], utc(r["polled_at"])) for k, r in synced.items() if k not in amb}
    got = {(r.kundenummer, *[r[c] for c in cols], r.polled_at)
           for r in jobs.erp_customer_sync(spark, folder).collect() if r.kundenummer not in amb}
    assert got == want

    state, amb_s = loadable(polls[0])
    batch, amb_b = loadable(polls[-1])
    skip = amb_s | amb_b
    merged = dict(state)
    merged.update(batch)
    want_u = {(k, r["navn"], r["kontakt_epost"], r["mva_nummer"], r["opprettet_dato"], utc(r["polled_at"]))
              for k, r in merged.items() if k not in skip}
    got_u = {tuple(r) for r in jobs.snapshot_upsert(spark, folder).collect() if r.kundenummer not in skip}
    assert got_u == want_u


def test_portal_user_customers_match_brute_force(spark, folder, hooks):
    portal = [r.asDict() for r in jobs.portal_users(spark, folder).collect()]
    master = [r.asDict() for r in jobs.customer_master(spark, folder).collect()]
    numbers = {}
    for m in master:
        if m["contactId"] is not None and m["kundenummer"] is not None:
            numbers.setdefault(m["contactId"], set()).add(m["kundenummer"])
    want = {(p["personId"], k, p["email_key"]) for p in portal if p["contactId"] is not None
            for k in numbers.get(p["contactId"], ())}
    assert {tuple(r) for r in jobs.portal_user_customers(spark, folder).collect()} == want
