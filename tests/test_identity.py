"""Company groups against a plain union of sets over the same records."""

from __future__ import annotations

from collections import Counter, defaultdict

from mergeway import jobs


def test_company_groups(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    clean = lambda text: (text or "").replace(" ", "").replace("-", "").replace("MVA", "")
    polls = read("erp_customers").select("polled_at", "kundenummer", "mva_nummer").collect()
    latest = max(r.polled_at for r in polls)
    contacts = [r for r in jobs.contact_entities(spark, small).collect() if (r.contactId or 0) > 0]
    numbers = {(f"customer:{r.kundenummer.strip()}", clean(r.mva_nummer)) for r in polls if r.polled_at == latest and (r.kundenummer or "").strip()}
    numbers |= {(f"vendor:{r.leverandor_id}", clean(r.organisasjonsnummer)) for r in read("vendor_accounts").collect() if r.leverandor_id is not None}
    numbers |= {(f"contact:{r.contactId}", clean(r.orgnr)) for r in contacts}
    numbers |= {(f"bureau:{r.company_id}", clean(r.orgnr)) for r in jobs.company_registry(spark, small).collect() if r.company_id is not None}

    neighbours = defaultdict(set)
    links = [(node, ("number", number)) for node, number in numbers if number]
    links += [(f"contact:{r.contactId}", f"customer:{(r.number or '').strip()}") for r in contacts]
    links += [(f"contact:{r.contactId}", f"vendor:{r.vendor_no}") for r in jobs.identifier_cleanup(spark, small).collect()]
    nodes = {node for node, _ in numbers}
    for a, b in links:
        if b in nodes or isinstance(b, tuple):
            neighbours[a].add(b)
            neighbours[b].add(a)
    group = {}
    for start in sorted(nodes):
        waiting = [start] if start not in group else []
        while waiting:
            node = waiting.pop()
            if node not in group:
                group[node] = start
                waiting.extend(neighbours[node])
    sizes = Counter(group[node] for node in nodes)
    got = jobs.company_identity(spark, small).collect()
    assert len(got) == len(nodes) and max(sizes.values()) > 2
    assert {f"{r.source}:{r.record_id}": (r.group_id, r.group_size) for r in got} == {n: (group[n], sizes[group[n]]) for n in nodes}
