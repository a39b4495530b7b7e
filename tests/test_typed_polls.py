"""Text columns loaded as numbers, and the incremental customer read, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

from mergeway import jobs
from mergeway.plans import typed_polls
from mergeway.streaming.log import read_newest


def test_counts_per_column(spark, small):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.poll_type_load(spark, small).collect()}
    want = {}
    for table, columns in typed_polls.WHOLE_NUMBERS.items():
        rows = spark.read.parquet(f"{small}/{table}.parquet").select("_id", *columns).collect()
        for column in columns:
            counts = [0, 0, 0, 0]
            for r in rows:
                text = (r[column] or "").strip()
                fits = re.fullmatch("[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31
                counts[3 if not (r._id or "").strip() else 1 if not text else 0 if fits else 2] += 1
            want[table, column] = tuple(counts)
    assert got == want


def test_rejected_values_are_set_aside(spark, scratch):
    # made-up values around the edges of the rule
    texts = ["7", " +07\t", "-2147483648", "2147483648", "1.0", "٣", "", None, "- 1"]
    rows = spark.createDataFrame([*((f"r{i}", t) for i, t in enumerate(texts)), (" ", "1"), (None, "x")], "_id string, n string")
    typed_polls.write_typed(rows, ("n",), "polled", scratch)
    table = {r._id: r.n for r in read_newest(spark, f"{scratch}/polled").collect()}
    assert table == {f"r{i}": n for i, n in enumerate([7, 7, -2**31, None, None, None, None, None, None])}
    assert {(r.row_id, r.column_name, r.text) for r in read_newest(spark, f"{scratch}/rejected/polled").collect()} == {
        (f"r{i}", "n", texts[i]) for i in (3, 4, 5, 8)}
