"""Monthly subscriber history against a plain-Python computation over rows the test builds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from churnkit.operators import history
from churnkit.operators.records import current_records

COLS = ["seconds_of_use", "frequency_of_sms"]
SCHEMA = "record_id bigint, subscriber_id bigint, snapshot_month date, loaded_at timestamp, seconds_of_use bigint, frequency_of_sms bigint"


def _rows():
    m = [dt.date(2025, k, 1) for k in (1, 2, 3, 5)]
    t0 = dt.datetime(2025, 6, 1)
    rows = []
    rid = 1
    # A pooled line: many records in each of three months, some values missing or the -1 code.
    for month in m[:3]:
        for i in range(40):
            secs = None if i % 7 == 0 else (-1 if i % 11 == 0 else i * 10)
            rows.append((rid, 7, month, t0, secs, i % 3))
            rid += 1
    # A subscriber with a skipped month (March missing) and one corrected record.
    rows.append((rid, 8, m[0], t0, 100, 1))
    rows.append((rid, 8, m[0], t0 + dt.timedelta(days=1), 120, 2))
    rid += 1
    rows.append((rid, 8, m[1], t0, 90, None))
    rid += 1
    rows.append((rid, 8, m[3], t0, 300, 4))
    rid += 1
    # A single-month subscriber whose only value is the not-measured code.
    rows.append((rid, 9, m[2], t0, -1, 0))
    return rows


def _expected(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[3] > latest[r[0]][3]:
            latest[r[0]] = r
    groups = defaultdict(list)
    for r in latest.values():
        groups[(r[1], r[2])].append(r)
    monthly = {}
    for key, rs in groups.items():
        totals = []
        for j in range(len(COLS)):
            vals = [r[4 + j] for r in rs if r[4 + j] is not None and r[4 + j] >= 0]
            totals.append(sum(vals) if vals else None)
        monthly[key] = (len(rs), totals)
    out = []
    for sub in sorted({k[0] for k in monthly}):
        months = sorted(k[1] for k in monthly if k[0] == sub)
        prev = None
        for month in months:
            n, totals = monthly[(sub, month)]
            row = [sub, month, n, prev, None if prev is None else (month.year - prev.year) * 12 + month.month - prev.month]
            for j, v in enumerate(totals):
                p = None if prev is None else monthly[(sub, prev)][1][j]
                row += [v, None if v is None or p is None else v - p]
            out.append(tuple(row))
            prev = month
    return out


def test_history_equals_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = history.subscriber_history(current_records(df), COLS).orderBy("subscriber_id", "snapshot_month").collect()
    assert [tuple(r) for r in got] == _expected(rows)


def test_history_of_a_pooled_line_keeps_every_record(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = history.monthly_usage(current_records(df), COLS).filter("subscriber_id = 7").agg({"n_records": "sum"}).first()[0]
    assert got == 120
