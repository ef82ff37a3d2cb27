"""Interval queries against brute-force Python on random made-up events."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from costclock.operators import intervals

SCHEMA = (
    "employee_id long, upload_id long, id string, start timestamp_ntz, end timestamp_ntz, "
    "categories array<string>, source string"
)


def _events(seed: int, n: int = 120):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 10, 1)
    rows = []
    for i in range(n):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 5))
        length = rnd.choice([-30, 0, 15, 30, 45, 60, 90, 240, 600, 1500, 3000])
        end = start + dt.timedelta(minutes=length)
        source = rnd.choice(["outlook", "kapow"])
        cats = [rnd.choice(["a", "b", "c"])]
        rows.append((rnd.choice([1, 2]), 10, f"e{i:03d}", start, end, cats, source))
    # identical rows with distinct ids form pairs too
    rows.append(rows[0][:2] + ("dup",) + rows[0][3:])
    return rows


def _sec(a, b):
    return int((b - a).total_seconds())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_event_overlaps_brute_force(spark, seed):
    rows = _events(seed)
    got = {
        (r["employee_id"], r["date"]): (r["n_pairs"], r["overlap_seconds"])
        for r in intervals.event_overlaps(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    want = defaultdict(lambda: [0, 0])
    pos = [r for r in rows if r[4] > r[3]]
    for i, a in enumerate(pos):
        for b in pos[i + 1:]:
            if a[0] != b[0] or not (a[3] < b[4] and b[3] < a[4]):
                continue
            first = min(a, b, key=lambda r: (r[3], r[2]))
            key = (a[0], first[3].date())
            want[key][0] += 1
            want[key][1] += _sec(max(a[3], b[3]), min(a[4], b[4]))
    assert got == {k: tuple(v) for k, v in want.items()}


@pytest.mark.parametrize("seed", [4, 5])
def test_busy_seconds_brute_force(spark, seed):
    rows = _events(seed)
    got = {
        (r["employee_id"], r["date"]): (r["busy_seconds"], r["event_seconds"])
        for r in intervals.busy_seconds_per_day(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    minutes = defaultdict(set)
    total = defaultdict(int)
    for r in rows:
        if r[4] <= r[3]:
            continue
        t = r[3]
        while t < r[4]:
            minutes[(r[0], t.date())].add(t)
            total[(r[0], t.date())] += 60
            t += dt.timedelta(minutes=1)
    want = {k: (len(v) * 60, total[k]) for k, v in minutes.items() if v}
    assert got == want


@pytest.mark.parametrize("seed", [6, 7])
def test_match_punch_brute_force(spark, seed):
    rows = _events(seed)
    def order(row):
        return tuple((x is None, x) for x in row)

    got = sorted(
        ((r["employee_id"], r["start"], r["end"], r["project"], r["matched_start"], r["matched_end"],
         tuple(r["matched_categories"] or ()), r["overlap_seconds"])
         for r in intervals.match_punch_to_calendar(spark.createDataFrame(rows, SCHEMA)).collect()),
        key=order,
    )
    want = []
    for k in rows:
        if k[6] != "kapow" or k[4] <= k[3]:
            continue
        best = None
        for o in rows:
            if o[6] != "outlook" or o[0] != k[0] or o[4] <= o[3]:
                continue
            shared = _sec(max(k[3], o[3]), min(k[4], o[4]))
            if shared <= 0:
                continue
            key = (-shared, o[3], o[4], ";".join(o[5]))
            if best is None or key < best[0]:
                best = (key, o)
        if best is None:
            want.append((k[0], k[3], k[4], k[5][0], None, None, (), 0))
        else:
            o = best[1]
            want.append((k[0], k[3], k[4], k[5][0], o[3], o[4], tuple(o[5]), -best[0][0]))
    assert got == sorted(want, key=order)


def test_shared_calendar_and_far_off_end(spark):
    """100,000 made-up events in one hour of one account, and one that ends in the year 9999."""
    events = spark.range(100_000).selectExpr(
        "7L employee_id", "1L upload_id", "cast(id as string) id",
        "timestamp_ntz'2024-10-01 09:00:00' + make_dt_interval(0, 0, int(id % 60)) start",
        "timestamp_ntz'2024-10-01 10:00:00' end", "array('a') categories", "'outlook' source",
    )
    far = spark.createDataFrame([(7, 1, "far", dt.datetime(2024, 10, 1, 8), dt.datetime(9999, 1, 1), ["a"], "outlook")], SCHEMA)
    (row,) = intervals.event_overlaps(events.unionByName(far)).collect()
    per_minute = [100_000 // 60 + (m < 100_000 % 60) for m in range(60)]
    shared, later = 0, 0
    for m in reversed(range(60)):  # a pair shares the time from its later start on
        n = per_minute[m]
        earlier = sum(per_minute[:m]) + 1  # and the far event
        shared += (n * (n - 1) // 2 + n * earlier) * (60 - m) * 60
        later += n
    assert row["n_pairs"] == later * (later - 1) // 2 + later
    assert row["overlap_seconds"] == shared
