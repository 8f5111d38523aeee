"""Day-split windows, episodes, bursts, co-failure groups and EWMA against brute force.

The inputs are made-up stops and readings spread over several days with
overlaps, stops crossing midnight and one machine holding most rows.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import naive

from shopfloor.operators import downtime as D
from shopfloor.operators import reliability as RL
from shopfloor.operators import telemetry as T

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 1, tzinfo=UTC)


def _stops(n=400, seed=3):
    rnd = random.Random(seed)
    rows, used = [], set()
    for i in range(n):
        m = "M1" if rnd.random() < 0.6 else rnd.choice(["M2", "M3", "M4"])
        while True:
            start = T0 + dt.timedelta(minutes=rnd.randrange(0, 5 * 24 * 60), seconds=rnd.choice([0, 30]))
            if (m, start) not in used:
                used.add((m, start))
                break
        minutes = rnd.choice([1, 2, 3, 4, 10, 45, 200, 700])
        rows.append((f"D{i:04d}", m, start, start + dt.timedelta(minutes=minutes), Decimal(minutes)))
    return rows


def _fails_df(spark, rows):
    return spark.createDataFrame(rows, "downtime_id string, machine_id string, start_time timestamp, "
                                       "end_time timestamp, duration_minutes decimal(10,2)")


@pytest.fixture(scope="module")
def stops():
    return _stops()


def test_previous_end_and_max_end(spark, stops):
    df = _fails_df(spark, stops)
    lag = {r.downtime_id: r.prev_failure_end for r in RL.previous_failure_lag(df).collect()}
    mx = {r.downtime_id: r.prev_failure_end for r in RL.previous_failure_max_end(df).collect()}
    by_machine = {}
    for row in sorted(stops, key=lambda r: (r[1], r[2], r[0])):
        by_machine.setdefault(row[1], []).append(row)
    for rows in by_machine.values():
        for i, row in enumerate(rows):
            assert lag[row[0]] == (naive(rows[i - 1][3]) if i else None)
            assert mx[row[0]] == (naive(max(r[3] for r in rows[:i])) if i else None)


def _episodes(rows):
    out = []
    for m in sorted({r[1] for r in rows}):
        cur = None
        for r in sorted((r for r in rows if r[1] == m), key=lambda r: (r[2], r[0])):
            if cur and r[2] <= cur[1]:
                cur = [cur[0], max(cur[1], r[3]), cur[2] + 1]
            else:
                if cur:
                    out.append((m, cur[0], cur[1], cur[2]))
                cur = [r[2], r[3], 1]
        out.append((m, cur[0], cur[1], cur[2]))
    return sorted(out)


def test_episodes(spark, stops):
    got = sorted((r.machine_id, r.episode_start, r.episode_end, r.stops)
                 for r in D.downtime_episodes(_fails_df(spark, stops)).collect())
    assert got == [(m, naive(a), naive(b), n) for m, a, b, n in _episodes(stops)]


def test_micro_stoppage_surge(spark):
    rows = []
    for i in range(12):  # a burst that straddles midnight
        start = dt.datetime(2026, 8, 1, 23, 30, tzinfo=UTC) + dt.timedelta(minutes=6 * i)
        rows.append((f"B{i}", "M1", start, start, Decimal("2.00"), True))
    df = spark.createDataFrame(rows, "downtime_id string, machine_id string, start_time timestamp, "
                                     "end_time timestamp, duration_minutes decimal(10,2), is_micro_stoppage boolean")
    got = {r.downtime_id: r.micro_stops_last_hour for r in D.micro_stoppage_surge(df).collect()}
    expect = {}
    for r in rows:
        n = sum(1 for q in rows if r[2] - dt.timedelta(hours=1) <= q[2] <= r[2])
        if n > 4:
            expect[r[0]] = n
    assert got == expect and len(expect) > 0


def test_failure_groups(spark):
    rows = []
    for k in range(3):  # M1-M2 overlap three times, M2-M3 three times, M4 alone, M5-M6 twice (no link)
        base = T0 + dt.timedelta(hours=10 * k)
        for m, off in (("M1", 0), ("M2", 5), ("M3", 10)):
            rows.append((f"{m}-{k}", m, base + dt.timedelta(minutes=off), base + dt.timedelta(minutes=off + 20),
                         Decimal(20)))
        if k < 2:
            rows.append((f"M5-{k}", "M5", base, base + dt.timedelta(minutes=5), Decimal(5)))
            rows.append((f"M6-{k}", "M6", base, base + dt.timedelta(minutes=5), Decimal(5)))
    rows.append(("M4-x", "M4", T0, T0 + dt.timedelta(minutes=30), Decimal(30)))
    machines = spark.createDataFrame([(m, "F1", "L1") for m in ("M1", "M2", "M3", "M4", "M5", "M6")],
                                     "machine_id string, factory_id string, line_id string")
    got = sorted((r.machine_id, r.group_id, r.group_size)
                 for r in D.machine_failure_groups(_fails_df(spark, rows), machines).collect())
    # M4 overlaps each of M1..M3 only once (k = 0), so it must not be linked.
    assert got == [("M1", "M1", 3), ("M2", "M1", 3), ("M3", "M1", 3)]


def test_ewma_matches_sequential(spark):
    rnd = random.Random(5)
    rows = []
    for m, n in (("M1", 3000), ("M2", 40)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.randrange(30, 400))
            rows.append((m, t, Decimal(str(round(rnd.uniform(0, 8), 3)))))
    df = spark.createDataFrame(rows, "machine_id string, recorded_at timestamp, vibration_rms decimal(8,3)")
    got = {(r.machine_id, r.recorded_at): (r.ewma, r.drifting) for r in T.ewma_vibration(df).collect()}
    for m in ("M1", "M2"):
        level = None
        for _, t, v in sorted(r for r in rows if r[0] == m):
            level = float(v) if level is None else 0.1 * float(v) + 0.9 * level
            e, drift = got[(m, naive(t))]
            assert abs(e - level) < 1e-9 and drift == (level > 3.0)


@pytest.mark.parametrize("max_rows", [10, 60])
def test_ewma_with_hour_and_minute_buckets(spark, max_rows):
    rnd = random.Random(9)
    rows, t = [], T0
    for _ in range(1500):
        t += dt.timedelta(seconds=rnd.randrange(20, 300))
        rows.append(("M1", t, Decimal(str(round(rnd.uniform(0, 8), 3)))))
    df = spark.createDataFrame(rows, "machine_id string, recorded_at timestamp, vibration_rms decimal(8,3)")
    got = {r.recorded_at: r.ewma for r in T.ewma_vibration(df, max_rows=max_rows).collect()}
    level = None
    for _, t, v in rows:
        level = float(v) if level is None else 0.1 * float(v) + 0.9 * level
        assert abs(got[naive(t)] - level) < 1e-9


@pytest.mark.parametrize("max_rows", [3, 40])
def test_segmented_windows_with_small_buckets(spark, stops, max_rows):
    from shopfloor.functions.segmented import previous_value, running_max, time_buckets
    df = time_buckets(_fails_df(spark, stops), ["machine_id"], "start_time", "_b", max_rows=max_rows)
    df = previous_value(df, ["machine_id"], ["start_time", "downtime_id"], "_b", "end_time", "prev")
    df = running_max(df, ["machine_id"], ["start_time", "downtime_id"], "_b", "end_time", "upto", True)
    got = {r.downtime_id: (r.prev, r.upto) for r in df.collect()}
    by_machine = {}
    for row in sorted(stops, key=lambda r: (r[1], r[2], r[0])):
        by_machine.setdefault(row[1], []).append(row)
    for rows in by_machine.values():
        for i, row in enumerate(rows):
            assert got[row[0]] == ((naive(rows[i - 1][3]) if i else None), naive(max(r[3] for r in rows[:i + 1])))
