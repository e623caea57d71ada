"""Failure bursts against a plain walk over each key's events."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.operators.bursts import failure_bursts


def walk(events, within=2):
    """Bursts of (key, time, seq, failed, user) rows, one event after the other."""
    found, by_key = [], defaultdict(list)
    for key, *event in events:
        by_key[key].append(event)
    for key, rows in by_key.items():
        burst = []
        for t, _, failed, user in sorted(rows) + [[10**12, 0, False, 0]]:
            if burst and t <= burst[0][0] + within:
                burst = burst + [(t, user)] if failed else []
                continue
            if len(burst) > 1:
                found.append((key, burst[0][0], burst[-1][0], len(burst), len({u for _, u in burst})))
            burst = [(t, user)] if failed else []
    return sorted(found)


def found(spark, events):
    df = spark.createDataFrame(events, "k long, t long, seq long, failed boolean, user long").withColumn("at", F.timestamp_seconds("t"))
    bursts = failure_bursts(df, "k", "at", "seq", F.col("failed"), distinct=("user", "users"))
    return sorted(tuple(r) for r in bursts.select("k", F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"), "fails", "users").collect())


@pytest.mark.parametrize("seed", range(3))
def test_bursts_equal_a_walk(spark, seed):
    pick = random.Random(seed)
    # Dense events around the ends of the stretches in which keys are put in order.
    times = [600 * pick.randint(-2, 2) + pick.randint(-12, 12) for _ in range(900)]
    events = [(pick.randint(1, 8), t, i, pick.random() < 0.85, pick.randint(1, 3)) for i, t in enumerate(times)]
    want = walk(events)
    assert len(want) > 20 and found(spark, events) == want


def test_bursts_of_one_long_attack(spark):
    events = [(1, t, t, True, t % 7) for t in range(5000)] + [(2, 3 * t, t, True, 1) for t in range(500)]
    assert found(spark, events) == walk(events)


def test_no_events(spark):
    assert found(spark, []) == []
