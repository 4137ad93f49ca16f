"""Shifts of latency levels against trying every set of cuts. All samples are made up."""

import datetime
import itertools
import math
import random

import numpy as np

from lakecheck.operators.latency_shifts import best_cuts, latency_shifts


def test_cuts_are_the_cheapest_of_all():
    draw = random.Random(6)
    for _ in range(60):
        values = np.array([draw.choice([0.0, 1.0, 5.0]) + draw.random() * 0.3 for _ in range(draw.randrange(1, 10))])
        penalty = draw.choice([0.5, 2.0, 20.0])
        spread = lambda cuts: sum(((x - x.mean()) ** 2).sum() for x in np.split(values, cuts)) + penalty * len(cuts)
        every = [list(c) for n in range(len(values)) for c in itertools.combinations(range(1, len(values)), n)]
        assert best_cuts(penalty)(values) == min(every, key=lambda c: (round(spread(c), 9), len(c)))
    assert best_cuts(0.0)(np.ones(50)) == []


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    draw = random.Random(1)
    start = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc).timestamp() * 1000
    level = {"moved": lambda d: 60_000 if d < 40 else 900 if d < 70 else 30_000, "flat": lambda d: 5_000, "moved twice as slow": lambda d: 120_000 if d < 40 else 1_800 if d < 70 else 60_000}
    rows = [(name, int(f(d) * (1 + draw.random() / 10)), int(start + d * 86_400_000 + i)) for name, f in level.items() for d in range(100) if d % 9 for i in range(5)]
    rows += [(None, 5, int(start)), ("flat", 0, int(start)), ("flat", -3, int(start)), ("once", 7, int(start))]
    found = latency_shifts(spark.createDataFrame(rows, "table_name string, latency_ms long, timestamp_ms long")).orderBy("table_name", "shift_day").collect()
    day = lambda d: datetime.date(2025, 3, 1) + datetime.timedelta(days=d)
    assert [(r.table_name, r.shift_day) for r in found] == [(n, day(d)) for n in ("moved", "moved twice as slow") for d in (40, 70)]
    assert math.isclose(found[0].before_ms, 63_000, rel_tol=0.05) and math.isclose(found[0].after_ms, 945, rel_tol=0.05)
