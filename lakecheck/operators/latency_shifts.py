"""When a table's latency moved to a new level, found without fixing periods beforehand."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this are equal.
SAME_COST = 1e-9


def best_cuts(penalty: float) -> Callable[[np.ndarray], list[int]]:
    """A function that cuts a series so that the squared distances to the periods' means, plus ``penalty`` a cut, are least.

    It returns the index of each period's first value but the first one's. Every
    possible last period is tried for every end; among equal costs fewer cuts win.
    """
    def cut(values: np.ndarray) -> list[int]:
        sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values * values))
        cost, cuts, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int), np.zeros(len(values) + 1, dtype=int)
        cost[0], cuts[0] = -penalty, -1
        for end in range(1, len(values) + 1):
            n = end - np.arange(end)
            spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / n, 0)
            total = cost[:end] + penalty + spread
            near = np.flatnonzero(total <= total.min() + SAME_COST)
            best = near[np.argmin(cuts[near])]
            cost[end], cuts[end], start[end] = total[best], cuts[best] + 1, best
        found, end = [], len(values)
        while start[end] > 0:
            end = int(start[end])
            found.append(end)
        return found[::-1]

    return cut  # shipped by value: executors need no copy of this package


def latency_shifts(samples: DataFrame, penalty: float = 20.0) -> DataFrame:
    """``table_name``, ``shift_day``, ``before_ms`` and ``after_ms``: one row per change of level.

    Each table has one value per UTC day with samples: the logarithm of the day's
    median latency, so a table that is twice as slow all along has the same shifts.
    ``before_ms`` and ``after_ms`` are the levels of the periods next to the cut.
    Samples without a table name or with a latency of 0 or less are left out.
    Spark reduces the samples to days first; a task sees one table's days.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp_ms") / 86_400_000).cast("int"))
    days = (samples.where("table_name is not null and latency_ms > 0").groupBy("table_name", day.alias("day"))
            .agg(F.log(F.median("latency_ms")).alias("level")))

    find = best_cuts(penalty)

    def shifts(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("day")
        levels = table["level"].to_numpy()
        cuts = find(levels)
        means = [float(np.exp(x.mean())) for x in np.split(levels, cuts)]
        return pd.DataFrame({"table_name": table["table_name"].iloc[0], "shift_day": table["day"].iloc[cuts].to_numpy(),
                             "before_ms": means[:-1], "after_ms": means[1:]})

    return days.groupBy("table_name").applyInPandas(shifts, "table_name string, shift_day date, before_ms double, after_ms double")
