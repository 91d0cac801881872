"""Periods, breaks and silences of schools, and their stored totals, against plain versions."""

from datetime import date
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from progmon.operators import activity
from progmon.streaming import reports as streams


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=9), st.sampled_from([0.5, 1.0, 3.0]))
def test_cuts_are_the_best_of_all(values, penalty):
    x = np.array(values, float)
    n, price = len(x), 0.0
    if n > 1:
        price = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n)

    def cost(cuts):
        edges = [0, *cuts, n]
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * len(cuts)

    every = [c for k in range(n) for c in combinations(range(1, n), k)]  # fewest first, then earliest
    least = min(map(cost, every))
    assert tuple(activity.best_cuts(x, penalty)) == next(c for c in every if cost(c) <= least + 1e-7)


def test_the_dates_of_a_school_are_sorted_once(spark):
    schools = spark.createDataFrame([("north", "a", [date(2026, 3, 5), date(2026, 1, 5)], date(2026, 6, 1))],
                                    "region_key string, school_key string, dates array<date>, arrived date")
    alerts = streams.silences(schools)
    assert {r.resumed_on for r in alerts.collect()} == {date(2026, 3, 5), None}
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 1
