"""Station breaks and monthly forecasts on small made-up series."""

import math
import random
from simtrend.operators.homogeneity import break_test

MONTHLY = "station string, year int, month int, mean double"


def test_a_moved_instrument_is_found(spark):
    rng = random.Random(1)
    weather = [rng.gauss(0, 1) for _ in range(40)]
    rows = [(s, 1900 + i, weather[i] + rng.gauss(0, 0.1) + (1.5 if s == "moved" and i > 22 else 0)) for s in ("a", "b", "c", "moved") for i in range(40)]
    rows += [("short", 1905, 0.5), ("alone", 1800, 0.1), ("alone", 1801, 0.2)]
    found = {x.station: x for x in break_test(spark.createDataFrame(rows, "station string, year int, anomaly double")).collect()}
    assert len(found) == 6
    assert found["moved"].break_after == 1922 and abs(found["moved"].shift - 1.5) < 0.1
    assert found["moved"].t_max > 30
    assert tuple(found["short"])[1:] == (1, None, None, None) and tuple(found["alone"])[1:] == (0, None, None, None)


def test_no_break_in_equal_series_and_earliest_of_ties(spark):
    rows = [(s, year, 0.0) for s in ("a", "b") for year in range(1900, 1910)]
    rows += [("c", year, x) for year, x in zip(range(1950, 1954), (0.0, 1.0, 1.0, 0.0))] + [("d", year, 0.0) for year in range(1950, 1954)]
    found = {x.station: x for x in break_test(spark.createDataFrame(rows, "station string, year int, anomaly double")).collect()}
    assert tuple(found["a"])[1:] == (10, None, None, None)
    assert found["c"].break_after == 1950 and found["d"].break_after == 1950


def made_up_series(changed_after=None):
    rng = random.Random(7)
    rows = []
    for s, (first, last) in {"a": (1900, 1960), "b": (1910, 1975), "c": (1950, 1953)}.items():
        for year in range(first, last + 1):
            for month in range(1, 13):
                mean = 10 * math.sin(month / 2) + 0.03 * (year - 1900) + rng.gauss(0, 0.5)
                if rng.random() > 0.05 or (year, month) == (last, 12):
                    rows.append((s, year, month, mean + (50 if changed_after and year > changed_after else 0)))
    return rows
