"""Distributed exact quantiles equal brute-force answers, hot groups and ties included."""

import math
import random

import pytest

from marketlens.operators.quantiles import discrete_percentiles, interpolated_quantiles


def _data():
    rng = random.Random(11)
    rows = []
    for i in range(3000):  # one hot group with many ties, negatives and zeros
        rows.append(("hot", rng.choice([0.0, -1.5, 2.25, rng.uniform(-1e6, 1e6), rng.uniform(0, 1)])))
    for g in ("one", "two"):
        rows.append((g, 5.0))
    rows.append(("two", -7.0))
    for i in range(17):
        rows.append(("small", float(i % 5) / 3))
    return rows


def _interp(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


def _disc(values, p):
    v = sorted(values)
    k = math.ceil(round(p * len(v), 9))
    return v[max(k, 1) - 1]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_data(), "g string, v double")


def test_interpolated_quantiles(frame):
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in interpolated_quantiles(frame, ["g"], "v", probs, ["a", "b", "c", "d", "e"]).collect()}
    groups = {}
    for g, v in _data():
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        for name, p in zip("abcde", probs):
            assert math.isclose(got[g][name], _interp(values, p), rel_tol=1e-12, abs_tol=1e-12), (g, p)


def test_discrete_percentiles(frame):
    got = {r["g"]: r for r in discrete_percentiles(frame, ["g"], "v", [0.1, 0.9, 0.5], ["lo", "hi", "mid"]).collect()}
    groups = {}
    for g, v in _data():
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        assert (got[g]["lo"], got[g]["hi"], got[g]["mid"]) == (
            _disc(values, 0.1), _disc(values, 0.9), _disc(values, 0.5)
        ), g
