"""The distributed exact quantiles against numpy's linear interpolation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators.quantiles import exact_quantiles


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-1000, 1000)), min_size=1, max_size=300),
    st.integers(1, 13),
)
def test_matches_numpy(spark, values, parts):
    df = spark.createDataFrame([(g, float(v)) for g, v in values], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"], parts).collect()}
    for g in {g for g, _ in values}:
        xs = np.array([v for k, v in values if k == g], dtype=float)
        want = np.quantile(xs, [0.0, 0.25, 0.5, 0.9, 1.0])
        assert got[g]["n"] == len(xs)
        assert [got[g][f"q{i}"] for i in range(5)] == pytest.approx(list(want), abs=1e-9)


def test_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "v double")
    r = exact_quantiles(df, "v", [0.5]).first()
    assert (r["n"], r["q0"]) == (2, 2.0)
