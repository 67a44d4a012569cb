import numpy as np
import pytest

from riskloom.operators.quantiles import compute_exact_quantiles
from tests.support import assert_rows_equal, make_df

PROBABILITIES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
RNG = np.random.default_rng(7)
GROUPS = {
    "long tail": RNG.lognormal(3, 2, 2000) - 20,
    "tight cluster": 1.7e9 + RNG.random(2000),
    "cluster in a cluster": np.append(1000 + RNG.random(1000) * 1e-9, [1001.0]),
    "hot value": np.append(np.full(1500, 5.0), RNG.normal(5, 1, 500)),
    "around zero": np.array([-5e-324, -0.0, 0.0, 5e-324, 1e300, -1e300]),
    "single": np.array([3.0]),
    None: np.array([1.0, 2.0, 3.0, 4.0]),
}


@pytest.mark.parametrize("max_bracket_rows", [1_000_000, 3])
def test_quantiles_match_numpy_regardless_of_bracket_size(spark, max_bracket_rows):
    rows = [(name, float(value)) for name, values in GROUPS.items() for value in values]
    rows += [("single", None), ("single", float("nan")), ("no value", None)]
    df = make_df(spark, "name string, x double", rows).repartition(5)
    probabilities = list(PROBABILITIES.values())
    assert_rows_equal(
        compute_exact_quantiles(df, ["name"], "x", PROBABILITIES, max_bracket_rows),
        [(name, *np.quantile(x, probabilities).tolist()) for name, x in GROUPS.items()],
    )


def test_integer_rank_returns_exact_value(spark):
    df = make_df(spark, "x int", range(101))
    assert compute_exact_quantiles(df, [], "x", {"p": 0.57}).first().p == 57.0


def test_quantiles_include_infinite_values(spark):
    df = make_df(spark, "x double", [float("-inf"), 1.0, float("inf")])
    result_df = compute_exact_quantiles(
        df, [], "x", {"low": 0.0, "middle": 0.5, "high": 1.0}
    )
    assert tuple(result_df.first()) == (float("-inf"), 1.0, float("inf"))
