"""Tests for CSV cell parsing and type conversion. All malformed input is synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.cells import cast_cell, split_line, to_local_time, to_number
from riskloom.functions.features import features_json
from riskloom.schemas import DATE, INT, MONEY, RATIO, TIME, Field
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import collect_column, make_df


def applied(spark, column_fn, texts):
    cells_df = make_df(spark, "cell string", texts).coalesce(1)
    return collect_column(
        cells_df.select(column_fn(F.col("cell")).alias("result")), "result"
    )


def test_split_line_matches_reference_for_all_short_lines(spark):
    lines = ["".join(chars) for n in range(7) for chars in product('a,"\n', repeat=n)]
    assert applied(spark, split_line, lines) == [
        brute_force.split(line) for line in lines
    ]


def test_split_line_preserves_very_long_cells(spark):
    text = 'say "hi", ' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    assert applied(spark, split_line, [f"1,{quoted},"]) == [["1", text, ""]]


@pytest.mark.parametrize("data_type", [INT, MONEY, RATIO, DATE, TIME], ids=str)
def test_cast_cell_matches_reference(spark, data_type):
    field = Field("cell", data_type)
    cells = [
        "".join(chars) for n in range(5) for chars in product("05.e- ", repeat=n + 1)
    ]
    cells += EDGE_CASE_NUMBERS + EDGE_CASE_DATES

    def convert_or_none(cell):
        try:
            return brute_force.convert_cell(cell, field)
        except brute_force.ConversionError:
            return None

    assert applied(spark, lambda cell: cast_cell(cell, field), cells) == list(
        map(convert_or_none, cells)
    )


def test_numbers_round_half_away_from_zero(spark):
    assert applied(spark, lambda c: to_number(c, INT), ["700.0", "2.5", "-2.5"]) == [
        700,
        3,
        -3,
    ]
    amounts = applied(
        spark, lambda c: to_number(c, MONEY), ["1.005", "1.004" + "9" * 60]
    )
    assert amounts == [Decimal("1.01"), Decimal("1.00")]


def test_extreme_exponents_do_not_hang_or_raise(spark):
    cells = [
        "0e999999999999",
        "1e-999999999",
        "1e-" + "9" * 20,
        "1e999999999",
        "1e2147483647",
    ]
    assert applied(spark, lambda cell: to_number(cell, MONEY), cells) == [
        0,
        0,
        0,
        None,
        None,
    ]


def test_preserves_timestamp_in_dst_gap(spark):
    assert applied(spark, to_local_time, ["03/10/2024 02:30:00"]) == [
        datetime(2024, 3, 10, 2, 30)
    ]


def test_feature_text_is_never_executed(spark, tmp_path):
    marker = tmp_path / "ran"
    assert applied(spark, features_json, [f"{{'a': open('{marker}', 'w')}}"]) == [None]
    assert not marker.exists()


def test_json_preserves_numeric_precision(spark):
    text = '{"exact": 0.12345678901234567890123, "huge": 1e999}'
    assert applied(spark, features_json, [text]) == [text]


def test_pathological_feature_text_returns_null(spark):
    deeply_nested = ["{'a': " * 5000, "{'a': " + "-" * 100_000 + "1}"]
    texts = [*deeply_nested, "{'a': '\0'}", "{[]: 1}", "{'a': 1j}"]
    assert applied(spark, features_json, texts) == [None] * len(texts)


TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", ": True", ": None", "'", '"', ", ", "\\", "é", "}", "\n"]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=2).map("".join)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e20, 1e20) | TEXTS


@settings(max_examples=15, deadline=None, database=None)
@given(
    objects=st.lists(
        st.dictionaries(TEXTS, SCALARS, max_size=3), min_size=20, max_size=40
    )
)
def test_objects_round_trip_through_python_repr_and_json(spark, objects):
    texts = [*map(repr, objects), *map(json.dumps, objects)]
    assert list(map(json.loads, applied(spark, features_json, texts))) == objects * 2
