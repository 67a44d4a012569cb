import json
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from riskloom.operators.cleaning import (
    cap_outliers,
    clean_numeric,
    impute_median,
    parse_dates,
)
from riskloom.plans.cleaning import normalize_model_features
from tests import brute_force
from tests.support import collect_column, make_df, collect_rows


def test_outlier_cap_is_computed_after_imputation(spark):
    cleaned_df = clean_numeric(
        make_df(spark, "x int", [1, 2, 3, 100, None]), ["x", "absent"]
    )
    assert collect_column(cleaned_df, "x") == pytest.approx([1, 2, 3, 96.12, 2.5])


@pytest.mark.parametrize("probability", [0.1, 0.5, 0.99])
def test_clean_numeric_matches_pandas_for_any_missing_value_count(spark, probability):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            f"gaps.{n}": np.append(rng.normal(0, 9, 12 - n), [np.nan] * n)
            for n in range(12)
        }
    )
    imputed_pdf = pdf.fillna(pdf.median())
    expected = imputed_pdf.clip(upper=imputed_pdf.quantile(probability), axis=1)
    cleaned_df = clean_numeric(spark.createDataFrame(pdf), list(pdf), probability)
    np.testing.assert_allclose(collect_rows(cleaned_df), expected)


@pytest.mark.parametrize("step", [impute_median, cap_outliers, clean_numeric])
def test_cleaning_skips_all_null_and_missing_columns(spark, step):
    df = make_df(spark, "x double, y string", [(None, "a"), (None, "b")])
    assert (
        collect_rows(step(df, ["x"]))
        == collect_rows(step(df, ["absent"]))
        == collect_rows(df)
    )


def test_cap_outliers_preserves_nulls_and_low_values(spark):
    capped_df = cap_outliers(make_df(spark, "x int", [-900, None, 0, 100]), ["x"])
    assert collect_column(capped_df, "x") == [-900, None, 0, pytest.approx(98)]


def test_parse_dates_accepts_string_and_date_columns(spark):
    rows = [("01/02/2024", date(2024, 5, 6)), (None, None)]
    df = make_df(spark, "text string, day date", rows)
    parsed_df = parse_dates(df, ["text", "day", "absent"])
    assert collect_rows(parsed_df) == [
        (datetime(2024, 1, 2), datetime(2024, 5, 6)),
        (None, None),
    ]


def test_parse_dates_matches_pandas_for_common_formats(spark):
    date_strings = [
        "2024-03-10 02:30",
        "2024-3-9",
        "2024/03/10",
        "3/9/2024 7:05",
        "2024-03-10T01:02:03.5",
    ]
    parsed_df = parse_dates(make_df(spark, "text string", date_strings), ["text"])
    assert collect_column(parsed_df, "text") == [
        pd.to_datetime(text) for text in date_strings
    ]


def test_invalid_dates_raise_only_in_strict_mode(spark):
    df = make_df(spark, "text string", ["10.03.2024 02:30", "soon"])
    with pytest.raises(PySparkException, match="cannot convert text: soon"):
        parse_dates(df, ["text"], pattern="dd.MM.yyyy HH:mm").collect()
    lenient_df = parse_dates(df, ["text"], pattern="dd.MM.yyyy HH:mm", strict=False)
    assert collect_column(lenient_df, "text") == [datetime(2024, 3, 10, 2, 30), None]


def test_normalized_features_match_python_reference(spark, folder):
    def reference_normalize(text):
        if text is None:
            return "missing", None, None
        try:
            value = brute_force.features(text)
        except brute_force.ConversionError:
            return "unreadable", None, None
        status_and_count = (
            ("object", len(value)) if isinstance(value, dict) else ("text", None)
        )
        return *status_and_count, json.dumps(value, sort_keys=True)

    actual = Counter(
        (
            prediction_id,
            status,
            count,
            text and json.dumps(json.loads(text), sort_keys=True),
        )
        for prediction_id, status, count, text in collect_rows(
            normalize_model_features(spark, folder)
        )
    )
    predictions = brute_force.table(folder, "model_predictions")
    assert actual == Counter(
        (row["prediction_id"], *reference_normalize(row["model_features"]))
        for row in predictions
    )
