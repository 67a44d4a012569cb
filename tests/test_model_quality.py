import statistics
from collections import defaultdict
from contextlib import suppress

from riskloom.plans.model_quality import (
    model_feature_monitor,
    risk_score_discrimination,
)
from tests import brute_force
from tests.support import assert_rows_equal


def test_feature_statistics_match_python_reference(spark, folder):
    feature_values = defaultdict(list)
    for row in brute_force.table(folder, "model_predictions"):
        version = row["model_version"]
        prediction_date = row["prediction_date"]
        raw_features = row["model_features"]
        if (
            version is not None
            and prediction_date
            and raw_features
            and raw_features.startswith("{")
        ):
            with suppress(brute_force.ConversionError):
                for feature, value in brute_force.features(raw_features).items():
                    feature_values[
                        version, prediction_date.replace(day=1), feature
                    ].append(value)

    def compute_stats(values):
        numbers = [float(value) for value in values if type(value) in (int, float)]
        summary = (
            (statistics.mean(numbers), min(numbers), max(numbers))
            if numbers
            else [None] * 3
        )
        return len(values), values.count(None), len(numbers), *summary

    expected = [
        (*key, *compute_stats(values)) for key, values in feature_values.items()
    ]
    assert_rows_equal(model_feature_monitor(spark, folder), expected)


def test_auc_matches_pairwise_concordance(spark, odd_dir):
    scores = defaultdict(list)
    for row in brute_force.table(odd_dir, "model_predictions"):
        if row["risk_score"] is not None:
            model_key = row["model_version"], row["prediction_type"]
            scores[model_key, row["actual_outcome"]].append(row["risk_score"])

    def compute_auc(model_key):
        pairs = [
            (bad, good)
            for bad in scores[model_key, "bad"]
            for good in scores[model_key, "good"]
        ]
        return statistics.mean((bad > good) + (bad == good) / 2 for bad, good in pairs)

    result_df = risk_score_discrimination(spark, odd_dir).filter("auc IS NOT NULL")
    expected = [(*row[:2], compute_auc(row[:2])) for row in result_df.collect()]
    assert expected
    assert_rows_equal(
        result_df.select("model_version", "prediction_type", "auc"), expected
    )
