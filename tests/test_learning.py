import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from riskloom.learning.behaviour import add_behaviour_features
from riskloom.learning.emerging import Search, find_emerging_groups
from riskloom.learning.fraud_model import train_fraud_model
from riskloom.learning.segments import FEATURES
from riskloom.operators.credit import RISK_FACTORS
from riskloom.plans import learning
from riskloom.plans.sql_parts import CURRENT_TRANSACTIONS
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, data_dir, payment, make_transactions_df

SCORED_ROWS_SQL = {
    learning.fraud_classifier: f"""
        SELECT transaction_id, fraud_flag FROM {CURRENT_TRANSACTIONS}
        WHERE transaction_date >= '2024-05-01'""",
    learning.default_classifier: """
        SELECT application_id, default_flag FROM (SELECT DISTINCT * FROM credit_applications)
        QUALIFY count(application_id) OVER (PARTITION BY application_id) = 1
            AND application_date >= '2024-01-01'""",
}
parametrize_classifiers = pytest.mark.parametrize(
    "query", SCORED_ROWS_SQL, ids=lambda query: query.__name__
)


def write_relabelled_tables(output_dir, label_fn):
    """Write the edge-case tables with each label replaced by ``label_fn(label, is_holdout)``."""
    tables = generate_edge_case_tables(seed=1)
    for name, label_col, date_col, cutoff in (
        ("transaction_data", "fraud_flag", "transaction_date", datetime(2024, 5, 1)),
        ("credit_applications", "default_flag", "application_date", date(2024, 1, 1)),
    ):
        tables[name] = [
            {
                **row,
                label_col: label_fn(
                    row[label_col], (row[date_col] or cutoff) >= cutoff
                ),
            }
            for row in tables[name]
        ]
    return write_tables(output_dir, tables)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


@parametrize_classifiers
def test_classifier_scores_every_holdout_row(spark, folder, tmp_path, query):
    scores_df = query(spark, folder, str(tmp_path))
    assert_matches_sql(
        scores_df.select(scores_df.columns[:2]), SCORED_ROWS_SQL[query], folder
    )
    assert all(0 <= row[2] <= 1 for row in scores_df.collect())


@pytest.mark.parametrize(
    ("query", "scale", "least_auc"),
    [
        (learning.fraud_classifier, "sf0.01", 0.8),
        (learning.default_classifier, "sf0.01", 0.68),
        (learning.default_classifier, "sf0.1", 0.76),
    ],
)
def test_holdout_metrics_meet_thresholds_and_match_report(
    spark, tmp_path, query, scale, least_auc
):
    scores_pdf = query(spark, data_dir(scale), str(tmp_path)).toPandas().dropna()
    labels = scores_pdf.iloc[:, 1]
    probabilities = scores_pdf.iloc[:, 2]
    positives = labels.sum()
    negatives = (1 - labels).sum()
    auc = (probabilities.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives
    assert auc >= least_auc
    assert log_loss(labels, probabilities) < log_loss(labels, labels.mean())
    report = spark.read.json(str(tmp_path / "quality")).first()
    assert report.auc == pytest.approx(auc)
    assert report.log_loss == pytest.approx(log_loss(labels, probabilities))
    assert spark.read.json(str(tmp_path / "model" / "fit.json")).first().converged


def test_training_reports_non_convergence_at_max_iterations(spark, tmp_path):
    rows = [
        payment(n, amount=n, location=str(n % 5), fraud_flag=int(n % 7 < 2))
        for n in range(90)
    ]
    summary = train_fraud_model(
        add_behaviour_features(make_transactions_df(spark, rows)),
        f"{tmp_path}/m",
        max_iterations=1,
    )
    assert (summary.iterations, summary.converged) == (1, False)


@parametrize_classifiers
def test_holdout_labels_do_not_leak(spark, odd_dir, tmp_path, query):
    def predict_probabilities(source_dir, run_name):
        return {
            row[0]: row[2]
            for row in query(spark, source_dir, str(tmp_path / run_name)).collect()
        }

    flipped_dir = write_relabelled_tables(
        tmp_path / "data",
        lambda label, is_holdout: int(not label) if is_holdout else label,
    )
    assert predict_probabilities(flipped_dir, "a") == pytest.approx(
        predict_probabilities(odd_dir, "b"), abs=1e-9
    )


@parametrize_classifiers
def test_single_class_training_predicts_constant_probability(spark, tmp_path, query):
    source_dir = write_relabelled_tables(
        tmp_path / "data", lambda label, is_holdout: label if is_holdout else 0
    )
    assert (
        len(
            {
                row[2]
                for row in query(spark, source_dir, str(tmp_path / "out")).collect()
            }
        )
        == 1
    )


def test_odds_ratios_match_newton_method_reference(spark, folder):
    columns = [*RISK_FACTORS, "default_flag"]
    pdf = pd.DataFrame(
        brute_force.table(folder, "credit_applications"), columns=columns
    )
    pdf = pdf.dropna().astype(float)
    result = learning.default_risk_drivers(spark, folder).collect()
    if pdf.empty:
        assert result == []
        return
    labels = pdf.pop("default_flag").to_numpy()
    design_matrix = ((pdf - pdf.mean()) / pdf.std()).assign(intercept=1.0)
    x = design_matrix.to_numpy()
    penalty = np.diag([1.0, 1, 1, 1, 0])
    weights = np.zeros(5)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probabilities * (1 - probabilities)) @ x + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - labels) + penalty @ weights
        )
    expected = dict(zip(design_matrix, np.exp(weights)))
    assert {row.term: row.odds_ratio for row in result} == pytest.approx(
        expected, rel=1e-5
    )
    assert {row.row_count for row in result} == {len(pdf)}


def test_segment_features_match_reference_sql(spark, folder, tmp_path):
    reference_sql = """
        SELECT customer_id, ln(1 + count(*)) AS log_count,
               coalesce(ln(1 + avg(abs(amount))), 0) AS log_amount,
               coalesce(avg((hour(transaction_date) <= 5)::INT), 0) AS night_share,
               coalesce(list_max(map_values(histogram(location))) / count(location), 0)
                   AS top_location_share,
               coalesce(list_max(map_values(histogram(merchant_category)))
                        / count(merchant_category), 0) AS top_category_share
        FROM transaction_data WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    segments_df = learning.customer_behaviour_segments(spark, folder, str(tmp_path))
    assert_matches_sql(segments_df.drop("segment"), reference_sql, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_five_segments_explain_at_least_40_percent_of_variance(spark, tmp_path, scale):
    segments_df = learning.customer_behaviour_segments(
        spark, data_dir(scale), str(tmp_path)
    )
    customers_pdf = segments_df.toPandas()
    features = customers_pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(customers_pdf["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.6 * (scaled**2).to_numpy().sum()
    segment_sizes = pd.read_parquet(tmp_path / "segments").set_index("segment")[
        "customer_count"
    ]
    assert segment_sizes.to_dict() == customers_pdf["segment"].value_counts().to_dict()
    assert set(segment_sizes.index) == set(range(5))


def test_emerging_fraud_excludes_normal_traffic_and_known_fraud(spark, tmp_path):
    rng = random.Random(11)

    def generate_transactions(
        id_prefix, count, day_range, categories, locations, fraud_flag
    ):
        for n in range(count):
            timestamp = datetime(2024, 1, 1) + timedelta(days=rng.uniform(*day_range))
            yield payment(
                f"{id_prefix}-{n}",
                str(timestamp),
                rng.randrange(1, 200),
                customer_id=f"C{rng.randrange(900)}",
                merchant_category=rng.choice(categories),
                location=rng.choice(locations),
                fraud_flag=fraud_flag,
            )

    rows = [
        *generate_transactions("town", 3000, (0, 180), ["food", "fuel"], ["Town"], 0),
        *generate_transactions("port", 3000, (0, 180), ["food"], ["Port"], 0),
        *generate_transactions("known", 50, (0, 100), ["gambling"], ["Town"], 1),
        *generate_transactions(
            "known-rising", 150, (150, 180), ["gambling"], ["Town"], None
        ),
        *generate_transactions("novel", 80, (150, 180), ["fuel"], ["Port"], None),
        payment("misdated", "2030-01-01"),
    ]
    source_dir = write_tables(tmp_path / "data", {"transaction_data": rows})
    groups = learning.emerging_fraud_types(
        spark, source_dir, str(tmp_path / "out")
    ).collect()
    assert [(row.pattern, row.txn_count) for row in groups] == [
        ("category: fuel, place: Port", 80)
    ]
    members_pdf = pd.read_parquet(tmp_path / "out" / "members")
    assert set(members_pdf["transaction_id"]) == {f"novel-{n}" for n in range(80)}


def test_every_qualifying_group_is_reported(spark):
    rows = [payment(n, "2024-01-01", location="Town") for n in range(3000)]
    rows += [payment(n, "2024-06-01", location=f"Port {n % 25}") for n in range(500)]
    features_df = add_behaviour_features(make_transactions_df(spark, rows))
    groups_df, members_df = find_emerging_groups(
        features_df, Search(datetime(2024, 6, 1), max_traits=1)
    )
    assert {row.pattern for row in groups_df.collect()} == {
        f"place: Port {n}" for n in range(25)
    }
    assert members_df.count() == 500


def test_emerging_fraud_returns_no_rows_for_empty_input(spark, empty_dir, tmp_path):
    assert learning.emerging_fraud_types(spark, empty_dir, str(tmp_path)).isEmpty()
