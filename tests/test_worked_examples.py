"""Test queries on small boundary-case inputs against hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from riskloom.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, payment

at = datetime.fromisoformat
day = date.fromisoformat
EXAMPLES = {}


def example(worked):
    """Register a function that returns source tables and expected rows for the query of the same name."""
    EXAMPLES[worked.__name__] = worked
    return worked


def make_profile(customer, **columns):
    return {"customer_id": customer, **columns}


def make_application(application_id, applied_on=None, customer="C1", **columns):
    applied_on = day(applied_on) if applied_on else None
    return {
        "application_id": application_id,
        "customer_id": customer,
        "application_date": applied_on,
        **columns,
    }


def make_prediction(outcome=None, probability=None, made="2024-01-01", **columns):
    return {
        "model_version": "v1",
        "prediction_type": "fraud",
        "customer_id": "C1",
        "prediction_date": day(made),
        "fraud_probability": Decimal(probability) if probability else None,
        "actual_outcome": outcome,
        **columns,
    }


def landing(dataset, *records):
    column_names = ("file_name", "header_line", "csv_line")
    rows = [dict(zip(column_names, record), dataset=dataset) for record in records]
    return {
        "landing_records": [dict(row, record_id=n) for n, row in enumerate(rows, 1)]
    }


@example
def primary_key_violations():
    rows = [
        make_profile("A"),
        make_profile("A"),
        make_profile("a"),
        make_profile(""),
        make_profile("", city="X"),
    ]
    return {"customer_profiles": [*rows, make_profile(None)]}, [
        ("customer_profiles", "A", "duplicate_key", 2, 1),
        ("customer_profiles", "", "duplicate_key", 2, 2),
        ("customer_profiles", None, "null_key", 1, 1),
    ]


@example
def foreign_key_violations():
    orphan_row = payment(None, customer_id="C1 ")
    return {
        "customer_profiles": [
            make_profile("C1"),
            make_profile("C1"),
            make_profile(None),
        ],
        "credit_bureau_data": [make_profile("c1")],
        "transaction_data": [
            payment(1),
            payment(2, customer_id=None),
            orphan_row,
            orphan_row,
        ],
    }, [("credit_bureau_data", "c1", "c1"), *[("transaction_data", None, "C1 ")] * 2]


@example
def stored_key_conflicts():
    lines = ["x,C1,too many", 'x,"C1"', "x,C1", "x,NA", "x,C2"]
    return {
        **landing(
            "customer_profiles",
            *(("f", "customer_age,customer_id", line) for line in lines),
        ),
        "customer_profiles": [make_profile("C1")] * 3
        + [make_profile("NA"), make_profile(None)],
        "credit_bureau_data": [make_profile("C2")],
    }, [("customer_profiles", "C1", 2, 2, 3)]


@example
def delivery_scan():
    header = (
        "customer_id,credit_score,number_of_accounts,payment_history,public_records,b,A"
    )
    records = [
        ("f", header, 'C1,NA,"",1,na,,x'),
        ("f", header, "C2,cut"),
        ("f", "z,z", "1,2"),
    ]
    missing_columns = "credit_history_length,credit_utilization,total_credit_limit"
    return landing("credit_bureau_data", *records), [
        ("credit_bureau_data", "f", 3, 2, 3, missing_columns, "A,b")
    ]


@example
def column_ranges():
    return {
        "customer_profiles": [
            make_profile(None, customer_age=-3),
            make_profile("C1", customer_age=240),
        ],
        "credit_bureau_data": [make_profile("C9", credit_utilization=Decimal("1.250"))],
    }, [
        ("customer_profiles", "behavioral_score", None, None),
        ("customer_profiles", "credit_score", None, None),
        ("customer_profiles", "customer_age", -3.0, 240.0),
        ("credit_bureau_data", "credit_utilization", 1.25, 1.25),
        ("credit_bureau_data", "payment_history", None, None),
    ]


@example
def transaction_preview():
    earliest_rows = [payment(key, "2024-01-01", 0) for key in (10, 9, 9, None)]
    outlier = payment(7, "2024-01-02", 100)
    rows = [payment(n, "2024-01-03", 0) for n in range(6)] + [
        outlier,
        *reversed(earliest_rows),
    ]

    def to_preview_row(row):
        ts = row["transaction_date"]
        return row["transaction_id"], "C1", ts, row["amount"], *[None] * 6, ts

    first_five = [
        ("all", n, 11, *to_preview_row(row))
        for n, row in enumerate([*earliest_rows, outlier], 1)
    ]
    return {"transaction_data": rows}, [
        *first_five,
        ("anomalies", 1, 1, *to_preview_row(outlier)),
    ]


@example
def monthly_risk_metrics():
    rows = [
        make_application(
            "A", "2024-01-31", loan_amount=10, credit_score=599, default_flag=1
        ),
        make_application("A", "2024-01-01"),
        *[make_application("B", "2024-03-01", credit_score=600, default_flag=0)] * 3,
        make_application("C", None, default_flag=1),
    ]
    return {"credit_applications": rows}, [
        (day("2024-01-01"), 2, 10, 1.0, 599.0, 0.5, 1.0),
        (day("2024-03-01"), 3, 0, 0.0, 600.0, 0.0, 0.25),
    ]


@example
def customer_segment_risk():
    profiles = [make_profile("C1", risk_segment="A")] * 2 + [
        make_profile("C2", city=c) for c in "XY"
    ]
    rows = [
        make_application("A", default_flag=int(n == 0), credit_score=700)
        for n in range(8)
    ]
    rows.append(make_application("B", customer="C2"))
    return {"customer_profiles": profiles, "credit_applications": rows}, [
        ("risk_segment", "A", 8, 1, 0.12, 700.0, None)
    ]


@example
def customer_risk_profiles():
    first_ts = "2024-01-01 05:59:59"
    last_ts = "2024-01-01 06:00"
    rows = [
        payment(1, first_ts, 3, location="a", fraud_flag=1),
        payment(2, last_ts, location="Z"),
    ]
    rows += [
        payment(3, amount=-1),
        payment(4, customer_id="C2"),
        payment(5, customer_id=None),
    ]
    return {"transaction_data": rows}, [
        ("C1", 3, 2, 1.0, 1.0, at(first_ts), at(last_ts), 2, "Z", None, 5, 0.5),
        ("C2", 1, 0, None, None, None, None, 0, None, None, None, None),
    ]


@example
def customer_risk_overview():
    scores = [
        ("2024-01-01", 9),
        ("2024-01-02", 4),
        ("2024-01-02", 5),
        ("2024-01-03", None),
    ]
    return {
        "customer_profiles": [
            make_profile("C1", risk_segment="A"),
            make_profile("C2"),
            make_profile(None),
        ],
        "credit_bureau_data": [make_profile("C1", credit_score=700)] * 2
        + [make_profile("C2", credit_score=score) for score in (1, 2)],
        "credit_applications": [make_application("A", loan_amount=5, default_flag=1)]
        * 2,
        "transaction_data": [
            payment(1, amount=7, fraud_flag=flag) for flag in (0, 1, None)
        ],
        "model_predictions": [
            make_prediction(made=scored_on, risk_score=score)
            for scored_on, score in scores
        ],
    }, [
        ("C1", "A", 700, 2, 10, 2, 3, 21, 1, 5),
        ("C2", None, None, 0, 0, 0, 0, 0, 0, None),
    ]


@example
def application_prior_activity():
    rows = [
        payment("day 91", "2023-12-31 23:59:59", 1),
        payment("day 90", "2024-01-01", 2, fraud_flag=1),
        payment("eve", "2024-03-30 23:59:59", 4),
        payment("late", "2024-03-01", 8, received_at=at("2024-03-31")),
        payment("same day", "2024-03-31", 16, received_at=at("2024-03-30")),
    ]
    applications = [make_application("A", "2024-03-31")] * 2 + [
        make_application("B", "2023-12-31")
    ]
    return {"transaction_data": rows, "credit_applications": applications}, [
        ("A", "C1", day("2024-03-31"), 2, 6, 1, at("2024-03-30 23:59:59")),
        ("B", "C1", day("2023-12-31"), 0, 0, 0, None),
    ]


@example
def amount_pattern_drift():
    amounts_by_date = {"2024-01-31": 1, "2024-02-01": 2, "2024-04-01": 2}
    rows = [
        payment(1, ts, amount, merchant_category="fuel")
        for ts, amount in amounts_by_date.items()
    ]
    # The proportions of two bins swap between 1.5/6 and 0.5/6.
    return {"transaction_data": rows}, [
        ("fuel", day("2024-02-01"), 1, 1, math.log(3) / 3)
    ]


@example
def behaviour_mix_drift():
    events = [("01-07", "A"), ("01-08", "A"), *[("01-14", "B")] * 3]
    events += [("01-08", None), ("01-22", "A")]
    rows = [
        payment(1, f"2024-{month_day}", location=location)
        for month_day, location in events
    ]
    week_start = day("2024-01-08")
    return {"transaction_data": rows}, [
        ("location", week_start, 4, 0.75, 1),
        ("hour", week_start, 5, 0.0, 0),
    ]


@example
def merchant_category_trends():
    flags = [(1, 1), (7, 0), (7, 0), (7, 0), (8, None)]
    common_fields = {"merchant_category": "fuel"}
    rows = [
        payment(1, f"2024-01-0{day_of_month}", 2, fraud_flag=flag, **common_fields)
        for day_of_month, flag in flags
    ]
    return {"transaction_data": rows}, [
        ("fuel", day("2024-01-01"), 1, 2, 1.0, 0, 1.0),
        ("fuel", day("2024-01-07"), 3, 6, 0.0, 0, 0.25),
        ("fuel", day("2024-01-08"), 1, 2, None, 3, 0.0),
    ]


@example
def geographic_dispersion():
    rows = [
        payment(1, "2024-01-01 23:59:59", location=location)
        for location in [*"aaBBb", None]
    ]
    rows += [payment(2, "2024-01-02", location=location) for location in "CD"]
    return {"transaction_data": rows}, [("C1", day("2024-01-01"), 5, 3, "B", 0.6)]


@example
def new_fraud_patterns():
    before_cutoff = "2024-05-31 23:59:59"
    cutoff = "2024-06-01"
    events = [("Old", before_cutoff, 1), ("Old", cutoff, 1), ("New", before_cutoff, 0)]
    events += [("New", cutoff, 1), (None, cutoff, 1)]
    common_fields = {"merchant_category": "fuel", "transaction_type": "card"}
    rows = [
        payment(1, ts, location=location, fraud_flag=flag, **common_fields)
        for location, ts, flag in events
    ]
    return {"transaction_data": rows}, [("fuel", "card", "New", 1, 1, 0, at(cutoff))]


@example
def fraud_probability_recalibration():
    outcomes = [
        ("bad", "0"),
        *[("good", "0.5")] * 3,
        ("bad", "1"),
        ("good", "1.001"),
        (None, "1"),
    ]
    return {"model_predictions": [make_prediction(*pair) for pair in outcomes]}, [
        ("v1", Decimal("0.000"), 1, 1, 0.25),
        ("v1", Decimal("0.500"), 3, 0, 0.25),
        ("v1", Decimal("1.000"), 1, 1, 1.0),
    ]


@example
def risk_score_lift():
    outcomes = [("bad", 9), ("good", 9), ("bad", 5), ("good", 1), ("pending", 10)]
    return {
        "model_predictions": [
            make_prediction(o, risk_score=score) for o, score in outcomes
        ]
    }, [
        ("v1", "fraud", 1, 2, 1, 9, 9, 0.5, 1.0, 0.5),
        ("v1", "fraud", 6, 1, 1, 5, 5, 1.0, 2.0, 1.0),
        ("v1", "fraud", 8, 1, 0, 1, 1, 0.0, 0.0, 1.0),
    ]


def make_decision_tables():
    labeled_decisions = [
        ("bad", "review"),
        ("good", "decline"),
        *[("good", "approve")] * 3,
    ]
    labeled_decisions.append(("good", "Review"))
    rows = [
        make_prediction(outcome, made="2024-03-31", business_decision=d)
        for outcome, d in labeled_decisions
    ]
    rows.append(make_prediction("bad", made="2024-04-01", business_decision="approve"))
    return {"model_predictions": rows}


@example
def false_positive_rates():
    return make_decision_tables(), [
        ("v1", "fraud", day("2024-03-01"), 1, 1, 0, 3, 1, 0.25, 1.0, 0.5),
        ("v1", "fraud", day("2024-04-01"), 0, 0, 1, 0, 0, None, 0.0, None),
    ]


@example
def fraud_threshold_sweep():
    rows = [
        make_prediction("bad", "1"),
        make_prediction("bad", "0.069"),
        make_prediction("good", "0.070"),
    ]
    expected_metrics = (
        [(2, 1, 1.0, 1.0)] * 7 + [(1, 1, 0.5, 1.0)] + [(1, 0, 0.5, 0.0)] * 93
    )
    return {"model_predictions": [*rows, make_prediction("good", "-0.001")]}, [
        ("v1", percent * Decimal("0.01"), *metrics)
        for percent, metrics in enumerate(expected_metrics)
    ]


@example
def prior_score_fraud_rates():
    scores = [("2020-01-01", "0.099"), ("2024-01-02", "0.5"), ("2024-01-02", "1")]
    flags = {
        "2024-01-02 23:59": 0,
        "2024-01-03": 1,
        "2020-01-01 12:00": None,
        None: None,
    }
    return {
        "model_predictions": [
            make_prediction(None, score, scored_on) for scored_on, score in scores
        ],
        "transaction_data": [
            payment(1, ts, fraud_flag=flag) for ts, flag in flags.items()
        ],
    }, [(0, 1, 0.0, 0.099), (9, 1, 1.0, 1.0), (-1, 2, None, None)]


@example
def segment_amount_thresholds():
    rows = [
        payment(1, "2024-01-01", 900),
        payment(1, "2024-01-02", 0),
        payment(2, amount=100),
    ]
    rows += [
        payment(3, amount=1, customer_id=None),
        payment(4, amount=2, customer_id="C9"),
    ]
    rows += [payment(key, amount=50, customer_id="C2") for key in (5, 6)]
    profiles = [
        make_profile("C1", risk_segment="A"),
        make_profile("C2", risk_segment="B"),
    ]
    return {"transaction_data": rows, "customer_profiles": profiles}, [
        ("2", "C1", "A", 100, 99.0),
        ("4", "C9", None, 2, 1.99),
    ]


@example
def step_up_authentication():
    times = ["09:00", "09:30", "09:30", "09:45", "10:00", "10:15"]
    categories = ["fuel", "food", "food", "food", None, "fuel"]
    rows = [
        payment(n, f"2024-01-01 {time}", merchant_category=category)
        for n, (time, category) in enumerate(zip(times, categories))
    ]
    return {"transaction_data": rows * 2}, [
        ("1", "C1", False, False, False, True),
        ("2", "C1", False, False, False, True),
        ("5", "C1", False, False, True, False),
    ]


@example
def screening_rule_backtest():
    location_rows = [
        payment(f"p{n}", amount=0, location="Port", fraud_flag=int(n < 10))
        for n in range(100)
    ]
    merchant_rows = [
        payment(f"b{n}", merchant_category="bets", fraud_flag=1) for n in range(99)
    ]
    velocity_rows = [
        payment(f"f{n}", f"2024-01-01 10:5{n}", fraud_flag=0 if n else None)
        for n in range(5)
    ]
    return {
        "transaction_data": [
            *location_rows,
            *merchant_rows,
            *velocity_rows,
            payment("x", amount=9, fraud_flag=1),
        ]
    }, [
        ("amount", 1, 0, 109, 94),
        ("velocity", 0, 4, 110, 90),
        ("location", 10, 90, 100, 4),
        ("merchant", 0, 0, 110, 94),
        ("any", 11, 94, 99, 0),
    ]


@example
def stream_file_ingest():
    lines = [
        ("a", "T1,x"),
        ("a", "T1,1.005"),
        ("a", "NA,2"),
        ("b", "T2,"),
        ("b", "T1,4"),
    ]
    records = [(file, "transaction_id,amount", line) for file, line in lines]
    return landing("transaction_data", *records), [
        ("a", 3, 2, 0, 1, Decimal("1.01")),
        ("b", 2, 0, 1, 1, 0),
    ]


@example
def stream_velocity_alerts():
    rows = [
        payment(n, f"2024-01-01 10:{minute}")
        for n, minute in enumerate([15, 30, 45, 59])
    ]
    rows += [
        rows[0],
        payment("in time", "2024-01-01 10:00", received_at=at("2024-01-01 11:00")),
    ]
    rows.append(
        payment("stale", "2024-01-01 10:20", received_at=at("2024-01-01 11:20:01"))
    )
    window_start = at("2024-01-01 10:00")
    return {"transaction_data": rows}, [
        ("C1", window_start, 5, window_start, at("2024-01-01 10:59"))
    ]


@example
def stream_geographic_dispersion():
    events = [
        ("10:30", "a"),
        ("10:59:59", "A"),
        ("11:00", "B"),
        ("11:10", "C"),
        ("11:20", "C"),
    ]
    rows = [
        payment(1, f"2024-01-01 {time}", location=location) for time, location in events
    ]
    rows.append(
        payment(2, "2024-01-01 10:00", location="D", received_at=at("2024-02-01"))
    )
    window_start = at("2024-01-01 10:00")
    return {"transaction_data": rows}, [
        ("C1", window_start, 3, window_start, at("2024-01-01 10:59:59"))
    ]


@example
def stream_new_category_alerts():
    events = [(1, "05-31 23:59:59", "fuel"), (2, "06-02", "fuel"), (9, "06-01", "Fuel")]
    events += [(10, "06-01", "Fuel"), (0, "06-03", "Fuel"), (None, "06-04", "food")]
    rows = [
        payment(key, f"2024-{ts}", key, merchant_category=category)
        for key, ts, category in events
    ]
    return {"transaction_data": rows}, [("C1", "Fuel", "10", at("2024-06-01"), 10)]


@example
def stream_segment_amount_alerts():
    rows = [payment(n, "2024-03-31", amount) for n, amount in enumerate([10, 20, 30])]
    rows += [
        payment("T", f"2024-04-0{d}", amount)
        for d, amount in enumerate([50, 50.01, 99], 1)
    ]
    return {
        "transaction_data": rows,
        "customer_profiles": [make_profile("C1", risk_segment="A")],
    }, [("T", "C1", "A", at("2024-04-02"), Decimal("50.01"), 50.0)]


@example
def stream_false_positive_monitor():
    return make_decision_tables(), [
        ("v1", day("2024-03-25"), 5, 4, 1, 0.25),
        ("v1", day("2024-04-01"), 1, 0, 0, None),
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")
    queries = discover_queries()

    def check_example(name):
        tables, expected = EXAMPLES[name]()
        assert_rows_equal(
            queries[name](spark, write_tables(base_dir / name, tables)), expected
        )

    tests = (
        item for item in request.session.items if item.function is test_worked_example
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_example, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(comparisons, name):
    comparisons[name].result()


def test_composite_risk_score_increases_with_components(spark, tmp_path):
    rows = [
        payment(1, "2024-01-01 23:00", 20, location="Port", fraud_flag=1),
        payment(
            2,
            "2024-01-02 00:00",
            10,
            location="Port",
            merchant_category="fuel",
            fraud_flag=1,
        ),
        payment(3, "2024-01-02 00:59", 30, merchant_category="fuel"),
    ]
    data_dir = write_tables(tmp_path, {"transaction_data": rows})
    scored = sorted(
        discover_queries()["composite_risk_score"](spark, data_dir).collect()
    )
    assert [row[1:5] for row in scored] == [(0, 1, 0, 0), (1, 2, 1, 0), (1, 2, 0, 0)]
    assert 0 <= scored[0].risk_score < scored[2].risk_score < scored[1].risk_score <= 1
