import pytest
from pyspark.errors import AnalysisException

from riskloom.jobs.credit_study import run_credit_study
from riskloom.jobs.fraud_study import run_fraud_screening, run_fraud_study
from riskloom.schemas import ApplicationColumns, TransactionColumns
from tests.support import assert_rows_equal, payment, make_transactions_df, write_files

TRANSACTIONS_CSV = """transaction_id,customer_id,transaction_date,amount,location,fraud_flag
T1,C1,01/02/2024 10:00:00,5,Town,1
T2,C1,2024-01-02 10:30:00,NA,Town,0
"""


def test_fraud_study_writes_all_tables_and_refuses_to_overwrite(spark, tmp_path):
    source = write_files(tmp_path / "in", {"t.csv": TRANSACTIONS_CSV})
    report_dir = tmp_path / "report"
    summary = {
        row[:2]: row.value
        for row in run_fraud_study(spark, source, str(report_dir)).collect()
    }
    assert (summary["hour", "10"], summary["location", "Town"]) == (2, 0.5)
    assert {
        table.name: spark.read.parquet(str(table)).count()
        for table in report_dir.iterdir()
    } == {
        "shape": 1,
        "sample": 2,
        "histogram": 50,
        "hours": 1,
        "anomalies": 0,
        "velocity": 1,
        "velocity_summary": 2,
        "locations": 1,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run_fraud_study(spark, source, str(report_dir))


def test_screening_accepts_custom_columns_window_and_threshold(spark, tmp_path):
    rows = [
        payment(
            day,
            f"2024-01-0{day}",
            10,
            location="Town",
            merchant_category="fuel",
            fraud_flag=1,
        )
        for day in (6, 7, 8)
    ]
    column_mapping = {"location": "merchant_location", "fraud_flag": "is_fraud"}
    summary_df = run_fraud_screening(
        make_transactions_df(spark, rows).withColumnsRenamed(column_mapping),
        str(tmp_path),
        columns=TransactionColumns(location="merchant_location", flag="is_fraud"),
        window="week",
        min_transactions=3,
    )
    assert sorted(summary_df.collect()) == [
        ("anomalies", "all", 0, None),
        ("location", "Town", 3, 10.0),
        ("merchant", "fuel", 3, 1.0),
        ("velocity", "all", 3, 20.0),
    ]


def test_screening_omits_peak_hour_when_all_amounts_are_null(spark, tmp_path):
    summary_df = run_fraud_screening(
        make_transactions_df(spark, [payment(1, "2024-01-01")]), str(tmp_path)
    )
    assert_rows_equal(
        summary_df, [("anomalies", "all", 0, None), ("velocity", "all", 1, None)]
    )


def test_credit_study_skips_missing_numeric_columns(spark, tmp_path):
    csv_text = "region,loan_amount,credit_score,savings,default\nN,10,500,1,True\nN,10,NA,,False\n"
    summary_df = run_credit_study(
        spark,
        write_files(tmp_path / "in", {"a.csv": csv_text}),
        str(tmp_path / "report"),
        numeric_columns=["credit_score", "savings", "annual_income"],
        segment="region",
        columns=ApplicationColumns(flag="default"),
    )
    metrics = {row[:3]: row.value for row in summary_df.collect()}
    assert metrics["portfolio", "all", "high_risk_proportion"] == 1
    assert metrics["segment", "N", "default_rate"] == 0.5
    assert sum(section == "correlation" for section, _, _ in metrics) == 9
