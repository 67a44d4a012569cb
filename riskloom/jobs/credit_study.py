"""Credit report job: cleaned applications, portfolio metrics, segments and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.reports import unpivot_metrics, section, write_tables
from riskloom.operators.cleaning import clean_numeric, get_existing_columns, parse_dates
from riskloom.operators.correlation import compute_correlation_matrix
from riskloom.operators.credit import RISK_FACTORS, compute_risk_metrics, segment_risk
from riskloom.operators.frames import union_by_name
from riskloom.schemas import APPLICATION_COLUMNS, APPLICATIONS, ApplicationColumns
from riskloom.sources.csv_files import STANDARD_CSV, CsvFormat, read_csv
from riskloom.sources.scratch import materialize, write_and_read


def run_credit_study(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    csv_format: CsvFormat = STANDARD_CSV,
    *,
    date_columns: Sequence[str] = ("application_date",),
    numeric_columns: Sequence[str] = RISK_FACTORS,
    segment: str = "loan_purpose",
    columns: ApplicationColumns = APPLICATION_COLUMNS,
) -> DataFrame:
    """Analyze an application CSV after imputing and capping its ``numeric_columns``.

    Listed columns missing from the file are skipped. Writes every table to ``report_dir`` and
    returns the metrics as rows of ``section``, ``item``, ``metric`` and ``value``.
    """
    applications = read_csv(spark, input_path, APPLICATIONS.fields, csv_format)
    parsed = materialize(parse_dates(applications, date_columns))
    cleaned = write_and_read(
        clean_numeric(parsed, numeric_columns), f"{report_dir}/applications"
    )
    features = get_existing_columns(cleaned, [*numeric_columns, columns.flag])
    tables = {
        "metrics": compute_risk_metrics(cleaned, columns=columns),
        "segments": segment_risk(cleaned, segment, columns=columns),
        "correlations": compute_correlation_matrix(cleaned, features),
    }
    report = write_tables(tables, report_dir)

    metric_columns = F.col("value"), F.col("metric")
    correlations = report["correlations"].withColumnsRenamed(
        {"feature_b": "metric", "corr": "value"}
    )
    return union_by_name(
        [
            section(
                "portfolio",
                unpivot_metrics(report["metrics"]),
                F.lit("all"),
                *metric_columns,
            ),
            section(
                "segment",
                unpivot_metrics(report["segments"], segment),
                F.col(segment),
                *metric_columns,
            ),
            section("correlation", correlations, F.col("feature_a"), *metric_columns),
        ]
    )
