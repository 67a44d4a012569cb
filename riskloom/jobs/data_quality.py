"""Data quality reports, and table-wide imputation and capping using approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.operators.cleaning import apply_limits, compute_approx_limits, filled
from riskloom.operators.profiling import (
    FULL_QUALITY_SCORE,
    HIGH_CARDINALITY_PENALTY,
    inspect_tables,
)
from riskloom.sources.scratch import write_and_read
from riskloom.sources.tables import create_summary_df

_CLEANING_REPORT_SCHEMA = (
    "column_name string, row_count bigint, filled_count bigint, fill_value double, "
    "cap_value double, capped_count bigint"
)


def _format_report() -> Column:
    flagged_columns = F.array_remove(F.split("high_cardinality_columns", ","), "")
    issue_template = (
        f"Issue: nearly every %s is different ({HIGH_CARDINALITY_PENALTY} points off)"
    )
    return F.concat_ws(
        "\n",
        F.format_string("Table: %s", "table_name"),
        F.format_string("Shape: %d rows, %d columns", "row_count", "column_count"),
        F.format_string(f"Quality: %d of {FULL_QUALITY_SCORE}", "quality_score"),
        F.transform(
            flagged_columns, lambda name: F.format_string(issue_template, name)
        ),
    )


def run_inspection(tables: Mapping[str, DataFrame], report_dir: str) -> DataFrame:
    """Profile ``tables``, write a text report for each, and return one row per table."""
    findings = write_and_read(inspect_tables(tables), f"{report_dir}/findings")
    reports = findings.select("table_name", _format_report().alias("report"))
    reports.write.partitionBy("table_name").text(f"{report_dir}/reports")
    return findings


def impute_and_cap_approx(
    df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    """Impute and cap ``df`` using approximate quantiles, write it, and return a per-column report.

    The counts are exact and are collected as observed metrics during the write.
    """
    limits = compute_approx_limits(df, columns)
    observation = Observation()
    metric_exprs = [F.count("*").alias("rows")]
    for index, (name, limit) in enumerate(limits.items()):
        metric_exprs += [
            F.count_if(filled(df, name, None).isNull()).alias(f"gaps_{index}"),
            F.count_if(filled(df, name, limit.fill) > F.lit(limit.cap)).alias(
                f"above_{index}"
            ),
        ]
    apply_limits(df.observe(observation, *metric_exprs), limits).write.parquet(path)
    metrics = observation.get
    report_rows = (
        {
            "column_name": name,
            "row_count": metrics["rows"],
            "filled_count": 0 if limit.fill is None else metrics[f"gaps_{index}"],
            "fill_value": limit.fill,
            "cap_value": limit.cap,
            "capped_count": metrics[f"above_{index}"],
        }
        for index, (name, limit) in enumerate(limits.items())
    )
    return create_summary_df(df.sparkSession, report_rows, _CLEANING_REPORT_SCHEMA)
