"""Data cleaning: date parsing, imputation, outlier capping and model feature normalization.

All functions skip listed columns that are missing from the DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import named
from riskloom.functions.features import features_json
from riskloom.functions.numeric import as_numeric, integer_divide
from riskloom.functions.sketches import QUANTILE_ACCURACY
from riskloom.operators.quantiles import (
    unpivot_numeric_columns,
    compute_exact_quantiles,
    interpolate_quantile,
    neighbouring_ranks,
    compute_order_statistics,
    value_at_rank,
)
from riskloom.schemas import TEXT, TIME

CAP_PROBABILITY = 0.99


@dataclass(frozen=True)
class ColumnLimits:
    """Cleaning parameters for one column: ``fill`` replaces nulls and ``cap`` is the upper bound."""

    fill: float | None = None
    cap: float | None = None


def get_existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in dict.fromkeys(columns) if name in rows.columns]


def raise_on_failed_cast(name: str, converted: Column) -> Column:
    """Return ``converted``, failing the job if a non-null value in column ``name`` became null."""
    error_message = F.concat(F.lit(f"cannot convert {name}: "), named(name))
    return F.when(
        named(name).isNotNull(), F.coalesce(converted, F.raise_error(error_message))
    )


def parse_dates(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    pattern: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Convert ``columns`` to timestamps without time zone.

    Strings are parsed as ISO or month-first dates, or with a Spark datetime ``pattern`` if given.
    Unparseable strings fail the job when ``strict`` is true and become null otherwise.
    """

    def parse_column(name: str) -> Column:
        if rows.schema[name].dataType != TEXT:
            return named(name).cast(TIME)
        timestamp = (
            _parse_with_pattern(named(name), pattern)
            if pattern
            else _parse_default_formats(named(name))
        )
        return raise_on_failed_cast(name, timestamp) if strict else timestamp

    return rows.withColumns(
        {name: parse_column(name) for name in get_existing_columns(rows, columns)}
    )


def _parse_default_formats(text: Column) -> Column:
    year_first = F.regexp_replace(
        text, r"\A *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"
    )
    return F.translate(year_first, "/", "-").try_cast(TIME)


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.to_timestamp_ntz(F.when(is_parseable, text), F.lit(pattern))


def filled(rows: DataFrame, name: str, fill: float | None) -> Column:
    return F.coalesce(as_numeric(rows, name).cast("double"), F.lit(fill).cast("double"))


def apply_limits(rows: DataFrame, limits: Mapping[str, ColumnLimits]) -> DataFrame:
    """Cast columns to double, fill their nulls and cap their values. No rows are dropped."""

    def clean_column(name: str) -> Column:
        value = filled(rows, name, limits[name].fill)
        cap = F.lit(limits[name].cap).cast("double")
        return F.when(value > cap, cap).otherwise(value)

    return rows.withColumns(
        {name: clean_column(name) for name in get_existing_columns(rows, list(limits))}
    )


def _collect_limits(
    limits_df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnLimits]:
    """Collect one row of limits per column. Columns without values get empty limits."""
    limits = dict.fromkeys(columns, ColumnLimits())
    for row in limits_df.collect():
        fields = row.asDict()
        name = columns[fields.pop("column_index")]
        limits[name] = ColumnLimits(**fields)
    return limits


def _compute_quantile_limits(
    rows: DataFrame, columns: Sequence[str], **probabilities: float
) -> dict[str, ColumnLimits]:
    columns = get_existing_columns(rows, columns)
    quantiles = compute_exact_quantiles(
        unpivot_numeric_columns(rows, columns), ["column_index"], "value", probabilities
    )
    return _collect_limits(quantiles, columns)


def impute_median(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values with the exact median of their column."""
    return apply_limits(rows, _compute_quantile_limits(rows, columns, fill=0.5))


def cap_outliers(
    rows: DataFrame, columns: Sequence[str], probability: float = CAP_PROBABILITY
) -> DataFrame:
    """Cap each column at its exact ``probability`` quantile."""
    return apply_limits(rows, _compute_quantile_limits(rows, columns, cap=probability))


def compute_exact_limits(
    rows: DataFrame, columns: Sequence[str], probability: float = CAP_PROBABILITY
) -> dict[str, ColumnLimits]:
    """Compute each column's exact median and its exact quantile after median imputation.

    Imputation inserts a run of medians into the middle of the sorted values. Each rank of the
    imputed column therefore maps to the median or to a known rank of the original column, so one
    order-statistics search finds both limits.
    """
    columns = get_existing_columns(rows, columns)
    count = F.col("n")
    missing_count = F.col("missing")
    middle_rank = integer_divide(count + 1, F.lit(2))

    def to_original_rank(rank: Column) -> Column:
        return F.when(rank < middle_rank, rank).when(
            rank >= middle_rank + missing_count, rank - missing_count
        )

    def imputed_value_at_rank(rank: Column) -> Column:
        return F.coalesce(value_at_rank(to_original_rank(rank)), F.col("fill"))

    ranks = [
        *neighbouring_ranks(0.5, count),
        *map(to_original_rank, neighbouring_ranks(probability, count + missing_count)),
    ]
    limits = (
        compute_order_statistics(
            unpivot_numeric_columns(rows, columns), ["column_index"], "value", ranks
        )
        .withColumn("fill", interpolate_quantile(0.5, count, value_at_rank))
        .withColumn(
            "cap",
            interpolate_quantile(
                probability, count + missing_count, imputed_value_at_rank
            ),
        )
    )
    return _collect_limits(limits.select("column_index", "fill", "cap"), columns)


def compute_approx_limits(
    rows: DataFrame,
    columns: Sequence[str],
    probability: float = CAP_PROBABILITY,
    accuracy: int = QUANTILE_ACCURACY,
) -> dict[str, ColumnLimits]:
    """Approximate ``compute_exact_limits`` using mergeable quantile sketches.

    Requires two scans and no joins, regardless of input size.
    """
    columns = get_existing_columns(rows, columns)

    def compute_quantiles(
        fill_values: Sequence[float | None], quantile: float
    ) -> list[float | None]:
        sketches = [
            F.percentile_approx(filled(rows, name, fill), quantile, accuracy)
            for name, fill in zip(columns, fill_values)
        ]
        return list(rows.agg(*sketches).first()) if sketches else []

    medians = compute_quantiles([None] * len(columns), 0.5)
    return dict(
        zip(
            columns, map(ColumnLimits, medians, compute_quantiles(medians, probability))
        )
    )


def clean_numeric(
    rows: DataFrame, columns: Sequence[str], probability: float = CAP_PROBABILITY
) -> DataFrame:
    """Impute missing values with the median, then cap at the imputed column's quantile."""
    return apply_limits(rows, compute_exact_limits(rows, columns, probability))


def normalize_features(
    predictions: DataFrame, column: str = "model_features"
) -> DataFrame:
    """Add ``features_json``, its parse ``status`` and, for JSON objects, ``key_count``.

    The status is one of ``missing``, ``text``, ``object`` or ``unreadable``.
    """
    text = named(column)
    json_text = F.col("features_json")
    status = (
        F.when(text.isNull(), "missing")
        .when(~text.startswith("{"), "text")
        .when(json_text.isNotNull(), "object")
        .otherwise("unreadable")
    )
    return predictions.withColumn("features_json", features_json(text)).withColumns(
        {"status": status, "key_count": F.array_size(F.json_object_keys(json_text))}
    )
