"""Exact quantiles by histogram refinement, without a global sort or collecting a group's values.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Here the first scan
builds a log-scale histogram to find each target rank's bracket (the bin that contains it). Further
scans subdivide the brackets until they are small enough, and a final scan ranks the values inside
them. All scans aggregate before shuffling, and most tables need only two.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_of
from riskloom.functions.numeric import as_numeric
from riskloom.sources.scratch import materialize_with_metrics

# Maximum number of values that a single task ranks in the final scan.
MAX_BRACKET_ROWS = 1_000_000
BINS_PER_BRACKET = 4096
BINS_PER_POWER_OF_TWO = 64
# The smallest positive double is 2**-1074.
LOWEST_EXPONENT = -1075


def _magnitude(value: Column) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. Each bin is about 1% wide."""
    bin_index = F.floor(
        (F.log2(F.abs(value)) - LOWEST_EXPONENT) * BINS_PER_POWER_OF_TWO
    )
    return F.when(value == 0, 0).otherwise(F.signum(value).cast("long") * bin_index)


def _bin_aggs() -> list[Column]:
    return [
        F.count("_value").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _preceding_row_count(*partition_cols: str) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*partition_cols).orderBy("_low")
    ) - F.col("_size")


def _contains_rank() -> Column:
    return F.col("_rank").between(F.col("_below"), F.col("_below") + F.col("_size") - 1)


def _build_initial_brackets(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    target_ranks = [rank.cast("long") for rank in ranks]
    return (
        values.groupBy(*keys, "_magnitude")
        .agg(*_bin_aggs(), F.count_if(F.isnull("_value")).alias("missing"))
        .withColumns(
            {
                "n": F.sum("_size").over(group_window),
                "missing": F.sum("missing").over(group_window),
                "_below": _preceding_row_count(*keys),
            }
        )
        .withColumn("_rank", F.explode(F.array_distinct(F.array(*target_ranks))))
        .filter(_contains_rank())
    )


def _refine_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Split each bracket into bins and keep the bin that contains its target rank."""
    join_condition = all_of(
        [
            *(F.col(f"v.{key}").eqNullSafe(F.col(f"b.{key}")) for key in keys),
            F.col("v._magnitude") == F.col("b._magnitude"),
            F.col("_value").between(F.col("_low"), F.col("_high")),
        ]
    )
    return (
        values.alias("v")
        .join(brackets.alias("b"), join_condition)
        .select("b.*", "_value")
        # Also grouping by magnitude would lock in the join's partitioning, including any key skew.
        .groupBy(*keys, "_rank", "n", "missing", "_below", bin_expr.alias("_slice"))
        .agg(*_bin_aggs(), F.min("_magnitude").alias("_magnitude"))
        .withColumn("_below", F.col("_below") + _preceding_row_count(*keys, "_rank"))
        .filter(_contains_rank())
        .drop("_slice")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Sequence[Column],
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> DataFrame:
    """Compute the values at the given zero-based ranks for each group with a non-null value.

    ``ranks`` are expressions over ``n`` and ``missing``, the group's non-null and null counts.
    The result contains the keys, both counts and ``at_rank``, a map from rank to value. Null keys
    form their own group.
    """
    values = df.select(*keys, as_numeric(df, value_col).cast("double").alias("_value"))
    values = values.withColumn("_magnitude", _magnitude(F.col("_value")))
    has_multiple_values = F.col("_low") < F.col("_high")
    normalized_value = (F.col("_value") - F.col("_low")) / (
        F.col("_high") - F.col("_low")
    )
    equal_width_bin = F.when(
        has_multiple_values, F.floor(normalized_value * BINS_PER_BRACKET)
    )

    brackets = _build_initial_brackets(values, keys, ranks)
    while True:
        brackets, metrics = materialize_with_metrics(
            brackets, largest=F.max(F.when(has_multiple_values, F.col("_size")))
        )
        if (metrics["largest"] or 0) <= max_bracket_rows:
            break
        brackets = _refine_brackets(values, brackets, keys, equal_width_bin)
    return (
        _refine_brackets(values, brackets, keys, F.col("_value"))
        .groupBy(*keys, "n", "missing")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias(
                "at_rank"
            )
        )
    )


def _fractional_rank(probability: float, count: Column) -> Column:
    """Return the rank p(n - 1), using decimal arithmetic so that integer ranks stay exact."""
    return F.lit(Decimal(str(probability))) * (count - 1)


def neighbouring_ranks(probability: float, count: Column) -> list[Column]:
    """Return the lower and upper ranks that bound a quantile of ``count`` values."""
    position = _fractional_rank(probability, count)
    return [F.floor(position).cast("long"), F.ceil(position).cast("long")]


def interpolate_quantile(
    probability: float, count: Column, value_at: Callable[[Column], Column]
) -> Column:
    """Linearly interpolate a quantile between the values at its neighbouring ranks."""
    lower_rank, upper_rank = neighbouring_ranks(probability, count)
    low = value_at(lower_rank)
    high = value_at(upper_rank)
    fraction = (_fractional_rank(probability, count) - lower_rank).cast("double")
    return F.when(low == high, low).otherwise(low + (high - low) * fraction)


def value_at_rank(rank: Column) -> Column:
    """Look up the value at ``rank`` in the result of ``compute_order_statistics``."""
    return F.try_element_at("at_rank", rank)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> DataFrame:
    """Compute each group's interpolated quantile per named probability, omitting all-null groups."""
    ranks = [
        rank
        for p in probabilities.values()
        for rank in neighbouring_ranks(p, F.col("n"))
    ]
    quantiles = [
        interpolate_quantile(probability, F.col("n"), value_at_rank).alias(name)
        for name, probability in probabilities.items()
    ]
    return compute_order_statistics(
        df, keys, value_col, ranks, max_bracket_rows
    ).select(*keys, *quantiles)


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (``column_index``, ``value``) rows to process them in one scan."""
    values = F.array(*(as_numeric(df, name).cast("double") for name in columns))
    return df.select(F.posexplode(values).alias("column_index", "value"))
