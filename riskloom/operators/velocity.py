"""Transaction velocity: counts and amounts per customer over time windows."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import named, all_not_null
from riskloom.functions.numeric import mean, as_numeric, total
from riskloom.functions.sketches import QUANTILE_ACCURACY
from riskloom.functions.times import (
    hour_start,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    day_start,
    month_start,
    week_start,
)
from riskloom.operators.fraud import filter_high_value
from riskloom.schemas import MONEY_TOTAL, TRANSACTION_COLUMNS, TransactionColumns

HOUR = timedelta(hours=1)
# A customer with at least this many transactions within an hour breaches the velocity limit.
VELOCITY_LIMIT = 5

# Functions that map a date to the last day of its calendar period.
PERIOD_END_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "week": lambda day: F.date_add(week_start(day), 6),
    "month": F.last_day,
    "quarter": lambda day: F.last_day(F.add_months(F.trunc(day, "quarter"), 2)),
    "year": lambda day: F.make_date(F.year(day), F.lit(12), F.lit(31)),
}
# Accepted window units, as names and pandas frequency aliases. Uppercase M means month.
PERIOD_ALIASES = {
    "week": ("week", "W"),
    "month": ("month", "M", "ME"),
    "quarter": ("quarter", "Q", "QE"),
    "year": ("year", "Y", "YE"),
}
DURATION_ALIASES = {
    "seconds": ("second", "seconds", "s", "S"),
    "minutes": ("minute", "minutes", "min", "T"),
    "hours": ("hour", "hours", "h", "H"),
    "days": ("day", "days", "d", "D"),
}


def _parse_window(window: str | timedelta) -> str | timedelta:
    """Parse ``window`` into a positive duration or the name of a single calendar period."""
    if isinstance(window, timedelta) and window > timedelta(0):
        return window
    if match := re.fullmatch(r"([1-9][0-9]*)? ?([A-Za-z]+)", str(window)):
        count, unit = int(match[1] or 1), match[2]
        for name, aliases in DURATION_ALIASES.items():
            if unit in aliases:
                return timedelta(**{name: count})
        for name, aliases in PERIOD_ALIASES.items():
            if unit in aliases and count == 1:
                return name
    raise ValueError(
        f"{window!r} is neither a positive duration nor one calendar period"
    )


def _window_start(
    transactions: DataFrame, event_time: Column, duration: timedelta
) -> Column:
    if duration == HOUR:
        return hour_start(event_time)
    # Durations that evenly divide a day align to any midnight, so skip the scan for the origin.
    origin = F.lit(0)
    if timedelta(days=1) % duration:
        origin = transactions.agg(epoch_micros(day_start(F.min(event_time)))).scalar()
    event_micros = epoch_micros(event_time)
    return from_epoch_micros(
        event_micros - F.pmod(event_micros - origin, F.lit(to_micros(duration)))
    )


def _aggregate_velocity(
    transactions: DataFrame, keys: Sequence[str], columns: TransactionColumns
) -> DataFrame:
    amount = as_numeric(transactions, columns.amount)
    return (
        transactions.where(all_not_null(columns.customer, columns.time))
        .groupBy(*map(named, keys))
        .agg(
            F.count(named(columns.key)).alias("txn_count"),
            F.count(amount).alias("amount_count"),
            total(amount).alias("amount_sum"),
            mean(amount).alias("amount_mean"),
        )
    )


def velocity(
    transactions: DataFrame,
    window: str | timedelta = HOUR,
    amount_threshold: float | Decimal | None = None,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Compute counts, sum and mean of amounts above ``amount_threshold`` per customer and window.

    A duration such as ``"1h"`` or ``"7 hours"`` gives tumbling windows aligned to midnight of the
    earliest day, keyed by ``window_start``. ``"week"``, ``"month"``, ``"quarter"`` and ``"year"``
    give calendar periods, keyed by ``period_end``. Empty windows are omitted.
    """
    window = _parse_window(window)
    filtered = filter_high_value(transactions, amount_threshold, columns=columns)
    event_time = named(columns.time)
    if window in PERIOD_END_FUNCTIONS:
        window_col = "period_end"
        window_expr = PERIOD_END_FUNCTIONS[window](F.to_date(event_time))
    else:
        window_col = "window_start"
        window_expr = _window_start(filtered, event_time, window)
    return _aggregate_velocity(
        filtered.withColumn(window_col, window_expr),
        [columns.customer, window_col],
        columns,
    )


def compute_velocity_totals(
    transactions: DataFrame,
    window: str | timedelta = HOUR,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Compute the count and sum of amounts per customer and window."""
    return velocity(transactions, window, columns=columns).drop(
        "txn_count", "amount_mean"
    )


def calendar_velocity(
    transactions: DataFrame,
    periods: Sequence[str],
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Compute ``velocity`` for several calendar ``periods`` in a single scan."""
    day = F.to_date(named(columns.time))
    period_structs = [
        F.struct(
            F.lit(period).alias("period"),
            PERIOD_END_FUNCTIONS[period](day).alias("period_end"),
        )
        for period in periods
    ]
    exploded = transactions.select("*", F.inline(F.array(*period_structs)))
    return _aggregate_velocity(
        exploded, ["period", columns.customer, "period_end"], columns
    )


def compute_rolling_velocity(
    transactions: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Compute each customer's count and sum over ``lookback``, up to and including each timestamp.

    Time is split into buckets of length ``lookback``. Each timestamp emits an entry event in its
    own bucket and an expiry event at the same offset in the next, so a rolling total is the
    previous bucket's carryover plus a running sum of entries minus expiries. This takes linear time
    (a sliding frame is quadratic) and limits each window partition to two buckets of a hot key.
    """
    event_micros = epoch_micros("transaction_date")
    offset = F.pmod(event_micros, F.lit(to_micros(lookback)))
    is_expiry = F.col("expires")
    events = (
        transactions.where(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id", "transaction_date")
        .agg(F.count("*").alias("count"), total("amount").alias("sum"))
        .withColumns({"offset": offset, "stretch": event_micros - offset})
        .withColumn("expires", F.explode(F.lit([False, True])))
        .withColumn(
            "stretch", F.col("stretch") + is_expiry.cast("long") * to_micros(lookback)
        )
    )
    bucket_window = Window.partitionBy("stretch", "customer_id").orderBy(
        "offset", is_expiry.desc()
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def rolling_sum(value: Column) -> Column:
        carryover = F.sum(F.when(is_expiry, value).otherwise(0)).over(full_window)
        return carryover + F.sum(F.when(is_expiry, -value).otherwise(value)).over(
            running_window
        )

    totals = events.select(
        "customer_id",
        "transaction_date",
        "expires",
        rolling_sum(F.col("count")).alias("txn_count"),
        rolling_sum(F.col("sum")).cast(MONEY_TOTAL).alias("amount_sum"),
    )
    return totals.where(~is_expiry).drop("expires")


def find_velocity_breaches(
    transactions: DataFrame, limit: int = VELOCITY_LIMIT, lookback: timedelta = HOUR
) -> DataFrame:
    """Find timestamps where a customer has at least ``limit`` transactions within ``lookback``."""
    return compute_rolling_velocity(transactions, lookback).where(
        F.col("txn_count") >= limit
    )


def estimate_spend_quantiles(
    transactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of spend per customer and clock hour, for each month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    spend = F.col("amount_sum").cast("double")
    estimates = F.percentile_approx(spend, probabilities, QUANTILE_ACCURACY)
    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)), F.col("estimates")
    )
    return (
        compute_velocity_totals(transactions)
        .groupBy(month_start("window_start").alias("month"))
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "month",
            "n",
            F.explode(estimates_by_percentile).alias("percent", "estimate"),
        )
        .select("month", "percent", "n", "estimate")
    )
