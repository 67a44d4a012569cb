"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import mean, sample_std


def add_standardised_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector of z-scores for ``columns``, using the sample standard deviation.

    A constant column becomes 0.
    """
    stats = df.agg(
        *(F.struct(mean(name), sample_std(name)) for name in columns)
    ).first()
    z_scores = [
        (F.col(name) - col_mean) / col_std if col_std else F.lit(0.0)
        for name, (col_mean, col_std) in zip(columns, stats)
    ]
    return df.withColumn("features", array_to_vector(F.array(*z_scores)))
