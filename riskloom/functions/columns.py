"""Helpers for referencing columns and combining predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the top-level column with exactly this name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return all_of(named(name).isNotNull() for name in names)


def fingerprint(names: Sequence[str]) -> list[Column]:
    """Return two hashes (128 bits in total) to shuffle in place of the named columns."""
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in names for expr in (named(name).isNull(), named(name))
    ]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)]
