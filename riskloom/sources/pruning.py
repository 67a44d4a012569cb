"""Page pruning for key lookups on sorted Parquet files.

Parquet stores min/max statistics per page, but compares them only with the bounds of a long ``IN``
list. Nearby keys are therefore merged into ranges, and sparse keys go into short ``IN`` lists,
costing one page read each regardless of table size. If the predicate would be too large, only the
widest gaps are skipped. Pruning affects how much data is scanned, never the query result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Writer options for key lookups: each key reads one page from every file whose range covers it.
PAGE_ROWS = 256
SMALL_PAGES = {"parquet.page.row.count.limit": str(PAGE_ROWS)}
# By default Spark pushes IN lists up to this length down to Parquet as individual values.
KEYS_PER_LIST = 10
# These limits bound predicate planning time and the keys collected to the driver at a time.
MAX_LISTED = 4096
MAX_RANGES = 192
MAX_COLLECTED = 10_000

Key = str | int | date
KeyRange = tuple[Key, Key]


def _key_distance(low: Key, high: Key) -> int:
    """Return the distance between two keys, comparing numeric string suffixes as numbers."""
    if not isinstance(low, str):
        return (high - low).days if isinstance(low, date) else high - low
    prefix_len = len(commonprefix([low, high]))
    if (
        len(low) == len(high) <= 64
        and (low[prefix_len:] + high[prefix_len:]).isdecimal()
    ):
        return int(high[prefix_len:]) - int(low[prefix_len:])
    start, end = (
        int.from_bytes(key.encode()[:64].ljust(64, b"\0")) for key in (low, high)
    )
    return end - start


def _collect_key_ranges(lookup_df: DataFrame, column: str) -> list[KeyRange]:
    """Collect sorted ranges covering all keys, one per key for up to ``MAX_COLLECTED`` keys.

    Larger key sets are split into about that many equal-sized chunks. The widest chunks are split
    recursively, since a single outlier key would otherwise hide the adjacent gap.
    """
    keys = lookup_df.select(column).dropna().distinct()
    key_rows = keys.limit(MAX_COLLECTED + 1).collect()
    if len(key_rows) <= MAX_COLLECTED:
        return sorted((key, key) for (key,) in key_rows)
    chunk_size = math.ceil(lookup_df.count() / MAX_COLLECTED)
    chunk_id = F.floor(F.monotonically_increasing_id() / chunk_size)
    chunks = keys.orderBy(column).withColumn("_stretch", chunk_id).groupBy("_stretch")
    ranges = [row[1:] for row in chunks.agg(F.min(column), F.max(column)).collect()]
    ranges.sort(key=lambda bounds: _key_distance(*bounds), reverse=True)
    widest_range_keys = _filter_by_ranges(keys, column, sorted(ranges[:MAX_RANGES]))
    return sorted(ranges[MAX_RANGES:] + _collect_key_ranges(widest_range_keys, column))


def compute_covering_ranges(
    lookup_df: DataFrame, column: str, keys_per_page: int = 1
) -> list[KeyRange]:
    """Return sorted ranges covering all keys, excluding gaps wide enough to contain a page.

    If there would be more than ``MAX_LISTED`` ranges, or more than ``MAX_RANGES`` multi-key ranges,
    only the widest gaps are excluded, leaving ``MAX_RANGES`` ranges in total.
    """
    base_ranges = _collect_key_ranges(lookup_df, column)
    gaps = {
        i: _key_distance(a[1], b[0])
        for i, (a, b) in enumerate(pairwise(base_ranges), 1)
    }
    split_indices = sorted(
        (i for i in gaps if gaps[i] > keys_per_page), key=gaps.get, reverse=True
    )

    def split_at(indices: list[int]) -> list[KeyRange]:
        spans = pairwise([0, *sorted(indices), len(base_ranges)])
        return [
            (base_ranges[start][0], base_ranges[stop - 1][1])
            for start, stop in spans
            if stop
        ]

    ranges = split_at(split_indices)
    if (
        len(ranges) > MAX_LISTED
        or sum(low != high for low, high in ranges) > MAX_RANGES
    ):
        return split_at(split_indices[: MAX_RANGES - 1])
    return ranges


def _to_sql_literal(key: Key) -> str:
    """Format ``key`` as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    if isinstance(key, str):
        return f"CAST(X'{key.encode().hex()}' AS STRING)"
    return f"DATE '{key}'" if isinstance(key, date) else f"{key:d}"


def _build_range_predicate(key: str, ranges: Sequence[KeyRange]) -> str:
    """Build a SQL predicate that matches ``key`` against sorted ranges by binary search."""
    if len(ranges) > KEYS_PER_LIST:
        mid = math.ceil(len(ranges) / KEYS_PER_LIST) // 2 * KEYS_PER_LIST
        lower = _build_range_predicate(key, ranges[:mid])
        upper = _build_range_predicate(key, ranges[mid:])
        pivot = _to_sql_literal(ranges[mid][0])
        return f"{key} < {pivot} AND ({lower}) OR {key} >= {pivot} AND ({upper})"
    in_list = ", ".join(_to_sql_literal(low) for low, high in ranges if low == high)
    range_predicates = [
        f"{key} >= {_to_sql_literal(a)} AND {key} <= {_to_sql_literal(b)}"
        for a, b in ranges
        if a != b
    ]
    return " OR ".join(
        [f"{key} IN ({in_list})", *range_predicates] if in_list else range_predicates
    )


def _filter_by_ranges(
    table: DataFrame, column: str, ranges: Sequence[KeyRange]
) -> DataFrame:
    if not ranges:
        return table.limit(0)
    is_in_range = F.expr(_build_range_predicate(f"`{column}`", ranges))
    # A lambda keeps the filter out of whole-stage codegen, where it would be too large to compile.
    return table.filter(is_in_range & F.forall(F.array(column), F.isnotnull))


def filter_by_keys(
    table: DataFrame, lookup_df: DataFrame, keys: Sequence[str], keys_per_page: int = 1
) -> DataFrame:
    """Semi-join ``table`` on ``keys`` with ``lookup_df``, which may be of any size.

    Pruning assumes files are sorted by the first key, with at least ``keys_per_page`` keys per page.
    """
    pruned_df = _filter_by_ranges(
        table, keys[0], compute_covering_ranges(lookup_df, keys[0], keys_per_page)
    )
    return pruned_df.join(lookup_df.select(*keys), list(keys), "left_semi").select(
        *table.columns
    )
