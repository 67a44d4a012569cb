"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskloom.functions.cells import MISSING_TOKENS

CURRENT_TRANSACTIONS = """(
    SELECT * FROM transaction_data WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
)"""


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def mean(expr: str) -> str:
    return f"(sum({expr})::DOUBLE / nullif(count({expr}), 0))"


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(25, 2)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def round_half_even(expr: str, scale: int) -> str:
    return f"(round_even({expr} * {10**scale}, 0) / {10**scale})"


def zscore(expr: str) -> str:
    return (
        f"(abs({expr} - avg({expr}) OVER ()) / nullif(stddev_samp({expr}) OVER (), 0))"
    )


def drop_conflicting_keys(table: str) -> str:
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {table} WHERE customer_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
    )"""


def filled(table: str, columns: Sequence[str]) -> str:
    imputed_exprs = (
        f"coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER ()) AS {c}" for c in columns
    )
    return f"(SELECT * REPLACE ({', '.join(imputed_exprs)}) FROM {table})"


def _percentile_99(table: str, column: str) -> str:
    """Build p99 SQL with integer ranks, as ``quantile_cont`` float error can alter a rounded mean."""
    return f"""(
        SELECT x[low] + (x[least(low + 1, len(x))] - x[low]) * (hundredths % 100 / 100)
        FROM (
            SELECT list({column} ORDER BY {column}) AS x, 99 * (count(*) - 1) AS hundredths,
                   hundredths // 100 + 1 AS low
            FROM {table} WHERE {column} IS NOT NULL
        )
    )"""


def impute_and_cap(table: str, columns: Sequence[str]) -> str:
    capped_exprs = ", ".join(
        f"least({c}, {_percentile_99('filled', c)}) AS {c}" for c in columns
    )
    return f"(WITH filled AS {filled(table, columns)} SELECT * REPLACE ({capped_exprs}) FROM filled)"


def correlations(table: str, features: Sequence[str]) -> str:
    return union_all(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count({a}::DOUBLE + {b}) AS pair_count,
                   nullif(corr({a}, {b}), 'NaN') AS corr FROM {table}"""
        for a in features
        for b in features
    )


def _split_csv_line(line: str) -> str:
    cell_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line}, '{cell_pattern}(,{cell_pattern})*') THEN [
        if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)
        FOR c IN regexp_extract_all({line} || ',', '({cell_pattern}),', 1)
    ] END"""


SPLIT_RECORDS = f"""(
    SELECT record_id, dataset, file_name, header,
           [if(c IN {MISSING_TOKENS}, NULL, c) FOR c IN texts] AS cells,
           coalesce(len(header) <> len(texts) OR len(header) <> list_unique(header), true)
               AS malformed
    FROM (
        SELECT *, {_split_csv_line("header_line")} AS header, {_split_csv_line("csv_line")} AS texts
        FROM landing_records
    )
)"""

NAMED_CELLS = f"""(
    SELECT record_id, dataset, file_name, unnest(header) AS column_name, unnest(cells) AS cell
    FROM {SPLIT_RECORDS} WHERE NOT malformed
)"""


def is_number(cell: str) -> str:
    return rf"regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def parse_timestamp(cell: str) -> str:
    date_pattern = r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})"
    time_pattern = r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    iso_expr = rf"regexp_replace(trim({cell}, ' '), '^(\d+)/(\d+)/(\d+)', '\3-\1-\2')"
    return f"""CASE WHEN regexp_full_match({cell}, ' *{date_pattern}{time_pattern} *') AND {iso_expr} NOT LIKE '0000%'
               THEN try_cast({iso_expr} AS TIMESTAMP) END"""
