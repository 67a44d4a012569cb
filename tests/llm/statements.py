"""Compare query results against reference SQL run in DuckDB."""

import duckdb
from pyspark.sql import DataFrame

from tests.support import assert_rows_equal


def assert_matches_corpus_sql(df: DataFrame, sql: str, folder: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())
