"""Row key and join helpers that handle null or duplicate ids and skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import named

KEY = ("key_id", "key_hash")
KEY_FIELDS = "key_id long, key_hash long"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_columns(*cols: Column) -> list[Column]:
    """Build the non-null ``KEY`` columns. Rows with different ids never share a key."""
    doc_id = F.col("doc_id").cast("long")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    key_hash = F.xxhash64(doc_id, *cols, *map(F.isnull, cols))
    return [F.coalesce(doc_id, F.lit(0)).alias("key_id"), key_hash.alias("key_hash")]


def text_key() -> list[Column]:
    """Build a ``KEY`` shared by rows with the same ``doc_id`` and ``text``."""
    return _key_columns(F.col("text").cast("string"))


def row_key(df: DataFrame) -> list[Column]:
    """Build a ``KEY`` shared by rows that match on all columns."""
    cols = []
    for name, data_type in df.dtypes:
        is_hashable = "map<" not in data_type and "variant" not in data_type
        cols.append(named(name) if is_hashable else F.to_json(named(name)))
    return _key_columns(*cols)


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``text_key`` columns, ``doc_id`` and ``text``."""
    return docs.select(
        *text_key(), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` and nest all input columns in a ``row`` struct to avoid name conflicts."""
    return docs.select(*row_key(docs), F.struct("*").alias("row"))


def distinct_keyed_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``to_keyed_rows``, combining duplicates before the shuffle."""
    return to_keyed_rows(docs).groupBy(*KEY).agg(F.first("row").alias("row"))


def redistribute_chunks(chunks: DataFrame) -> DataFrame:
    """Keep each ``KEY``'s first chunk (``lot`` 0) in place and repartition the remaining chunks."""
    # Partition by a hash: with the raw columns, Spark could reuse an earlier shuffle that it has
    # coalesced into a single partition.
    is_first = F.col("lot") == 0
    partition_key = F.xxhash64(*KEY, "lot")
    overflow = chunks.filter(~is_first).repartition(
        get_shuffle_partitions(chunks.sparkSession), partition_key
    )
    return chunks.filter(is_first).unionByName(overflow)


def join_full_rows(refs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``refs`` to ``docs``, replacing ``KEY`` and ``lot`` with the matching full ``row``.

    ``lot`` is a zero-based chunk index that must split the references to a row into chunks of
    bounded size. Full rows are shuffled once; only those with multiple chunks are shuffled again,
    once per additional chunk, before being exploded.
    """
    payload = F.struct(*refs.drop(*KEY, "lot").columns)
    chunks = refs.groupBy(*KEY, "lot").agg(F.collect_list(payload).alias("uses"))
    return redistribute_chunks(
        distinct_keyed_rows(docs).join(chunks, list(KEY))
    ).select("row", F.inline("uses"))


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that is unique on ``join_key``, using salting to mitigate skew.

    ``df`` must be materialized and have a ``salt`` column, such as the partition id at write time.
    Each lookup row is replicated only for the salt values that occur with its key.
    """
    salted_lookup = df.select(join_key, "salt").distinct().join(lookup, join_key)
    return df.join(salted_lookup, [join_key, "salt"], how).drop("salt")
