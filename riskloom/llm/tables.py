"""Reader for corpus tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    - ``documents``: doc_id, text, source
    - ``labels``: doc_id, toxic (0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text (evaluation items to exclude from training data)
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
