"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage's output is written as Parquet to shared storage and read back by the next, so losing an
executor recomputes at most part of one stage. Run as ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Every stage processes the full text, evaluates rows with null or duplicate ids on their own content,
passes extra columns through, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import queries
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import build_session
from riskloom.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the grammar model trained on the ``labels`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) per group of exact or near duplicates.

    Identical rows count as duplicates, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    A null source is treated as its own source, and texts with no words are dropped.
    """
    return queries.build_training_mix(docs).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by byte size.

    All rows are kept. Columns added by ``assign_shards`` overwrite existing ones of the same name.
    """
    slot_map_dir = resolve_output_folder(spark, None, "slot-map")
    return assign_shards(docs, queries.record_bytes(), queries.N_SHARDS, slot_map_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which receives one folder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)
