"""Detect exact and near-duplicate copies of benchmark items in training documents.

Item-sized word windows of every text are embedded by CGK random walks and looked up in bit-sampling
hash tables of the items; each collision is then verified by an exact edit distance. The benchmark
is indexed in blocks of bounded size, and the corpus is scanned once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.llm.benchmark_index import BenchmarkIndex
from riskloom.llm.rows import KEY, KEY_FIELDS, to_keyed_texts, text_key
from riskloom.llm.texts import slice_batches, split_terms
from riskloom.operators.frames import as_lookup, spread, union_by_name
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_summary_df

_LEAK_FIELDS = f"{KEY_FIELDS}, doc_id long, item_id long, edits int"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and index settings for contamination detection.

    Texts are tokenized into lowercase alphanumeric words. An item matches a document if some span
    of the document is within ``max_edit_rate`` word edits per item word. Items shorter than
    ``min_words`` are ignored because they are too generic to indicate contamination.

    Exact matches are always found. Hash tables are added until a window with the maximum allowed
    edits collides with probability ``target_recall``. Item-level recall is higher, since each item
    has several windows and a text window starts at every word. ``block_chars`` limits the benchmark
    text indexed and broadcast at a time; a block may exceed it by one item.
    """

    max_edit_rate: float = 0.2
    min_words: int = 8
    target_recall: float = 0.95
    block_chars: int = 4_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate <= 0.5
            and 0 < self.target_recall < 1 <= self.min_words
        ):
            raise ValueError(
                "need max_edit_rate 0 to 0.5, target_recall below 1, min_words >= 1"
            )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    block, n_chars = [], 0
    for item in (
        items.dropna(subset="text")
        .distinct()
        .orderBy("text", "item_id")
        .toLocalIterator()
    ):
        block.append(item)
        n_chars += len(item.text) + 1
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _search_block(
    block: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, index = cloudpickle.loads(block.value)
    for batch in slice_batches(batches):
        if matches := index.search(split_terms(batch["text"])):
            text_indices, item_indices = map(list, zip(*matches))
            matched_rows = batch.select([*KEY, "doc_id"]).take(text_indices)
            matched_rows = matched_rows.append_column(
                "item_id", item_ids.take(item_indices)
            )
            yield matched_rows.append_column(
                "edits", pa.array(matches.values(), pa.int32())
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the text key, ``doc_id``, ``item_id`` and ``edits`` per (input row, item) match."""
    spark = docs.sparkSession
    texts = spread(to_keyed_texts(docs))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    leaks = [create_summary_df(spark, [], _LEAK_FIELDS)]
    for block in _iter_benchmark_blocks(benchmark, config.block_chars):
        item_ids, item_texts = map(
            pa.array, zip(*block), (pa.int64(), pa.large_string())
        )
        has_min_words = split_terms(item_texts).counts >= config.min_words
        item_words = split_terms(item_texts.filter(has_min_words))
        index = BenchmarkIndex(
            item_words, config.max_edit_rate, config.target_recall, config.seed
        )
        # Standard pickle would reference this package, which may not be installed on executors.
        index_bc = spark.sparkContext.broadcast(
            cloudpickle.dumps((item_ids.filter(has_min_words), index))
        )
        leaks.append(
            materialize(
                texts.mapInArrow(partial(_search_block, index_bc), _LEAK_FIELDS)
            )
        )
        index_bc.destroy()
    return union_by_name(leaks)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items``, ``closest_item``
    and its ``edits``. Ties for the closest item are broken by the lowest item id.

    Null and empty texts are never flagged, and long texts and items are not truncated. Each row is
    evaluated on its own text, including duplicate rows and rows with duplicate or null ids. Items
    with null text are ignored, duplicate items count once, and items with a null id still match.
    Other columns are ignored. An empty benchmark flags nothing; an empty corpus returns no rows.
    """
    leak_stats = (
        find_leaks(docs, benchmark, config)
        .groupBy(*KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(F.struct("edits", "item_id")).alias("closest"),
        )
    )
    return (
        to_keyed_texts(docs)
        .join(as_lookup(leak_stats), list(KEY), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.col("closest.item_id").alias("closest_item"),
            "closest.edits",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, config).select(*KEY).distinct()
    )
    keyed_docs = docs.select(*text_key(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, list(KEY), "left_anti").select("row.*")
