"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of randomly ordered documents. A document's virtual finish time is its
source's cumulative word count divided by the source's target. Sorting by finish time interleaves
the queues so that every prefix of the stream has the target proportions, to within one document per
source. The stream is then truncated at the word budget. See Demers, Keshav and Shenker, "Analysis
and Simulation of a Fair Queueing Algorithm" (SIGCOMM 1989).

Only ids and sizes are sorted. Both running totals are computed per range and then offset by the
preceding ranges, so large sources do not cause partition skew. Duplicate rows are counted and
numbered, so each copy is scheduled independently and no single task has to hold them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import (
    KEY,
    redistribute_chunks,
    row_key,
    get_shuffle_partitions,
    join_full_rows,
)
from riskloom.llm.texts import WORD_PATTERN
from riskloom.operators.frames import spread, with_running_totals
from riskloom.sources.scratch import materialize

# Duplicate rows are shuffled as a single row per chunk of up to this many copies.
COPIES_PER_LOT = 4096
_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``stream`` has one row per sampled occurrence of a document: its key, its ``copy`` index among
    duplicates, ``doc_id``, ``source``, ``size``, zero-based ``epoch``, virtual ``finish`` time, and
    ``stream_end``, the inclusive cumulative word count that defines the stream order. ``usage``
    has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, and ``taken``, the number of words the row contributes to the mix.
    """

    docs: DataFrame
    stream: DataFrame
    usage: DataFrame

    def documents(self, in_order: bool = False) -> DataFrame:
        """Return the sampled input rows with all their columns, once per occurrence in the mix.

        ``in_order`` sorts them in stream order, which requires an extra shuffle of the texts.
        """
        chunk_id = F.floor(F.col("copy") / COPIES_PER_LOT).alias("lot")
        sampled_docs = join_full_rows(
            self.stream.select(*KEY, chunk_id, "stream_end"), self.docs
        )
        return (
            sampled_docs.orderBy("stream_end") if in_order else sampled_docs
        ).select("row.*")


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index among duplicates, pre-aggregating them before the shuffle."""
    max_copy = F.col("count") - 1
    chunk_start = F.col("lot") * COPIES_PER_LOT
    chunk_ids = F.explode(F.sequence(F.lit(0), F.floor(max_copy / COPIES_PER_LOT)))
    copies = F.explode(
        F.sequence(chunk_start, F.least(max_copy, chunk_start + COPIES_PER_LOT - 1))
    )
    chunks = rows.groupBy(*rows.columns).count().withColumn("lot", chunk_ids)
    return redistribute_chunks(chunks).select(*rows.columns, copies.alias("copy"))


def _join_by_source(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join on ``source`` and ``keys``, using null-safe equality for ``source``."""
    join_key = F.array("source")
    lookup = lookup.withColumn("boxed", join_key).drop("source")
    return (
        rows.withColumn("boxed", join_key)
        .join(lookup, ["boxed", *keys], "left")
        .drop("boxed")
    )


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count and the total ``budget``.

    ``sources`` has one row per source, with ``source_size`` and ``weight``. The budget is allocated
    by weighted water-filling: each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources. With sources in saturation order, a candidate
    words-per-weight rate is computed for each, assuming only the preceding sources are saturated.
    The highest rate determines the allocation.
    """
    weight = F.when(
        ~F.isnan("weight") & (F.col("weight") > 0), F.col("weight").cast("double")
    )
    capacity = F.when(F.isnotnull(weight), F.col("source_size") * max_epochs).otherwise(
        0
    )
    saturation_window = Window.orderBy(capacity / weight, "source")
    preceding = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.col("budget") - F.coalesce(F.sum(capacity).over(preceding), F.lit(0))
    weight_left = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding), F.lit(0)
    )
    allocation = weight * F.max("proposal").over(all_rows)
    return (
        sources.withColumn(
            "budget", F.sum("source_size").over(all_rows) * float(budget_ratio)
        )
        .withColumn("proposal", F.try_divide(words_left, weight_left))
        .select(
            "source",
            "source_size",
            F.least(allocation, capacity).alias("target"),
            "budget",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample each ``source`` by ``weight``, up to ``budget_ratio`` times the corpus word count.

    Documents are sampled whole, at most ``max_epochs`` times each, and a source is exhausted before
    any of its documents repeat. The result depends on the rows and ``seed``, not on partitioning.

    Null is treated as a separate source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and blank texts have size 0 and are never
    sampled; long texts are counted in full. Every row counts as a document, including duplicate
    rows and rows with duplicate or null ids. Ties in finish time are broken by source.
    ``MixResult.documents`` preserves all other columns, regardless of name. Empty input produces an
    empty mix.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "budget_ratio must not be negative, and max_epochs must be at least 1"
        )
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = spread(docs).select(
        *row_key(docs), "doc_id", "source", word_count.alias("size")
    )
    shuffled = (
        materialize(_number_duplicates(doc_sizes))
        .withColumn("turn", F.xxhash64(F.lit(seed), *KEY, "copy"))
        .withColumn("range", F.shiftright("turn", 64 - n_ranges.bit_length()))
    )

    range_sizes = materialize(
        shuffled.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    sources = _join_by_source(
        range_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
    )
    source_window = Window.partitionBy("source").orderBy("range")
    offsets = _join_by_source(
        range_sizes.withColumn(
            "before", F.sum("words").over(source_window) - F.col("words")
        ),
        materialize(compute_source_targets(sources, budget_ratio, max_epochs)),
    )
    range_window = Window.partitionBy("source", "range").orderBy("turn", *KEY, "copy")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    queued_docs = materialize(
        _join_by_source(shuffled, offsets, "range")
        .withColumn("given", F.col("before") + running_total)
        .drop("turn", "range", "words", "before")
    )

    is_eligible = (F.col("size") > 0) & (F.col("target") > 0)
    stream = _build_stream(queued_docs.filter(is_eligible), max_epochs, n_ranges)
    return MixResult(docs, stream, _compute_usage(queued_docs, stream))


def _build_stream(queued_docs: DataFrame, max_epochs: int, n_ranges: int) -> DataFrame:
    """Explode documents by epoch, range-sort by finish time and truncate at the word budget."""
    finish_time = (F.col("epoch") * F.col("source_size") + F.col("given")) / F.col(
        "target"
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    candidates = queued_docs.withColumn("epoch", epochs).withColumn(
        "finish", finish_time
    )
    # Word density is uniform up to finish time 1 and decreases after it, so use log-scale ranges.
    time_range = F.floor(F.log1p("finish") * n_ranges)
    sort_cols = ["finish", "source", "epoch", "given"]
    return (
        with_running_totals(
            candidates, [], time_range, sort_cols, {"stream_end": F.col("size")}
        )
        .filter(F.col("stream_end") <= F.col("budget"))
        .select(
            *KEY, "copy", "doc_id", "source", "size", "epoch", "finish", "stream_end"
        )
    )


def _compute_usage(queued_docs: DataFrame, stream: DataFrame) -> DataFrame:
    sampled_word_counts = stream.groupBy(*KEY, "copy").agg(F.sum("size").alias("taken"))
    return (
        queued_docs.join(sampled_word_counts, [*KEY, "copy"], "left")
        .select("doc_id", "source", "size", "source_size", "target", "taken")
        .fillna(0, "taken")
    )
