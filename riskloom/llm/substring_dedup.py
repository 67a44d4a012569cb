"""Word-level substring deduplication using a compacted de Bruijn graph.

Each text is a walk whose edges are word k-mers. The graph is sparse: only k-mers selected as a
window's minimizer become edges. Since k is just over half the window size, consecutive edges
overlap and a path still covers its full text. Identical windows select identical edges, so no
duplicate is missed. See Rautiainen and Marschall, "MBG: Minimizer-based sparse de Bruijn graph
construction" (2021).

1. Keep the edges that are visited more than once.
2. Use joins to compact them into paths that no walk enters, leaves or ends in partway through.
3. Verify each path against the source text: hash its full span into one digest regardless of
   length, and separately hash each of the few windows that extend past its ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    minimizers,
    concat_ranges,
    find_row_indices,
    mix64,
)
from riskloom.llm.rows import KEY, KEY_FIELDS, to_keyed_texts, salted_join
from riskloom.llm.spans import SPANS_TYPE, Spans, join_spans
from riskloom.llm.texts import TextBatch, WordBatch, slice_batches, split_words
from riskloom.operators.frames import spread
from riskloom.sources.scratch import materialize

# Number of rows a task buffers for map-side duplicate detection before the shuffle.
_LOCAL_ROWS = 500_000


def _kmer_length(window: int) -> int:
    return window // 2 + 1


def _take_key_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in KEY}


def _kmer_ranks(words: WordBatch, k: int) -> np.ndarray:
    """Compute a cheap rolling hash of each k-mer from the first eight bytes of each word.

    The hash is only used to select which k-mers become edges, so collisions are harmless.
    """
    word_bytes = TextBatch.of(words.strings)
    unused_bits = (64 - 8 * np.minimum(word_bytes.lengths, 8)).astype(np.uint64)
    prefixes = (
        sliding_uint64(word_bytes.data)[word_bytes.bounds[:-1]]
        << unused_bits
        >> unused_bits
    )
    cumulative_sums = np.cumsum(np.append(np.uint64(0), mix64(prefixes)))
    return cumulative_sums[k:] - cumulative_sums[:-k]


def _extract_edges(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per edge of each text, with its ``kmer`` hash and ``start`` word offset.

    ``successor`` is the truncated hash of the next edge, which starts ``gap`` words later.
    """
    words = split_words(batch["text"])
    k = _kmer_length(window)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    minimizer_positions = minimizers(_kmer_ranks(words, k), window - k + 1)[
        window_starts
    ]

    starts = minimizer_positions[np.diff(minimizer_positions, prepend=-1) > 0]
    row_indices = find_row_indices(words.bounds, starts)
    hashes = map(xxhash.xxh3_64_intdigest, words.phrases(starts, starts + k))
    kmers = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
    has_successor = np.diff(row_indices, append=-1) == 0
    return pa.record_batch(
        {
            **_take_key_columns(batch, row_indices),
            "start": (starts - words.bounds[row_indices]).astype(np.int32),
            "kmer": kmers,
            "successor": (np.roll(kmers, -1) * has_successor).astype(np.int32),
            "gap": (np.diff(starts, append=0) * has_successor).astype(np.int32),
        }
    )


def _flag_local_duplicates(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Set ``twin`` on rows whose ``key_col`` repeats within a buffer, and salt all but the first.

    Flagged rows are known duplicates, so only one of them needs to be compared with other buffers.
    This limits skew: even a passage shared by a third of the corpus sends only one row per half
    million to its unsalted group.
    """

    def flag_and_salt(rows: pa.RecordBatch) -> pa.RecordBatch:
        codes = rows[key_col].dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        salt = np.where(is_first, 0, np.arange(len(codes), dtype=np.int32))
        is_duplicate = np.bincount(codes)[codes] > 1
        return rows.append_column("twin", pa.array(is_duplicate)).append_column(
            "salt", pa.array(salt)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LOCAL_ROWS:
            yield flag_and_salt(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield flag_and_salt(pa.concat_batches(buffer))


def _filter_duplicates(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows from ``_flag_local_duplicates`` whose ``key_col`` occurs more than once."""
    return (
        df.withColumn("met", F.count("*").over(Window.partitionBy(key_col, "salt")))
        .filter(F.col("twin") | (F.col("met") > 1))
        .drop("twin", "salt", "met")
    )


def find_repeated_edge_visits(texts: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of the edges that the keyed texts visit more than once."""

    def extract_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _flag_local_duplicates(
            (_extract_edges(window, batch) for batch in slice_batches(batches)), "kmer"
        )

    schema = f"{KEY_FIELDS}, start int, kmer long, successor int, gap int, twin boolean, salt int"
    visits = _filter_duplicates(
        spread(texts).mapInArrow(extract_partition_edges, schema), "kmer"
    )
    return materialize(visits.withColumn("salt", F.spark_partition_id()))


def compact_paths(visits: DataFrame, window: int) -> DataFrame:
    """Return the first ``kmer``, ``n_words`` and ``n_walks`` of each maximal non-branching path.

    Two edges merge if every walk through the first continues to the second and the second has no
    other walks. A path starts at an edge with no merged predecessor and ends at one with no merged
    successor. All edges of a path share the same walks, and therefore the same first walk. Within
    that text the n-th path start matches the n-th path end, so a single join pairs them regardless
    of path length.
    """
    has_unique_successor = (F.min("successor") == F.max("successor")) & (
        F.min("gap") == F.max("gap")
    )
    edges = materialize(
        visits.groupBy("kmer")
        .agg(
            F.count("*").alias("n_walks"),
            F.when(has_unique_successor & (F.min("gap") > 0), F.min("gap")).alias(
                "gap"
            ),
            F.min(F.struct(*KEY, "start")).alias("first_walk"),
        )
        .select("kmer", "n_walks", "gap", "first_walk.*")
    )
    join_keys = [*KEY, "n_walks", "start"]
    successors = edges.select(
        *KEY,
        "n_walks",
        (F.col("start") + F.col("gap")).alias("start"),
        (F.col("start") + _kmer_length(window)).alias("stop"),
    )

    def add_row_number(endpoints: DataFrame, order_col: str) -> DataFrame:
        window_spec = Window.partitionBy(*KEY).orderBy(order_col)
        return endpoints.withColumn("nth", F.row_number().over(window_spec))

    path_starts = add_row_number(
        edges.join(successors, join_keys, "left_anti"), "start"
    )
    path_ends = add_row_number(
        successors.join(edges, join_keys, "left_anti").select(*KEY, "stop"), "stop"
    )
    n_words = (F.col("stop") - F.col("start")).alias("n_words")
    return path_starts.join(path_ends, [*KEY, "nth"]).select("kmer", n_words, "n_walks")


def _build_candidate_spans(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hash each path of at least ``window`` words and each window extending past a path's ends."""
    words = split_words(batch["text"])
    paths = Spans.of(batch["spans"], words.bounds)
    overhang = window - _kmer_length(window)
    min_starts = words.bounds[paths.owners]
    max_starts = words.bounds[paths.owners + 1] - window
    is_boundary_window = np.zeros(words.bounds[-1], bool)
    for range_starts in (paths.starts - overhang, paths.stops - window + 1):
        low = np.maximum(range_starts, min_starts)
        high = np.minimum(range_starts + overhang, max_starts + 1)
        is_boundary_window[concat_ranges(low, np.maximum(high - low, 0))] = True

    window_starts = np.flatnonzero(is_boundary_window)
    is_long_enough = paths.stops - paths.starts >= window
    starts = np.concatenate([paths.starts[is_long_enough], window_starts])
    stops = np.concatenate([paths.stops[is_long_enough], window_starts + window])
    candidates = Spans(
        words.bounds, find_row_indices(words.bounds, starts), starts, stops
    )
    digests = pa.array(
        map(xxhash.xxh3_128_digest, words.phrases(starts, stops)), pa.binary()
    )
    return pa.record_batch(
        {
            **_take_key_columns(batch, candidates.owners),
            **candidates.local(),
            "digest": digests,
        }
    )


def _merge_confirmed_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's overlapping spans that are already confirmed as local duplicates."""
    text_indices = (
        spans["key_hash"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    text_offsets = np.arange(len(spans) + 1) << 32
    starts, stops = (
        text_offsets[text_indices] + spans[name].to_numpy()
        for name in ("start", "stop")
    )
    merged = Spans(text_offsets, text_indices, starts, stops).merged()
    representative_rows = spans.take(
        np.unique(text_indices, return_index=True)[1][merged.owners]
    )
    return pa.record_batch(
        dict(zip(spans.schema.names, representative_rows.columns)) | merged.local()
    )


def _verify_spans(texts_with_paths: DataFrame, window: int) -> DataFrame:
    """Return the spans in and around each text's paths whose words also occur elsewhere."""

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in _flag_local_duplicates(
            (_build_candidate_spans(window, batch) for batch in slice_batches(batches)),
            "digest",
        ):
            is_resolved = candidates["salt"].to_numpy() > 0
            yield candidates.filter(~is_resolved)
            yield _merge_confirmed_spans(candidates.filter(is_resolved))

    schema = f"{KEY_FIELDS}, start int, stop int, digest binary, twin boolean, salt int"
    return _filter_duplicates(
        texts_with_paths.mapInArrow(generate_candidates, schema), "digest"
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        removed = Spans.of(batch["spans"], words.bounds).merged()
        retained_counts = words.counts - removed.lengths
        retained_words = WordBatch(
            words.strings.filter(removed.uncovered()),
            lengths_to_offsets(retained_counts),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": retained_words.joined().cast(batch["text"].type),
                "n_words": words.counts,
                "n_removed": removed.lengths,
                "removed": removed.to_arrow(),
            }
        )


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document. Returns one row per input row: ``doc_id``,
    ``text`` (the remaining words joined by single spaces), ``n_words``, ``n_removed`` and the
    ``removed`` word spans.

    Null or empty text has no words and produces empty text; long texts are not truncated. Each row
    is treated as a separate document, even if its id is null or duplicated, so duplicate rows match
    each other. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = to_keyed_texts(docs)
    visits = find_repeated_edge_visits(texts, window)
    path_occurrences = salted_join(visits, compact_paths(visits, window), "kmer")
    stop = (F.col("start") + F.col("n_words")).alias("stop")
    texts_with_paths = join_spans(
        texts, materialize(path_occurrences.select(*KEY, "start", stop)), "inner"
    )
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
    )
    return join_spans(
        texts, _verify_spans(texts_with_paths, window), "left"
    ).mapInArrow(_remove_spans, schema)
