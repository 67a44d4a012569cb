"""Byte-level substring deduplication using a distributed merge sort of suffixes.

Each window of a text is anchored at its minimizer, and identical windows select the same offset.
Only suffixes that start at an anchor therefore need sorting. Each is truncated at the end of its
last window and carries the preceding bytes of its first window (its left context). Tasks sort their
suffixes into front-coded runs, one shuffle range-partitions the runs, and loser trees merge them
into a suffix array with longest common prefix (LCP) lengths. Two windows are equal if and only if
their suffixes and left contexts match over enough bytes; matches never rely on hashes.

The suffix array is read in blocks of bounded size, and a very frequent passage spans many blocks.
Windows that may have a duplicate in another block are forwarded, once per block, to a second sort
with more closely spaced anchors. The few that remain unresolved are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    minimizers,
    find_row_indices,
)
from riskloom.llm.rows import KEY, KEY_FIELDS, to_keyed_texts, get_shuffle_partitions
from riskloom.llm.spans import SPANS_TYPE, Spans, join_spans
from riskloom.llm.string_runs import (
    common_prefix,
    common_prefix_lengths,
    merge_runs,
    build_sorted_runs,
)
from riskloom.llm.texts import TextBatch, slice_batches
from riskloom.operators.frames import spread, union_by_name
from riskloom.sources.scratch import materialize_with_metrics

# (suffix bytes, reversed left context, key id, key hash, anchor position)
Suffix = tuple[bytes, bytes, int, int, int]
SuffixReader = Callable[[Iterable[pa.RecordBatch]], Iterator[Suffix]]

SUFFIXES_PER_SORT = 50_000
SUFFIXES_PER_RANGE = 100_000
SUFFIXES_PER_BLOCK = 25_000
# Together with the window length, these cap the size of the collected sample and the splitters.
MAX_RANGES = 200_000
MAX_SAMPLE = 1_000_000
SAMPLE_PER_RANGE = 40

_WINDOWS_PER_STEP = 1 << 16
_SECOND_STRIDE = 16
_SUFFIX_COLUMNS = ("suffix", "before", *KEY, "start")
_OUTCOME_FIELDS = f"suffix binary, before binary, {KEY_FIELDS}, start int, stop int"
_OUTCOME_TYPES = (
    pa.binary(),
    pa.binary(),
    pa.int64(),
    pa.int64(),
    pa.int32(),
    pa.int32(),
)


def _count_anchor_candidates(length: int) -> int:
    """Count the leading bytes of a window that can be its anchor; the rest distinguish suffixes."""
    return max(length - 32, 1)


def _find_anchors(
    texts: TextBatch, length: int, offset: int
) -> Iterator[tuple[int, int, int, int]]:
    """Return (row, start, anchor, stop) for each run of windows sharing an anchor in one chunk."""
    data = texts.data[offset : offset + _WINDOWS_PER_STEP + length - 1]
    n_windows = len(data) - length + 1
    anchors = minimizers(sliding_uint64(data), _count_anchor_candidates(length))[
        :n_windows
    ]
    is_run_start = np.diff(anchors, prepend=-1) > 0
    text_boundaries = texts.bounds[
        (texts.bounds >= offset) & (texts.bounds < offset + n_windows)
    ]
    is_run_start[text_boundaries - offset] = True
    starts = np.flatnonzero(is_run_start) + offset
    rows = find_row_indices(texts.bounds, starts)
    stops = np.minimum(
        np.append(starts[1:], offset + n_windows) + length - 1, texts.bounds[rows + 1]
    )
    anchor_runs = np.stack([rows, starts, anchors[is_run_start] + offset, stops])
    return zip(*anchor_runs[:, stops - starts >= length].tolist())


def _extract_text_suffixes(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Suffix]:
    """Yield the anchored suffixes of keyed texts.

    A periodic region produces the same suffix at every period. The first, the last and one per
    window length are enough to detect and cover the whole region, so the others are skipped.
    """
    for batch in slice_batches(batches):
        texts = TextBatch.of(batch["text"])
        data = texts.data.tobytes()
        text_offsets = texts.bounds.tolist()
        ids, hashes = (batch[name].to_pylist() for name in KEY)
        last_emitted, last_row, pending = None, -1, None
        for offset in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
            for row, start, anchor, stop in _find_anchors(texts, length, offset):
                left_context = data[start:anchor][::-1]
                suffix = (
                    data[anchor:stop],
                    left_context,
                    ids[row],
                    hashes[row],
                    anchor - text_offsets[row],
                )
                if (
                    row == last_row
                    and suffix[4] - last_emitted[4] <= length
                    and suffix[:2] == last_emitted[:2]
                ):
                    pending = suffix
                    continue
                if pending:
                    yield pending
                yield suffix
                last_emitted = suffix
                last_row = row
                pending = None
        if pending:
            yield pending


def _read_stored_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Suffix]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in _SUFFIX_COLUMNS))


def _find_repeated_spans(
    block: list[Suffix], lcps: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield (key id, key hash, start, stop) for windows duplicated within a suffix array block.

    ``lcps`` holds each suffix's LCP length with its predecessor. A window that starts ``shift``
    bytes before its anchor has a duplicate if another suffix is in the same run under both sort
    orders: by suffix with LCP >= ``length - shift``, and by left context with LCP >= ``shift``.
    """
    max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
    context_lengths = np.fromiter(
        (len(suffix[1]) for suffix in block), np.int64, len(block)
    )
    candidates = np.flatnonzero(max_lcps + context_lengths >= length)
    if len(candidates) < 2:
        return
    suffix_lcps = np.minimum.reduceat(
        lcps[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    left_contexts = [block[index][1] for index in candidates]
    order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    context_lcps = common_prefix_lengths([left_contexts[index] for index in order])
    rank = np.argsort(order)

    max_lcps = max_lcps[candidates]
    context_lengths = context_lengths[candidates]
    min_shifts = np.full(len(candidates), length)
    max_shifts = np.full(len(candidates), -1)
    for shift in range(context_lengths.max() + 1):
        eligible = np.flatnonzero(
            (context_lengths >= shift) & (max_lcps >= length - shift)
        )
        group_keys = np.cumsum(suffix_lcps < length - shift)[eligible] << 32
        group_keys |= np.cumsum(context_lcps < shift)[rank[eligible]]
        group_order = np.argsort(group_keys, kind="stable")
        duplicate_positions = np.flatnonzero(np.diff(group_keys[group_order]) == 0)
        matched = eligible[
            group_order[np.append(duplicate_positions, duplicate_positions + 1)]
        ]
        min_shifts[matched], max_shifts[matched] = (
            np.minimum(min_shifts[matched], shift),
            shift,
        )
    matches = np.stack([candidates, min_shifts, max_shifts])[:, max_shifts >= 0]
    for index, min_shift, max_shift in zip(*matches.tolist()):
        _, _, key_id, key_hash, anchor = block[index]
        yield key_id, key_hash, anchor - max_shift, anchor - min_shift + length


def _find_unresolved_suffixes(
    block: list[Suffix], lcps: np.ndarray, length: int, stride: int
) -> Iterable[Suffix]:
    """Return windows that may be duplicated outside the block, re-anchored every ``stride`` bytes.

    The first and last entries of ``lcps`` are the LCP lengths across the block boundaries.
    Identical results are already confirmed as duplicates, so only one of each is returned.
    """
    boundary_lcps = np.maximum(
        np.minimum.accumulate(lcps[:-1]), np.minimum.accumulate(lcps[:0:-1])[::-1]
    )
    unresolved = {
        (suffix[0][:lcp], suffix[1]): suffix[2:]
        for suffix, lcp in zip(block, boundary_lcps.tolist())
        if lcp + len(suffix[1]) >= length
    }
    reanchored = {}
    for (suffix_bytes, left_context), (key_id, key_hash, anchor) in unresolved.items():
        min_shift = length - len(suffix_bytes)
        for shift in range(
            min_shift - min_shift % stride, len(left_context) + 1, stride
        ):
            dedup_key = (left_context[:shift][::-1] + suffix_bytes)[
                :length
            ], left_context[shift : shift + stride - 1]
            reanchored[dedup_key] = (*dedup_key, key_id, key_hash, anchor - shift)
    return reanchored.values()


def _merge_range(
    splitters: Broadcast, length: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one range's runs into repeated spans (non-null ``stop``) and unresolved suffixes."""
    runs = [run for batch in batches for run in batch.to_pylist()]
    if not runs:
        return
    partition_id = runs[0]["part"]
    lower, upper = [b"", *splitters.value, b""][partition_id : partition_id + 2]
    merged = merge_runs([run["run"] for run in runs])
    first_suffix = next(merged)[1]
    next_entry = common_prefix(lower, first_suffix[0]), first_suffix
    while next_entry:
        lcps, block = zip(next_entry, *islice(merged, SUFFIXES_PER_BLOCK - 1))
        next_entry = next(merged, None)
        trailing_lcp = (
            next_entry[0] if next_entry else common_prefix(block[-1][0], upper)
        )
        spans = _find_repeated_spans(block, np.array([0, *lcps[1:]]), length)
        unresolved = _find_unresolved_suffixes(
            block, np.array([*lcps, trailing_lcp]), length, stride
        )
        rows = [(None, None, *span) for span in spans] + [
            (*row, None) for row in unresolved
        ]
        if rows:
            columns = [
                pa.array(*values_and_type)
                for values_and_type in zip(zip(*rows), _OUTCOME_TYPES)
            ]
            yield pa.record_batch(columns, names=[*_SUFFIX_COLUMNS, "stop"])


def _compute_splitters(
    rows: DataFrame, read_suffixes: SuffixReader, n_rows: int, n_suffixes: int
) -> list[bytes]:
    """Sample suffixes to pick even range boundaries, which affect only partition balance."""
    required_ranges = math.ceil(n_suffixes / SUFFIXES_PER_RANGE)
    n_ranges = min(
        max(required_ranges, get_shuffle_partitions(rows.sparkSession)), MAX_RANGES
    )
    sample_size = min(SAMPLE_PER_RANGE * n_ranges, MAX_SAMPLE)
    sample_fraction = min(sample_size / max(n_rows, 1), 1.0)
    sample_step = max(int(n_suffixes * sample_fraction / sample_size), 1)

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = [
            suffix[0] for suffix in islice(read_suffixes(batches), 0, None, sample_step)
        ]
        yield pa.record_batch({"suffix": pa.array(sampled, pa.binary())})

    sample_df = rows.sample(sample_fraction, seed=0).mapInArrow(
        sample_suffixes, "suffix binary"
    )
    sample = sorted(
        bytes(row[0])
        for row in sample_df.orderBy(F.rand(0)).limit(sample_size).collect()
    )
    return [
        sample[partition_id * len(sample) // n_ranges]
        for partition_id in range(1, n_ranges)
        if sample
    ]


def _sort_and_match(
    rows: DataFrame,
    read_suffixes: SuffixReader,
    splitters: list[bytes],
    length: int,
    stride: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Run one distributed sort; return (repeated spans, unresolved suffixes, unresolved count)."""
    broadcast_splitters = rows.sparkSession.sparkContext.broadcast(splitters)

    def make_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = read_suffixes(batches)
        while runs := build_sorted_runs(
            list(islice(suffixes, SUFFIXES_PER_SORT)), broadcast_splitters.value
        ):
            yield pa.record_batch(
                {"part": np.array([*runs], np.int32), "run": [*runs.values()]}
            )

    results, metrics = materialize_with_metrics(
        rows.mapInArrow(make_runs, "part int, run binary")
        .repartitionById(len(splitters) + 1, "part")
        .mapInArrow(
            partial(_merge_range, broadcast_splitters, length, stride), _OUTCOME_FIELDS
        ),
        still_open=F.count("suffix"),
    )
    broadcast_splitters.destroy()
    spans = results.filter(F.isnotnull("stop")).select(*KEY, "start", "stop")
    return spans, results.filter(F.isnull("stop")).drop("stop"), metrics["still_open"]


def find_repeated_byte_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return spans of keyed texts whose union is exactly the windows that occur more than once."""
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_suffixes = 2 * (n_bytes or 0) // (_count_anchor_candidates(length) + 1)
    read_suffixes = partial(_extract_text_suffixes, length)
    splitters = _compute_splitters(texts, read_suffixes, n_texts, n_suffixes)
    spans, unresolved, n_unresolved = _sort_and_match(
        spread(texts), read_suffixes, splitters, length, _SECOND_STRIDE
    )
    if not n_unresolved:
        return spans
    splitters = _compute_splitters(
        unresolved, _read_stored_suffixes, n_unresolved, n_unresolved
    )
    second_pass_spans, windows, _ = _sort_and_match(
        unresolved, _read_stored_suffixes, splitters, length, 1
    )
    final_pass_spans = (
        windows.withColumn("blocks", F.count("*").over(Window.partitionBy("suffix")))
        .filter(F.col("blocks") > 1)
        .select(*KEY, "start", (F.col("start") + length).alias("stop"))
    )
    return union_by_name([spans, second_pass_spans, final_pass_spans])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = TextBatch.of(batch["text"])
        removed = Spans.of(batch["spans"], texts.bounds).merged()
        retained_bytes = TextBatch(
            texts.data[removed.uncovered()],
            lengths_to_offsets(texts.lengths - removed.lengths),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": retained_bytes.to_arrow(pa.large_binary()).cast(pa.binary()),
                "n_bytes": texts.lengths,
                "n_removed": removed.lengths,
                "removed": removed.to_arrow(),
            }
        )


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document; a match
    never spans a document boundary. Returns one row per input row: ``doc_id``, the ``kept`` bytes,
    ``n_bytes``, ``n_removed``, the maximal ``removed`` byte spans, and ``text``, which is ``kept``
    decoded with U+FFFD replacing any partially removed character.

    Null or empty text has no bytes and produces empty text; long texts are not truncated. Each row
    is treated as a separate document, even if its id is null or duplicated, so duplicate rows match
    each other. Other columns are ignored, and empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = to_keyed_texts(docs)
    schema = (
        f"doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}"
    )
    deduplicated = join_spans(
        texts, find_repeated_byte_spans(texts, length), "left"
    ).mapInArrow(_remove_spans, schema)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
