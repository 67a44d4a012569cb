"""Pack tokenized documents into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own
partition in pools of bounded size, so packing needs no shuffle; with thousands of documents per
pool, padding is a fraction of a percent. See Ding et al., "Fewer Truncations Improve Language
Modeling" (ICML 2024).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from riskloom.llm.texts import TextBatch, slice_batches
from riskloom.llm.tokenizer import BatchEncoder, Vocabulary
from riskloom.operators.frames import spread

_SEQUENCE_FIELDS = (
    "sequence_id long, n_tokens int, token_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<long>, pieces array<int>"
)
_TOKENS_PER_MATRIX = 1 << 20


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.first_leaf = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.first_leaf)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def _update(self, remaining: int) -> None:
        node = self.first_leaf + remaining
        largest = self.largest
        largest[node] = remaining if self.sequences[remaining] else 0
        while node := node >> 1:
            largest[node] = largest[2 * node + 1] or largest[2 * node]

    def put(self, seq_idx: int, remaining: int) -> None:
        self.sequences[remaining].append(seq_idx)
        self._update(remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fit (sequence index, remaining capacity), or return None if nothing fits."""
        if self.largest[1] < required:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.largest[2 * node] < required)
        remaining = node - self.first_leaf
        seq_idx = self.sequences[remaining].pop()
        self._update(remaining)
        return seq_idx, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items and return the item indices assigned to each sequence.

    ``lengths`` must be between 1 and ``capacity``. Ties are processed in input order.
    """
    tree, sequences = CapacityTree(capacity), []
    for item_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        seq_idx, remaining = tree.take(lengths[item_idx]) or (len(sequences), capacity)
        if seq_idx == len(sequences):
            sequences.append([])
        sequences[seq_idx].append(item_idx)
        tree.put(seq_idx, remaining - lengths[item_idx])
    return sequences


@dataclass(frozen=True)
class _DocumentPool:
    """Tokenized documents that are packed together."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def _smallest_uint_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"


def _iter_pools(
    vocabulary: Vocabulary, pool_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[_DocumentPool]:
    encoder = BatchEncoder(vocabulary)
    eod_id = vocabulary.end_of_document
    buffer = []

    def flush_buffer() -> _DocumentPool:
        doc_ids, lengths, tokens = zip(*buffer)
        buffer.clear()
        return _DocumentPool(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )

    for batch in slice_batches(batches, 4 << 20):
        tokens, offsets = encoder.encode(batch["text"])
        with_eod = np.insert(
            tokens.astype(_smallest_uint_dtype(eod_id)), offsets[1:], eod_id
        )
        buffer.append((batch["doc_id"], np.diff(offsets) + 1, with_eod))
        if sum(len(entry[2]) for entry in buffer) >= pool_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    rows = TextBatch(matrix.ravel().view(np.uint8), offsets)
    return rows.to_arrow(pa.large_binary()).cast(pa.binary())


def _pack_pool(
    pool: _DocumentPool, length: int, pad_id: int, doc_offset: int
) -> Iterator[pa.RecordBatch]:
    n_pieces = -(-pool.lengths // length)
    doc_idx = lengths_to_row_indices(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = lengths_to_offsets(pool.lengths)[doc_idx] + piece_idx * length
    sizes = np.minimum(pool.lengths[doc_idx] - piece_idx * length, length)
    sequences = best_fit_decreasing(sizes.tolist(), length)

    batch_size = max(_TOKENS_PER_MATRIX // length, 1)
    for rows in (
        sequences[i : i + batch_size] for i in range(0, len(sequences), batch_size)
    ):
        segments = np.concatenate(rows)
        counts = np.fromiter(map(len, rows), np.int64)
        offsets = lengths_to_offsets(counts).astype(np.int32)
        cu_tokens = lengths_to_offsets(sizes[segments])
        n_tokens = np.diff(cu_tokens[offsets]).astype(np.int32)
        token_mask = np.arange(length) < n_tokens[:, None]
        token_ids = np.full(token_mask.shape, pad_id, pool.tokens.dtype)
        token_ids[token_mask] = pool.tokens[
            concat_ranges(starts[segments], sizes[segments])
        ]
        position_ids = np.zeros(token_mask.shape, _smallest_uint_dtype(length - 1))
        position_ids[token_mask] = concat_ranges(
            np.zeros_like(segments), sizes[segments]
        )
        cu_seqlens = cu_tokens[concat_ranges(offsets[:-1], counts + 1)] - np.repeat(
            cu_tokens[offsets[:-1]], counts + 1
        )
        to_list_array = partial(pa.ListArray.from_arrays, offsets)
        yield pa.record_batch(
            {
                "n_tokens": n_tokens,
                "token_ids": _rows_as_bytes(token_ids),
                "position_ids": _rows_as_bytes(position_ids),
                "cu_seqlens": pa.ListArray.from_arrays(
                    lengths_to_offsets(counts + 1).astype(np.int32),
                    cu_seqlens.astype(np.int32),
                ),
                "doc_ids": to_list_array(pool.doc_ids.take(doc_idx[segments])),
                "doc_numbers": to_list_array(doc_offset + doc_idx[segments]),
                "pieces": to_list_array(piece_idx[segments].astype(np.int32)),
            }
        )


def _pack_partition(
    vocabulary: Vocabulary,
    length: int,
    pool_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_offset = next_seq_id = TaskContext.get().partitionId() << 33
    for pool in _iter_pools(vocabulary, pool_tokens, batches):
        for batch in _pack_pool(pool, length, vocabulary.end_of_document, doc_offset):
            yield batch.add_column(
                0, "sequence_id", pa.array(next_seq_id + np.arange(len(batch)))
            )
            next_seq_id += len(batch)
        doc_offset += len(pool.lengths)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_tokens: int = 16_000_000,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of ``length`` tokens.

    Every document ends with ``end_of_document``. ``token_ids`` and ``position_ids`` are matrix rows
    encoded as little-endian uint16 if the values fit, otherwise uint32. Positions restart at 0 for
    each segment. Entries after ``n_tokens`` are padded with ``end_of_document`` and position 0.
    ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. For each segment,
    ``doc_ids`` holds its document id, ``doc_numbers`` a number unique to its input row, and
    ``pieces`` its zero-based index within the document.

    A null or empty text becomes a single-token document. Long texts are split, never truncated.
    Duplicate rows and rows with null or duplicate ids are all packed, and equal-length segments are
    packed in input order. Other columns are ignored, and empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    pack_fn = partial(_pack_partition, vocabulary, length, pool_tokens)
    return spread(texts).mapInArrow(pack_fn, _SEQUENCE_FIELDS)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet table and return a DataFrame that reads it."""
    sequences.write.option("parquet.enable.dictionary", False).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """View stored ``token_ids`` or ``position_ids`` as an array of shape (sequences, length)."""
    data = TextBatch.of(column).data
    itemsize = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(-1, length)
