"""Helpers for joining half-open spans [``start``, ``stop``) to their texts and merging them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from riskloom.llm.rows import KEY

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each keyed text to an array of its distinct ``spans``, bounded only by text length."""
    spans_by_key = spans.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(spans_by_key.hint("rebalance"), list(KEY), how)


@dataclass(frozen=True)
class Spans:
    """Spans for a batch of texts, stored as offsets into the concatenated texts."""

    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, offsets: np.ndarray) -> Spans:
        """Build from an Arrow ``spans`` column, given the ``offsets`` of the texts."""
        row_idx = lengths_to_row_indices(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        starts, stops = (
            field.to_numpy() + offsets[row_idx] for field in column.flatten().flatten()
        )
        return cls(offsets, row_idx, starts, stops)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans per text."""
        return np.bincount(self.owners, minlength=len(self.bounds) - 1)

    @property
    def lengths(self) -> np.ndarray:
        """The total length of the spans per text."""
        totals = np.bincount(
            self.owners, self.stops - self.starts, len(self.bounds) - 1
        )
        return totals.astype(np.int64)

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans within each text and return them sorted."""
        order = np.argsort(self.starts)
        row_idx = self.owners[order]
        starts = self.starts[order]
        max_stops = np.maximum.accumulate(self.stops[order])
        is_new = np.ones(len(order), bool)
        is_new[1:] = (starts[1:] > max_stops[:-1]) | (row_idx[1:] != row_idx[:-1])
        return Spans(
            self.bounds, row_idx[is_new], starts[is_new], max_stops[np.roll(is_new, -1)]
        )

    def uncovered(self) -> np.ndarray:
        """Return a boolean mask of positions outside all spans. Spans must already be merged."""
        boundaries = np.column_stack([self.starts, self.stops]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=self.bounds[-1])
        return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    def local(self) -> dict[str, np.ndarray]:
        """Return ``start`` and ``stop`` columns relative to the beginning of each span's text."""
        text_offsets = self.bounds[self.owners]
        return {
            "start": (self.starts - text_offsets).astype(np.int32),
            "stop": (self.stops - text_offsets).astype(np.int32),
        }

    def to_arrow(self) -> pa.Array:
        """Convert to one ``SPANS_TYPE`` list per text. Spans must already be sorted."""
        spans = pa.record_batch(self.local()).to_struct_array()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.counts).astype(np.int32), spans
        )
