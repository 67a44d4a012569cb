"""Vectorized word splitting of Arrow text batches within a task, avoiding per-word objects."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_TERM_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string column's UTF-8 bytes, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def is_one_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert the strings to a ``large_string`` or ``large_binary`` Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a batch of texts: text ``i`` has ``strings[bounds[i]:bounds[i + 1]]``."""

    strings: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.strings)
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, stop)`` range as space-separated UTF-8 bytes."""
        joined_bytes = (
            WordBatch(self.strings, self.bounds[[0, -1]])
            .joined()[0]
            .as_buffer()
            .to_pybytes()
        )
        offsets = TextBatch.of(self.strings).bounds
        byte_starts = offsets[starts] + starts
        byte_stops = offsets[stops] + stops - 1
        return map(
            joined_bytes.__getitem__,
            map(slice, memoryview(byte_starts), memoryview(byte_stops)),
        )


def _split(
    texts: TextBatch, in_word: np.ndarray, is_standalone: np.ndarray | None = None
) -> WordBatch:
    """Split each text into words: runs of ``in_word`` bytes and single ``is_standalone`` bytes."""
    prev_in_word = np.zeros(len(in_word) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[texts.bounds] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    keep_mask = in_word
    if is_standalone is not None:
        is_word_start = is_word_start | is_standalone
        keep_mask = in_word | is_standalone
    word_bytes = texts.data[keep_mask]
    words = TextBatch(
        word_bytes, np.append(np.flatnonzero(is_word_start[keep_mask]), len(word_bytes))
    )
    bounds = np.searchsorted(np.flatnonzero(is_word_start), texts.bounds)
    return WordBatch(words.to_arrow(pa.large_string()), bounds)


def split_words(column: pa.Array) -> WordBatch:
    """Split texts into ``WORD_PATTERN`` matches without normalization. Nulls produce no words."""
    texts = TextBatch.of(column)
    return _split(texts, ~texts.is_one_of(string.whitespace.encode()))


def split_terms(column: pa.Array, punctuation: str = "") -> WordBatch:
    """Split texts into lowercase alphanumeric terms and single ASCII ``punctuation`` characters."""
    texts = TextBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(column), _NON_ASCII_SEPARATOR, " ")
    )
    is_standalone = texts.is_one_of(punctuation.encode()) if punctuation else None
    return _split(texts, texts.is_one_of(_TERM_BYTES), is_standalone)


def _iter_slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Return row slices of roughly ``size`` bytes each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of at most ``size`` bytes of ``text`` plus one extra row."""
    for batch in batches:
        for row_slice in _iter_slices(batch["text"], size):
            yield batch[row_slice]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning ``return_type``, on about 1 MB of text per call."""

    def compute_in_slices(column: pa.Array) -> pa.Array:
        results = [
            func(column[row_slice]) for row_slice in _iter_slices(column, SLICE_BYTES)
        ]
        return pa.concat_arrays(results or [func(column)])

    return F.arrow_udf(compute_in_slices, return_type)(text)
