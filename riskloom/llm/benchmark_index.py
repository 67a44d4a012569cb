"""LSH index over one block of benchmark items, with approximate substring search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    mix64,
)
from riskloom.llm.cgk import PADDING, CgkHasher, calibrate_hasher
from riskloom.llm.texts import WordBatch

# Each item uses the largest window size that fits it. Long items are split into pieces first.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60)
MAX_PIECE_WORDS = 72
_UNKNOWN_WORD = PADDING + 1
_GRAM_SIZES = (1, 2, 3)
_WINDOWS_PER_STEP = 512


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (JACM 1999), which encodes each column of the dynamic
    programming matrix as bitmasks of its positive and negative vertical deltas.
    """
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    all_ones = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = all_ones
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & all_ones
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        if distance < min_distance:
            min_distance = distance
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_ones
        v_neg = h_pos << 1 & diag_zero
    return min_distance


def _hash_ngrams(codes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the ``bits``-bit hashes of the n-grams starting at each word."""
    hashes = np.zeros(len(codes), np.uint64)
    for size in _GRAM_SIZES:
        last_words = codes[size - 1 :]
        hashes = mix64(hashes[: len(last_words)] + last_words)
        yield (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class _WindowIndex:
    """Sorted bucket ``keys`` and start offsets for all item windows of one size."""

    size: int
    edits: int
    hasher: CgkHasher
    keys: np.ndarray
    starts: np.ndarray

    def plausible(self, gram_prefix_sums: list[np.ndarray], n_words: int) -> np.ndarray:
        """Return the start offsets of windows that could be within ``edits`` of an item window.

        An edit changes at most q of a window's q-grams, so this filter has no false negatives.
        ``gram_prefix_sums`` holds cumulative counts of the q-grams that occur in the benchmark.
        """
        starts = np.arange(n_words)
        for q, counts in reversed(list(zip(_GRAM_SIZES, gram_prefix_sums))):
            needed = self.size - q + 1 - q * self.edits
            span = self.size + self.edits - q + 1
            if needed > 0 and len(starts) == n_words:
                starts = np.flatnonzero(
                    counts[span : span + n_words] - counts[:n_words] >= needed
                )
            elif needed > 0:
                starts = starts[counts[starts + span] - counts[starts] >= needed]
        return starts

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``windows`` row index and item window offset of each bucket collision."""
        keys = self.hasher.keys(windows).ravel()
        left = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(left, mode="clip") == keys)
        counts = np.searchsorted(self.keys, keys[hits], side="right") - left[hits]
        return (
            np.repeat(hits % len(windows), counts),
            self.starts[concat_ranges(left[hits], counts)],
        )


class BenchmarkIndex:
    """Finds the items that occur in a text with at most ``max_edit_rate`` edits per item word."""

    def __init__(
        self, items: WordBatch, max_edit_rate: float, target_recall: float, seed: int
    ) -> None:
        encoded = items.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.bounds = items.bounds
        self.codes = encoded.indices.to_numpy().astype(np.uint32) + _UNKNOWN_WORD + 1
        self.allowed = np.floor(items.counts * max_edit_rate + 1e-9).astype(np.int64)
        self.gram_bits = len(self.codes).bit_length() + 6
        self.known_grams = np.zeros(1 << self.gram_bits, bool)
        for gram_hashes in _hash_ngrams(self.codes, self.gram_bits):
            self.known_grams[gram_hashes] = True

        self.classes = []
        for size, (edits, starts) in self._item_windows().items():
            hasher = calibrate_hasher(size, edits, target_recall, seed)
            batches = np.array_split(starts, len(starts) // _WINDOWS_PER_STEP + 1)
            keys = np.hstack(
                [hasher.keys(self.codes[ix[:, None] + range(size)]) for ix in batches]
            )
            order = np.argsort(keys, axis=None)
            entries = keys.ravel()[order], starts[order % len(starts)].astype(np.int32)
            self.classes.append(_WindowIndex(size, edits, hasher, *entries))

    def _item_windows(self) -> dict[int, tuple[int, np.ndarray]]:
        """Map each window size to its edit budget and the offsets of the windows to index.

        Windows are taken from both ends of every piece. By the pigeonhole principle, if a long item
        matches, at least one of its equal-length pieces has no more than its share of the edits.
        """
        edits, starts = defaultdict(int), defaultdict(set)
        for start, stop, max_edits in zip(self.bounds, self.bounds[1:], self.allowed):
            n_pieces = -((start - stop) // MAX_PIECE_WORDS)
            piece_length = (stop - start) // n_pieces
            size = max(size for size in WINDOW_SIZES if size <= piece_length)
            edits[size] = max(edits[size], int(max_edits // n_pieces))
            for piece_start in range(
                start, start + n_pieces * piece_length, piece_length
            ):
                starts[size] |= {piece_start, piece_start + piece_length - size}
        return {size: (edits[size], np.array(sorted(starts[size]))) for size in starts}

    def _candidates(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text, item, segment) indices.

        The segment is the item's estimated start offset in the text, floor-divided by its length.
        """
        tail_padding = np.zeros(2 * MAX_PIECE_WORDS, bool)
        gram_prefix_sums = [
            lengths_to_offsets(np.append(self.known_grams[gram_hashes], tail_padding))
            for gram_hashes in _hash_ngrams(codes, self.gram_bits)
        ]
        item_lengths = np.diff(self.bounds)
        candidates = set()
        for index in self.classes:
            candidate_starts = index.plausible(gram_prefix_sums, len(codes))
            for offset in range(0, len(candidate_starts), _WINDOWS_PER_STEP):
                starts = candidate_starts[offset : offset + _WINDOWS_PER_STEP]
                texts = find_row_indices(bounds, starts)
                positions = starts[:, None] + range(index.size)
                in_bounds = positions < bounds[texts + 1, None]
                windows = np.where(
                    in_bounds, codes.take(positions, mode="clip"), PADDING
                )
                rows, hit_starts = index.collisions(windows)
                items = find_row_indices(self.bounds, hit_starts)
                item_starts = (
                    starts[rows]
                    - bounds[texts[rows]]
                    - (hit_starts - self.bounds[items])
                )
                segments = item_starts // item_lengths[items]
                candidates.update(
                    zip(texts[rows].tolist(), items.tolist(), segments.tolist())
                )
        return candidates

    def search(self, words: WordBatch) -> dict[tuple[int, int], int]:
        """Return the edit distance of each (text, item) candidate passing exact verification."""
        vocab_indices = (
            pc.index_in(words.strings, self.vocabulary).fill_null(-1).to_numpy()
        )
        codes = (vocab_indices + _UNKNOWN_WORD + 1).astype(np.uint32)
        matches = {}
        for text, item, segment in self._candidates(codes, words.bounds):
            max_edits = int(self.allowed[item])
            best_distance = matches.get((text, item), max_edits + 1)
            if best_distance:
                pattern = self.codes[self.bounds[item] : self.bounds[item + 1]].tolist()
                lo = segment * len(pattern) - max_edits
                hi = (segment + 2) * len(pattern) + max_edits
                text_codes = codes[words.bounds[text] : words.bounds[text + 1]]
                span = text_codes[
                    max(lo - len(pattern) // 2, 0) : max(hi + len(pattern) // 2, 0)
                ]
                distance = substring_edit_distance(pattern, span.tolist())
                if distance < best_distance:
                    matches[text, item] = distance
        return matches
