"""Map and reduce sides of a distributed string sort: front-coded runs and a loser tree merge.

A record is a tuple whose first element is the byte string used as the sort key. See Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from __future__ import annotations

import marshal
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

Record = tuple
_EXHAUSTED = (-1, (b"",))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the longest common prefix (LCP) length, assuming the first ``known`` bytes match."""
    if a[known : known + 1] != b[known : known + 1]:
        return known
    end = min(len(a), len(b))
    diff_bits = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with the previous string, or 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = lengths.max(initial=0) + 1
    byte_matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(strings), np.int64)
    lcps[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcps


def encode_run(records: Sequence[Record]) -> bytes:
    """Front-code and compress sorted records, omitting each key's LCP with the previous key."""
    keys, *value_cols = zip(*records)
    lcps = common_prefix_lengths(keys).tolist()
    suffixes = [key[lcp:] for key, lcp in zip(keys, lcps)]
    return zstandard.compress(marshal.dumps((lcps, suffixes, value_cols)))


def decode_run(run: bytes) -> Iterator[tuple[int, Record]]:
    """Decode a run, yielding (LCP length with the previous key, record) pairs."""
    lcps, suffixes, value_cols = marshal.loads(zstandard.decompress(run))
    key = b""
    for lcp, suffix, *values in zip(lcps, suffixes, *value_cols):
        key = key[:lcp] + suffix
        yield lcp, (key, *values)


def build_sorted_runs(
    records: list[Record], splitters: Sequence[bytes]
) -> dict[int, bytes]:
    """Sort ``records`` in place and return one encoded run per range partition.

    Splitter ``i`` is the upper bound of partition ``i``. To avoid skew, records whose key equals a
    splitter are distributed round-robin across all eligible partitions, so a key that makes up a
    third of the input fills a third of the partitions.
    """
    records.sort()
    partitions = defaultdict(list)
    for i, record in enumerate(records):
        partition_id = bisect_left(splitters, record[0])
        if partition_id < len(splitters) and splitters[partition_id] == record[0]:
            partition_id += i % (bisect_right(splitters, record[0]) - partition_id + 1)
        partitions[partition_id].append(record)
    return {partition_id: encode_run(run) for partition_id, run in partitions.items()}


def merge_runs(runs: Sequence[bytes]) -> Iterator[tuple[int, Record]]:
    """K-way merge encoded runs, yielding (LCP length with the previous key, record) pairs.

    Each tree node stores the loser of its last comparison and the loser's LCP length with the
    winner. Along the path of the last emitted record, all of these lengths are relative to that
    record, as is the front coding of its successor. The longer LCP therefore wins without reading
    either key, and ties are resolved by comparing from the first byte after the known prefix.
    """
    if not runs:
        return
    readers = [decode_run(run) for run in runs]
    heads = [next(reader)[1] for reader in readers]
    n_runs = len(runs)
    losers: list[int | None] = [None] * n_runs
    lcps = [0] * n_runs

    def sift_up(candidate: int, lcp: int) -> tuple[int, int]:
        node = (n_runs + candidate) >> 1
        while node:
            stored, stored_lcp = losers[node], lcps[node]
            if stored is None:
                losers[node] = candidate
                break
            if stored_lcp > lcp:
                losers[node], lcps[node] = candidate, lcp
                candidate, lcp = stored, stored_lcp
            elif stored_lcp == lcp >= 0:
                candidate_key = heads[candidate][0]
                stored_key = heads[stored][0]
                lcps[node] = diff_pos = common_prefix(candidate_key, stored_key, lcp)
                if (
                    stored_key[diff_pos : diff_pos + 1]
                    < candidate_key[diff_pos : diff_pos + 1]
                ):
                    losers[node], candidate = candidate, stored
            node >>= 1
        return candidate, lcp

    for run in range(n_runs):
        winner, lcp = sift_up(run, 0)
    while lcp >= 0:
        yield lcp, heads[winner]
        lcp, heads[winner] = next(readers[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner, lcp)
