"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Unlike random bit sampling, a covering family of masks finds every pair within its Hamming radius.
See Pagh, "Locality-sensitive Hashing without False Negatives" (SODA 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from riskloom.llm.rows import KEY, distinct_keyed_rows, row_key, salted_join
from riskloom.llm.texts import map_texts, split_words
from riskloom.operators.components import connected_components
from riskloom.operators.frames import spread, union_by_name
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

SHINGLE_SEED = 42
MAX_RADIUS = 6


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(column))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_idx = lengths_to_row_indices(counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[row_idx + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets, bit_counts = row_idx * 256, []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            bin_offsets + byte, minlength=256 * len(counts)
        ).reshape(-1, 256)
        bit_counts.append(histogram @ byte_to_bits)
    majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are
    consecutive words, ASCII-lowercased and joined by a single space; duplicates are counted. A text
    shorter than ``shingle_words`` forms one shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def covering_masks(radius: int, base_mask: int = 0) -> np.ndarray:
    """Build masks extending ``base_mask`` so that any ``radius`` free bits are unset in some mask.

    Each free bit gets a non-zero label of ``radius + 1`` bits, and each non-zero vector selects the
    bits whose label has an odd inner product with it. The labels of ``radius`` bits cannot span the
    space, so some vector is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Unit vectors come first, so every mask adds a bit as long as more than `radius` bits are free.
    labels = sorted(vectors, key=int.bit_count) * 64
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    masks = [
        sum(
            bit
            for bit, label in zip(free_bits, labels)
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return np.unique(np.array(masks, np.uint64).view(np.int64) | base_mask)


def _refine_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per covering mask that extends its current mask."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks).tolist():
            fingerprints = batch["fingerprint"].filter(masks == mask)
            for refined_mask in covering_masks(radius, mask):
                yield pa.record_batch(
                    {
                        "fingerprint": fingerprints,
                        "mask": np.full(len(fingerprints), refined_mask),
                    }
                )


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the pairs so ``roots`` maps each element to its set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[disjoint]]
        right_roots = roots[right[disjoint]]
        roots[np.maximum(left_roots, right_roots)] = np.minimum(left_roots, right_roots)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_links(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a spanning forest per bucket that connects all member pairs within ``radius`` bits."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        left = np.arange(len(members))
        roots = left.copy()
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= radius]
            _union_groups(roots, matches, matches + offset)
        has_parent = roots != np.arange(len(members))
        yield pa.record_batch(
            {"a": members[roots[has_parent]], "b": members[has_parent]}
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``radius`` bits.

    The ``fingerprint`` column must be unique. Instead of being collected, buckets with more than
    ``max_bucket`` members are split with covering masks over their remaining free bits. Each split
    roughly halves the free bits and loses no pairs, so all buckets are small after a few rounds.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and max_bucket at least 2 ** radius"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    edges = []
    bucket_key = ["mask", "bits"]
    is_oversized = F.col("size") > max_bucket
    while True:
        entries = pending.mapInArrow(
            partial(_refine_buckets, radius), "fingerprint long, mask long"
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes, metrics = materialize_with_metrics(
            entries.groupBy(*bucket_key)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1),
            crowded=F.count_if(is_oversized),
        )
        entries = entries.join(bucket_sizes, bucket_key)
        members = F.sort_array(F.collect_list("fingerprint")).alias("members")
        buckets = (
            entries.filter(~is_oversized)
            .groupBy(*bucket_key)
            .agg(members)
            .select("members")
        )
        edges.append(
            buckets.mapInArrow(partial(_spanning_links, radius), "a long, b long")
        )
        if not metrics["crowded"]:
            return union_by_name(edges).distinct()
        pending = materialize(
            entries.filter(is_oversized).select("fingerprint", "mask")
        )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        spread(docs).select(
            *row_key(docs),
            "doc_id",
            simhash(F.col("text").cast("string"), shingle_words).alias("fingerprint"),
            F.spark_partition_id().alias("salt"),
        )
    )


def _find_components(
    df: DataFrame, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component`` and each component's ``first`` row."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *KEY)
    ).alias("first")
    nodes = materialize(df.groupBy("fingerprint").agg(first_row))
    components = connected_components(link_fingerprints(nodes, radius, max_bucket))
    labelled = nodes.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint",
        "first",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    labelled = materialize(labelled.withColumn("salt", F.spark_partition_id()))
    release_materialized(nodes, components)
    return labelled.drop("first"), labelled.groupBy("component").agg(
        F.min("first").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the connected component. Fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Rows with null ids are included, and a group with only null ids has a null ``component_id``.
    Duplicate rows are all returned, and sharing an id does not link rows. Other columns are
    ignored, and empty input produces an empty result.
    """
    fingerprints = _fingerprint_documents(docs.select("doc_id", "text"), shingle_words)
    labelled, canonical = _find_components(fingerprints, radius, max_bucket)
    component_ids = canonical.select(
        "component", F.col("first.doc_id").alias("component_id")
    )
    component_lookup = salted_join(labelled, component_ids, "component").drop(
        "component"
    )
    groups = salted_join(fingerprints, component_lookup, "fingerprint")
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Keep exactly one full row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest id (nulls last) is kept, with ties broken by row hash.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    _, canonical = _find_components(fingerprints, radius, max_bucket)
    release_materialized(fingerprints)
    return (
        distinct_keyed_rows(docs)
        .join(canonical.select("first.*"), list(KEY), "semi")
        .select("row.*")
    )
