import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpora import documents, generate_edge_case_corpus
from tests.support import assert_rows_equal, make_df, collect_rows


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def reference_simhash_dedup(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = find_connected_components(
        [fp for _, fp in fingerprints],
        find_near_duplicate_pairs(fp for _, fp in fingerprints),
    )
    for doc_id, doc_fp in fingerprints:
        ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in components[doc_fp] and other_id is not None
        ]
        yield doc_id, doc_fp, min(ids, default=None)


def test_edge_case_rows_match_reference(spark):
    docs = generate_edge_case_corpus()
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, docs)),
        reference_simhash_dedup(docs),
    )


def test_query_matches_reference(spark, sample_dir):
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_id)
        for doc_id, fp, min_id in reference_simhash_dedup(docs)
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs = generate_edge_case_corpus()
    docs_df = documents(spark, docs)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        doc
        for doc, (doc_id, _, min_id) in zip(docs, reference_simhash_dedup(docs))
        if doc_id == min_id
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "fixed", [0, to_signed_int64(0xFFFF0000FF00F0F0), to_signed_int64(2**64 - 32)]
)
def test_any_three_free_bits_are_excluded_by_at_least_one_mask(fixed):
    masks = covering_masks(3, fixed).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    flips = np.array([sum(triple) for triple in combinations(free_bits, 3)], np.uint64)
    assert (flips[:, None] & masks == 0).any(axis=1).all()
    assert (np.bitwise_count(masks) > 64 - len(free_bits)).all()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(4)
    bits = [1 << bit for bit in range(0, 64, 3)]
    fingerprints = {
        to_signed_int64(sum(rng.sample(bits, 5)) ^ 2**63) for _ in range(300)
    }
    edges = collect_rows(
        link_fingerprints(
            make_df(spark, "fingerprint long", fingerprints), max_bucket=8
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
