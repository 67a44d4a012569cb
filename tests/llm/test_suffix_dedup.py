import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries, string_runs, suffix_dedup
from riskloom.llm.string_runs import encode_run, merge_runs, build_sorted_runs
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpora import documents, generate_edge_case_corpus, generate_text
from tests.support import assert_rows_equal, data_dir, collect_rows

STRINGS = st.lists(st.sampled_from(b"\0ab"), max_size=6).map(bytes)


def reference_suffix_dedup(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    doc_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window_hash for hashes in doc_hashes for window_hash in hashes)
    for (doc_id, _), text, hashes in zip(docs, texts, doc_hashes):
        removed_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removed_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, deduped_bytes, len(text), int(removed_mask.sum()), [
            tuple(span) for span in spans.tolist()
        ]


def assert_matches_reference(spark, docs, length):
    result_df = remove_repeated_bytes(documents(spark, docs), length).drop("text")
    assert_rows_equal(result_df, reference_suffix_dedup(docs, length))


def test_edge_case_rows_match_reference(spark):
    assert_matches_reference(spark, generate_edge_case_corpus(), 400)


@pytest.mark.parametrize("length", [9, 100])
def test_finds_matches_across_block_boundaries(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BLOCK", 23)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SORT", 100)
    rng = random.Random(length)
    shared = "".join(rng.choices("abcdefgh", k=length - 7))
    padding = ["".join(rng.choices("xy", k=rng.randrange(30))) for _ in range(400)]
    docs = [(n, f"{padding[n]}{shared}{padding[-n]}") for n in range(1, 200)]
    assert_matches_reference(spark, docs, length)


def test_duplicate_span_requires_min_length_and_may_split_multibyte_character(spark):
    shared = generate_text(random.Random(3), 200).encode("ascii", "ignore").decode()
    docs = list(
        enumerate([shared[:399] + "é", shared[:399] + "è", *[shared[400:799]] * 2])
    )
    result_df = remove_repeated_bytes(documents(spark, docs)).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        "�",
        "�",
        docs[2][1],
        docs[3][1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 400)


def test_query_matches_reference(spark):
    corpus_dir = data_dir("sf0.001")
    docs = collect_rows(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    expected = (
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, n_bytes, n_removed, spans in reference_suffix_dedup(
            docs, 400
        )
    )
    assert_rows_equal(queries.suffix_dedup(spark, corpus_dir), expected)


@given(st.lists(st.lists(STRINGS, min_size=1), max_size=9))
def test_merged_runs_are_sorted_with_common_prefix_lengths(runs):
    merged = list(
        merge_runs([encode_run([(s, len(s)) for s in sorted(run)]) for run in runs])
    )
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert merged == [(lcp, (s, len(s))) for lcp, s in zip(prefix_lengths, strings)]


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    original_common_prefix = string_runs.common_prefix
    matched_lengths = []

    def spy_common_prefix(a, b, known_length):
        matched_lengths.append(
            original_common_prefix(a, b, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(string_runs, "common_prefix", spy_common_prefix)
    strings = [b"p" * 300 + b"%04d" % number for number in range(1600)]
    assert (
        len(
            list(merge_runs([encode_run(list(zip(strings[n::16]))) for n in range(16)]))
        )
        == 1600
    )
    assert sum(matched_lengths) <= 16 * 300 + 4 * 1600


def test_hot_key_is_distributed_evenly_across_its_range_partitions():
    runs = build_sorted_runs(
        [(b"hot", number) for number in range(300)], [b"a", b"hot", b"hot", b"z"]
    )
    assert {
        partition: len(list(merge_runs([run]))) for partition, run in runs.items()
    } == {
        1: 100,
        2: 100,
        3: 100,
    }
