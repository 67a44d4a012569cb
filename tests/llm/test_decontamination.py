"""Decontamination tests. The benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.benchmark_index import substring_edit_distance
from riskloom.llm.cgk import CgkHasher
from riskloom.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_column, make_df, collect_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=80)


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(SEQUENCES.filter(len), SEQUENCES)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_cgk_hamming_distance_is_small_after_insertion():
    original = np.arange(2, 202)
    windows = np.stack([original, np.append(999, original[:-1])])
    embeddings = CgkHasher.draw(200, 64, seed=0).embed(windows)
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.05


def test_high_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(9)
    items = [
        generate_text(rng, rng.choice([rng.randint(8, 70), rng.randint(70, 250)]))
        for _ in range(300)
    ]
    texts, expected = [], set()
    for item_id, item in enumerate(items):
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            rng, item, max_edits if item_id % 4 else 2 * max_edits + 1
        )
        texts.append(
            f"{generate_text(rng, item_id % 3 * 20)} {edited_item} {generate_text(rng, item_id % 2 * 20)}"
        )
        if (
            edits := reference_edit_distance(item.split(), texts[-1].split())
        ) <= max_edits:
            expected.add((item_id, item_id, edits))
    docs_df = documents(spark, enumerate(texts))
    config = ContaminationConfig(block_chars=100_000)
    leaks = find_leaks(docs_df, benchmark(spark, enumerate(items)), config)
    actual = set(collect_rows(leaks.select("doc_id", "item_id", "edits")))
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = "Which of these rivers flows through both Ålborg and the old capital"
    prefix, suffix = item[:30], item[30:]
    clean_docs = [*generate_edge_case_corpus(), (7000, prefix), (7001, suffix)]
    contaminated_docs = [(900, f"“{item.upper()}?”"), (None, item), (None, item)]
    contaminated_docs.append(
        (
            7002,
            generate_text(random.Random(10), 200_000) + "\n" + item.replace(" ", ", "),
        )
    )
    items_df = benchmark(
        spark, [(2, item), (2, item), (1, item), (3, None), (4, ""), (None, "one")]
    )
    docs_df = documents(spark, clean_docs + contaminated_docs)
    assert_rows_equal(
        flag_contamination(docs_df, items_df),
        [(doc_id, False, 0, None, None) for doc_id, _ in clean_docs]
        + [(doc_id, True, 2, 1, 0) for doc_id, _ in contaminated_docs],
    )
    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_docs)


def test_empty_tables_and_short_items_flag_nothing(spark):
    rows = [(1, generate_text(random.Random(11), 20))]
    assert flag_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    for items in [], [(1, "too short")]:
        assert (
            drop_contaminated(documents(spark, rows), benchmark(spark, items)).count()
            == 1
        )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = collect_column(read_corpus_table(spark, sample_dir, "benchmark"), "text")
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter("edits = 0")
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    assert expected_ids and set(collect_column(flagged_df, "doc_id")) == expected_ids
