import random
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.rows import to_keyed_texts
from riskloom.llm.substring_dedup import (
    compact_paths,
    remove_repeated_words,
    find_repeated_edge_visits,
)
from tests.llm.corpora import (
    documents,
    generate_edge_case_corpus,
    generate_text,
    split_words,
)
from tests.llm.statements import assert_matches_corpus_sql
from tests.support import assert_rows_equal, collect_rows


def reference_substring_dedup(docs, window):
    tokenized_docs = [split_words(text) for _, text in docs]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(docs, tokenized_docs, doc_ngrams):
        starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def assert_matches_reference(spark, docs, window):
    result_df = remove_repeated_words(documents(spark, docs), window).drop("removed")
    assert_rows_equal(result_df, reference_substring_dedup(docs, window))


def test_edge_case_rows_match_reference(spark):
    assert_matches_reference(spark, generate_edge_case_corpus(), 35)


@pytest.mark.parametrize("window", [1, 12, 13])
def test_densely_branching_graph_matches_reference(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(100)]
    assert_matches_reference(spark, list(enumerate([*texts, "a rare b"])), window)


def test_duplicate_span_requires_full_window_within_one_document(spark):
    rng = random.Random(1)
    full_span = generate_text(rng, 35)
    short_span = generate_text(rng, 34)
    docs = enumerate(
        [
            f"x {full_span} y",
            f"{full_span}\tz",
            f"p {short_span}",
            "q",
            f"{short_span} q",
        ]
    )
    result_df = remove_repeated_words(documents(spark, docs).coalesce(1)).orderBy(
        "doc_id"
    )
    assert [row.removed for row in result_df.collect()] == [
        [(1, 36)],
        [(0, 35)],
        [],
        [],
        [],
    ]


def test_long_duplicate_span_compacts_into_one_path(spark):
    passage = generate_text(random.Random(2), 3000)
    texts_df = to_keyed_texts(
        documents(spark, [(1, passage), (2, passage), (3, passage)])
    )
    [(_, n_words, n_walks)] = collect_rows(
        compact_paths(find_repeated_edge_visits(texts_df, 35), 35)
    )
    assert n_walks == 3 and 3000 - 34 <= n_words <= 3000


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 35)


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, queries.SUBSTRING_DEDUP_SQL, sample_dir, "documents"
    )
