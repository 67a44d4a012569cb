import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, top_k_search
from riskloom.llm.top_k_search import BlockIndex, TopK, quantize, top_k_inner_products
from tests.llm.corpora import with_clashing_columns
from tests.llm.statements import assert_matches_corpus_sql
from tests.support import assert_rows_equal, collect_column, make_df


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def reference_top_k(corpus, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-math.sumprod(query[: len(v)], v[: len(query)]), i) for i, v in corpus
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        )


def test_ties_and_edge_case_rows_match_reference_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BATCH_CELLS", 200)
    monkeypatch.setattr(top_k_search, "SEGMENT_CELLS", 300)
    monkeypatch.setattr(top_k_search, "SCORE_CELLS", 200)
    rng = random.Random(5)
    valid_rows = [
        (i, [rng.randint(-2, 2) for _ in range(rng.randint(3, 4))])
        for i in range(-50, 900)
    ]
    valid_rows += [(7, [9, 9, 9, 9])] * 2 + [(1000, []), (1001, [0, 0, 0, 0])]
    query_rows = [*valid_rows[:900:50], *valid_rows[-2:]]
    invalid_rows = [(None, [50] * 4), (2000, None), (2001, [50, None])]
    result_df = top_k_inner_products(
        make_vectors_df(spark, valid_rows + invalid_rows),
        make_vectors_df(spark, query_rows * 2 + invalid_rows),
    )
    assert_rows_equal(result_df, reference_top_k(valid_rows, query_rows, 10))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [-3])])
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df), [(1, 1, 2, -3), (2, 1, 1, -3)]
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        top_k_inner_products(*pair).isEmpty()
        for pair in [(vectors_df, empty_df), (empty_df, vectors_df)]
    )
    assert top_k_inner_products(empty_df, empty_df).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k_inner_products(vectors_df, vectors_df)


@pytest.mark.parametrize("largest", [2**11 - 1, 2**13, 2**25, 2**30])
def test_scores_are_exact_across_magnitudes(spark, largest):
    rng = random.Random(largest)
    rows = [
        (i, [largest, -largest, largest, rng.randint(-20, 20)]) for i in range(1, 100)
    ]
    query_rows = [
        (0, [largest, -largest, largest, 1]),
        (1, [-largest, largest, -largest, 1]),
    ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, query_rows)
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        reference_top_k(rows, query_rows, 10)
    )


def test_duplicate_vectors_rank_by_id_across_segments():
    duplicates = np.ones((3000, 4), np.float32)
    top_k = TopK(np.array([2, 5000]), duplicates[:2], 3)
    for ids in (np.arange(3000, 6000), np.arange(3000)):
        BlockIndex(ids, duplicates, 7).search(top_k)
    assert top_k.ids.tolist() == [[0, 1, 3], [0, 1, 2]]


def test_search_prunes_most_blocks_of_sparse_vectors():
    rng = np.random.default_rng(6)
    matrix = rng.integers(1, 100, (4000, 500)) * (rng.random((4000, 500)) < 0.01)
    top_k = TopK(np.arange(1), matrix[:1], 10)
    assert BlockIndex(np.arange(4000), matrix, 8).search(top_k) < 50
    assert top_k.scores[0].tolist() == sorted(matrix[1:] @ matrix[0], reverse=True)[:10]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    raw_vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None]
    result_df = make_df(spark, "x array<float>", raw_vectors).select(
        quantize(F.col("x")).alias("x")
    )
    assert collect_column(result_df, "x") == [[512, -1], None, None, None, None]


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, queries.NEAREST_EMBEDDINGS_SQL, sample_dir, "embeddings"
    )
