import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing, queries
from riskloom.llm.mixing import mix_sources, compute_source_targets
from tests.llm.corpora import with_clashing_columns, split_words
from tests.support import assert_rows_equal, collect_column, make_df, collect_rows


def make_source_docs_df(spark, docs):
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", docs)
    )


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights)


def reference_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets |= {
            source: 2.0 * sizes[source]
            for source in capped_sources
            if weights.pop(source)
        }


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(12)
    names = ["hot", "B", "a", "é", "", None, "\U0001f600"]
    sources = rng.choices(names, [9, 1, 4, 3, 1, 5, 2], k=900)
    rows = [
        (n, "word\t" * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *rows[:5] * 2,
        (None, "no id", "a"),
        (1, None, "hot"),
        (2, " ", "blank"),
    ]


def test_source_usage_approximates_redistributed_targets(spark, docs):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = reference_capped_targets(sizes)
    usage = queries.build_training_mix(make_source_docs_df(spark, docs)).usage
    expected = [
        (n, s, len(split_words(text)), sizes[s], targets[s]) for n, text, s in docs
    ]
    assert_rows_equal(usage.drop("taken"), expected)
    for row in usage.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=30)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 30


def test_document_counts_match_usage_regardless_of_partitioning(spark, docs):
    docs_df = make_source_docs_df(spark, docs)
    expected_counts = Counter()
    for row in (
        queries.build_training_mix(docs_df.repartition(3))
        .usage.filter("taken > 0")
        .collect()
    ):
        expected_counts[row.doc_id] += row.taken // row.size
    mixed_df = queries.build_training_mix(docs_df).documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_every_stream_prefix_preserves_source_proportions(spark):
    docs = [(n, "one two three", source) for n, source in enumerate("aaabbc" * 100)]
    weights = make_weights_df(
        spark, [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", 0.0), ("unknown", 9.0)]
    )
    mix = mix_sources(make_source_docs_df(spark, docs), weights, budget_ratio=0.4)
    stream = mix.stream.orderBy("finish", "source")
    end_offsets, sources = zip(*collect_rows(stream.select("stream_end", "source")))
    assert collect_column(mix.documents(in_order=True), "source") == list(sources)
    assert list(end_offsets) == list(range(3, 721, 3)) and set(sources) == {"a", "b"}
    cumulative_a_counts = accumulate(source == "a" for source in sources)
    assert all(
        abs(count - prefix_length / 4) <= 1
        for prefix_length, count in enumerate(cumulative_a_counts, 1)
    )


def test_heavily_duplicated_row_is_spread_across_stream_and_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "COPIES_PER_LOT", 16)
    docs = [(0 if n % 3 == 0 else n, "word", "a") for n in range(3000)]
    mix = mix_sources(
        make_source_docs_df(spark, docs),
        make_weights_df(spark, [("a", 1.0)]),
        2,
        max_epochs=2,
    )
    end_offsets = collect_column(mix.stream.filter("doc_id = 0"), "stream_end")
    decile_counts = Counter((end - 1) // 600 for end in end_offsets)
    assert decile_counts == pytest.approx(dict.fromkeys(range(10), 200), abs=50)
    doc_partitions = collect_rows(
        mix.documents().select("doc_id", F.spark_partition_id())
    )
    partition_counts = Counter(
        partition_id for doc_id, partition_id in doc_partitions if doc_id == 0
    )
    assert (
        len(doc_partitions) == 6000
        and partition_counts.total() == 2000
        and max(partition_counts.values()) < 600
    )


def test_targets_are_capped_at_weighted_source_capacity(spark):
    rows = [("a", 10, 1.0), ("b", 30, 1.0), ("c", 60, None), ("d", 0, 1.0)]
    sources = make_df(spark, "source string, source_size long, weight double", rows)
    targets = compute_source_targets(sources, budget_ratio=5, max_epochs=2).select(
        "source", "target"
    )
    assert_rows_equal(targets, [("a", 20.0), ("b", 60.0), ("c", 0.0), ("d", 0.0)])


def test_very_long_text_is_counted_and_sampled_in_full(spark):
    usage = queries.build_training_mix(
        make_source_docs_df(spark, [(1, "a " * 1_000_000, "s")])
    ).usage
    assert collect_rows(usage) == [
        (1, "s", 1_000_000, 1_000_000, 1_500_000.0, 1_000_000)
    ]


def test_tables_without_words_produce_empty_mix(spark):
    assert queries.build_training_mix(make_source_docs_df(spark, [])).usage.isEmpty()
    empty_mix = queries.build_training_mix(
        make_source_docs_df(spark, [(1, None, None)])
    )
    assert (
        collect_rows(empty_mix.usage) == [(1, None, 0, 0, 0.0, 0)]
        and empty_mix.documents().isEmpty()
    )
