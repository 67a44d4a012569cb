import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.sharding import (
    assign_shards,
    balance_slots,
    read_slot_map,
    write_shards,
)
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpora import documents, generate_edge_case_corpus, generate_text
from tests.support import assert_rows_equal, collect_rows


def sum_bytes_by_shard(rows):
    """Sum bytes per shard from (shard, position, size) rows, asserting contiguous positions."""
    positions, totals = defaultdict(list), Counter()
    for shard, position, size in rows:
        positions[shard].append(position)
        totals[shard] += size
    assert all(
        sorted(values) == list(range(len(values))) for values in positions.values()
    )
    return totals


def assert_balanced(assigned_df, n_shards):
    totals = sum_bytes_by_shard(
        collect_rows(assigned_df.select("shard", "position", "size"))
    )
    assert sorted(totals) == list(range(n_shards))
    assert max(totals.values()) <= 1.03 * min(totals.values())


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = generate_edge_case_corpus()
    assigned_df = assign_shards(
        documents(spark, docs), F.length("text"), 4, str(tmp_path / "map")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        stored_df.select("doc_id", "text", "step"), [(*doc, "extra") for doc in docs]
    )
    totals = sum_bytes_by_shard(
        collect_rows(stored_df.select("shard", "position", "size"))
    )
    *others, largest = sorted(totals.values())
    assert (
        largest == max(len(text or "") for _, text in docs)
        and others[-1] <= 1.03 * others[0]
    )


def test_heavily_duplicated_row_is_distributed_across_all_slots(spark, tmp_path):
    rng = random.Random(13)
    docs = [(n, generate_text(rng, 10)) for n in range(2000)] + [
        (7, generate_text(rng, 10))
    ] * 1000
    docs_df = documents(spark, docs)
    assigned_df = assign_shards(
        docs_df, F.length("text"), 8, str(tmp_path), n_slots=256
    )
    assert_balanced(assigned_df, 8)
    assert (
        assigned_df.where("doc_id = 7").select("virtual_slot").distinct().count() == 256
    )


def test_adding_shard_updates_slot_map_and_reassigns_few_rows(spark, tmp_path):
    rng, map_dir = random.Random(14), str(tmp_path)
    docs_df = documents(
        spark, [(n, generate_text(rng, rng.randint(1, 40))) for n in range(3000)]
    )

    def assign_and_check(df, n_shards):
        assigned_df = assign_shards(df, F.length("text"), n_shards, map_dir)
        assert_balanced(assigned_df, n_shards)
        return dict(collect_rows(assigned_df.select("doc_id", "shard")))

    before = assign_and_check(docs_df, 9)
    assert (
        assign_and_check(docs_df.repartition(3), 9) == before
        and read_slot_map(spark, map_dir).version == 1
    )
    assert len(assign_and_check(docs_df, 10).items() - before.items()) < 0.12 * 3000
    assert [read_slot_map(spark, map_dir, version).n_shards for version in (1, 2)] == [
        9,
        10,
    ]
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(docs_df, F.length("text"), 10, map_dir, n_slots=100)


def test_removing_shard_reassigns_only_its_slots():
    before = balance_slots([5] * 60, 4)
    after = balance_slots([5] * 60, 3, before)
    assert Counter(after) == {0: 20, 1: 20, 2: 20}
    assert {old for old, new in zip(before, after) if old != new} == {3}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert assign_shards(
        documents(spark, []), F.length("text"), 4, str(tmp_path)
    ).isEmpty()


def test_query_balances_forty_shards_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.shard_assignment(spark, sample_dir)
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        result_df.select("doc_id", "size", "text_crc32"),
        [(n, len(text.encode()) + 16, zlib.crc32(text.encode())) for n, text in docs],
    )
    assert_balanced(result_df.withColumnRenamed("slot", "position"), 40)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
