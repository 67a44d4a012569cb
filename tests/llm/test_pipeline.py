"""Corpus pipeline tests. The abusive text and the benchmark item are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from riskloom.llm.tables import read_corpus_table
from riskloom.sources.scratch import materialize
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import collect_column, make_df


def write_corpus(spark, folder, docs, labels, items):
    tables = {
        "documents": with_clashing_columns(
            make_df(spark, "doc_id long, text string, source string", docs)
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    item = generate_text(rng, 30)
    original = generate_text(rng, 20_000)
    clean_docs = [
        (n, generate_text(rng, 50), rng.choice(["a", "b", None]))
        for n in [None, *range(60)]
    ]
    docs = [
        *clean_docs,
        clean_docs[1],
        (100, "You are a worthless idiot.", "a"),
        (None, "You moron!", None),
    ]
    docs += [(200, original, "b"), (201, original, "a"), (202, f"{original} more", "b")]
    docs += [
        (300, f"{generate_text(rng, 40)} {item}", "a"),
        (400, None, "a"),
        (401, "", None),
    ]
    folder = write_corpus(
        spark, tmp_path, docs, [(100, 1), (1, 0), (2, None)], [(1, item)]
    )

    df = read_corpus_table(spark, folder, "documents")
    id_counts = [Counter(n for n, *_ in docs)]
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, folder))
        id_counts.append(Counter(collect_column(df, "doc_id")))

    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [{100, None}, {0, 201, 202, 401}, {300}]
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2
    assert id_counts[5] == id_counts[4] and set(collect_column(df, "shard")) == set(
        range(40)
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
