"""Tests for toxicity scoring and training. All abusive sentences and words are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from riskloom.llm.toxicity_training import fit_toxicity
from riskloom.llm.transducers import Automaton, Transducer, compose
from tests.llm.corpora import (
    documents,
    generate_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df, collect_rows

MAX_CLAUSE_WEIGHTS = {
    "What an idiot.": 1.0,
    "You are an IDIOT!": 3.0,
    "Idiots like you.": 3.0,
    "You stupid moron.": 4.5,
    "You are not an idiot.": 0.3,
    "You aren’t an idiot.": 0.3,
    "It is not fair, you idiot.": 3.0,
    "It is not. You idiot.": 3.0,
    "The witness said you are an idiot.": 0.6,
    "The sign read “idiots” in red.": 0.2,
    'The "expert" is an idiot.': 1.0,
    "I will kill you.": 6.0,
    "I hope you die": 3.0,
    "I will never hurt you.": 0.3,
    "We will kill the process.": 0.2,
    "Kill the process.": 0.01,
    "Take out the trash.": 0.5,
    "A calm and pleasant day.": 0.0,
}


def make_labels_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, label int", rows)
    ).withColumn("toxic", F.col("label"))


def test_clause_weight_depends_on_context(spark):
    scores = sorted(
        score_toxicity(documents(spark, enumerate(MAX_CLAUSE_WEIGHTS))).collect()
    )
    assert dict(
        zip(MAX_CLAUSE_WEIGHTS, (row.heaviest_clause for row in scores))
    ) == pytest.approx(MAX_CLAUSE_WEIGHTS)
    assert [row.score >= 0.5 for row in scores] == [
        w >= 1 for w in MAX_CLAUSE_WEIGHTS.values()
    ]


def test_compose_chains_transducers_and_sums_over_paths():
    keep_or_flip = Transducer(
        0, lambda state, symbol: [(0, symbol, 1.0), (0, 1 - symbol, 0.5)]
    )
    odd_parity = Transducer(
        0, lambda state, symbol: [(state ^ symbol, symbol, 1.0)], float
    )
    automaton = Automaton.of(compose(keep_or_flip, odd_parity), 2)
    assert automaton.weigh([[(0, 1.0)], [(1, 2.0)]]) == 2 * (1 + 0.5 * 0.5)


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_threat(spark):
    docs = generate_edge_case_corpus()
    docs_df = documents(
        spark,
        [*docs, (5000, generate_text(random.Random(7), 200_000) + ". I'll kill you")],
    )
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), docs)


def test_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(8)

    def make_text(is_toxic):
        insults = [f"grobz{rng.choice('aeiou')}" for _ in range(3 * is_toxic)]
        return " ".join([generate_text(rng, 60), *insults, generate_text(rng, 20)])

    duplicated_text = f"{make_text(True)} lighthouse"
    texts = [make_text(n % 8 == 0) for n in range(400)] + [
        f"{duplicated_text} {n}" for n in range(100)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "x"), (1, None)])
    model = fit_toxicity(docs_df, make_labels_df(spark, labels), max_rows=450)
    unseen_df = documents(
        spark, enumerate(["ka grobzy lo grobzu", make_text(False), "a lighthouse"])
    )
    assert [
        doc_id for doc_id, *_ in sorted(collect_rows(drop_toxic(unseen_df, model)))
    ] == [1, 2]


def generate_toxicity_corpus(rng, insults):
    """Return (text, label) pairs in which every eighth text contains one of ``insults``."""
    return [
        (
            generate_text(rng, 80)
            + f" {insults[n // 8 % len(insults)]}" * 3 * (n % 8 == 0),
            int(n % 8 == 0),
        )
        for n in range(480)
    ]


def fit_model(spark, examples, **options):
    texts, labels = zip(*examples)
    docs_df = documents(spark, enumerate(texts))
    return fit_toxicity(docs_df, make_labels_df(spark, enumerate(labels)), **options)


def test_near_duplicates_do_not_mask_insults_or_add_spurious_terms(spark):
    rng = random.Random(16)
    insults = ["grobzig", "flurpe", "zwacko"]
    duplicated_text = generate_text(rng, 1500)
    near_duplicates = [(f"{duplicated_text} {n}", 1) for n in range(3000)]
    model = fit_model(spark, generate_toxicity_corpus(rng, insults) + near_duplicates)
    unseen_df = documents(
        spark, enumerate(f"ka {insult} lo {insult}" for insult in insults)
    )
    assert drop_toxic(unseen_df, model).isEmpty()
    learned_terms = set(model.insults) - set(ToxicityModel().insults)
    assert {term[:4] for term in learned_terms} == {insult[:4] for insult in insults}


def test_terms_over_per_pass_limit_are_learned_in_later_passes(spark):
    examples = generate_toxicity_corpus(
        random.Random(17), ["grobzig", "flurpe", "zwacko"]
    )
    model = fit_model(
        spark, examples, start=ToxicityModel(insults={}), matches_per_pass=1
    )
    assert {term[:4] for term in model.insults} == {"grob", "flur", "zwac"}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_model_is_unchanged_when_a_class_is_missing(spark, labels):
    assert (
        fit_toxicity(documents(spark, [(1, "a")]), make_labels_df(spark, labels))
        == ToxicityModel()
    )


def test_handles_blank_training_texts_and_empty_input(spark):
    blank_df = documents(spark, [(1, None), (2, " ")])
    model = fit_toxicity(blank_df, make_labels_df(spark, [(1, 0), (2, 1)]))
    assert model.bias < 0 and score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark):
    corpus_dir = data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    joined_df = scored_df.join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    precision, recall = joined_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision >= 0.9 and recall >= 0.9
