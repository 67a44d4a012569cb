"""Training of the insult lexicon (words and stems) from labelled documents in any language.

Spark counts every word and stem by label in a bounded sample with near-duplicates removed. All
terms overrepresented in toxic documents become candidates, and their document-term matrix stays in
Spark. Each pass ranks the terms by the log-likelihood gain of one weight step, then fits the top
terms greedily. Passes repeat until no term improves the fit. A word that only co-occurs with
insults has no gain once those insults are in the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.texts import slice_batches
from riskloom.llm.toxicity import (
    ToxicityModel,
    tokenize_clauses,
    evidence_per_match,
    match_terms,
)
from riskloom.operators.frames import spread
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from riskloom.sources.tables import create_summary_df

STEM_LENGTHS = range(4, 9)
MAX_TERM_LENGTH = 40
# Minimum ratio of a candidate term's rate in toxic documents to its rate in clean ones.
MIN_LIFT = 2.5
WEIGHT_STEPS = (1.0, 0.5, -0.5)
MAX_WEIGHT = 2.0
# Log-likelihood gain required to add a new term, and to change the weight of an existing one.
ENTRY_COST, CHANGE_COST = 6.0, 1.0
BIAS_GRID = np.arange(-6.0, -0.9, 0.25)
_TERMS_PER_PASS = 1024


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, each with an id and a label.

    A text is toxic if any of its labels is toxic.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy(text)
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one ``doc_id`` per near-duplicate group and label.

    Both labels are kept because a small edit may be what made a document toxic.
    """
    return (
        find_near_duplicate_groups(sample)
        .join(sample.select("doc_id", "toxic"), "doc_id")
        .groupBy("component_id", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each word, per batch."""
    for batch in slice_batches(batches):
        tokens = tokenize_clauses(batch["text"])
        encoded = tokens.strings.dictionary_encode()
        vocab_size = len(encoded.dictionary)
        pair_keys = np.sort(
            lengths_to_row_indices(tokens.counts) * vocab_size
            + encoded.indices.to_numpy()
        )
        doc_indices, codes = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(vocab_size, 1)
        )
        is_toxic = batch["toxic"].to_numpy()[doc_indices] == 1
        yield pa.record_batch(
            {
                "word": encoded.dictionary.cast(batch["text"].type),
                "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
            }
        )


def _candidates(sample: DataFrame, toxic_share: float) -> DataFrame:
    """Return every ``term`` that is overrepresented in toxic documents."""
    word = F.col("word")
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    term_exprs = [F.when(F.length(word) <= MAX_TERM_LENGTH, word)] + [
        F.when(
            F.length(word) >= length, F.concat(F.substring(word, 1, length), F.lit("*"))
        )
        for length in STEM_LENGTHS
    ]
    return (
        sample.mapInArrow(
            _count_document_frequencies, "word string, toxic long, clean long"
        )
        .filter(F.length(word) > 1)
        .select(
            F.explode(F.array_compact(F.array(*term_exprs))).alias("term"),
            toxic_count,
            clean_count,
        )
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            (toxic_count > 1)
            & (toxic_count * (1 - toxic_share) >= MIN_LIFT * clean_count * toxic_share)
        )
        .select("term")
    )


def _compute_term_evidence(
    terms: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the log-odds contribution at weight 1 of each matching (document, term) pair."""
    term_array = pa.array(terms)
    for batch in slice_batches(batches):
        tokens = tokenize_clauses(batch["text"])
        encoded = tokens.strings.dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_indices = lengths_to_row_indices(tokens.counts)
        pair_keys = []
        for word_indices, term_indices in match_terms(encoded.dictionary, terms):
            word_to_term = np.full(len(encoded.dictionary), -1)
            word_to_term[word_indices] = term_indices
            token_terms = word_to_term[codes]
            pair_keys.append((doc_indices * len(terms) + token_terms)[token_terms >= 0])
        unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        rows, columns = np.divmod(unique_keys, len(terms))
        yield pa.record_batch(
            {
                "term": term_array.take(columns).cast(batch["text"].type),
                "doc_id": batch["doc_id"].take(rows),
                "evidence": counts * evidence_per_match(tokens.counts)[rows],
            }
        )


def _build_term_matrix(sample: DataFrame, terms: list[str]) -> DataFrame:
    """Return one row per matched ``term``, with sorted ``doc_ids`` and aligned ``evidence``."""
    schema = "term string, doc_id long, evidence double"
    return (
        sample.mapInArrow(partial(_compute_term_evidence, terms), schema)
        .groupBy("term")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "evidence"))).alias("cells")
        )
        .select("term", F.col("cells.doc_id").alias("doc_ids"), "cells.evidence")
    )


@dataclass(frozen=True)
class _FitState:
    """Current term weights and the total log-odds they add per document, in ``doc_ids`` order.

    ``signs`` is +1 for toxic and -1 for clean.
    """

    doc_ids: np.ndarray
    signs: np.ndarray
    totals: np.ndarray
    weights: Mapping[str, float]

    @property
    def bias(self) -> float:
        losses = np.logaddexp(0, -self.signs * (self.totals + BIAS_GRID[:, None])).sum(
            axis=1
        )
        return float(BIAS_GRID[losses.argmin()])


class _SparseTermMatrix:
    """A subset of the matrix's terms in COO format: (document row, term column, evidence)."""

    def __init__(self, part: pa.RecordBatch, doc_ids: np.ndarray) -> None:
        self.terms = part["term"].to_pylist()
        self.rows = np.searchsorted(doc_ids, part["doc_ids"].flatten().to_numpy())
        self.columns = lengths_to_row_indices(
            part["doc_ids"].value_lengths().to_numpy()
        )
        self.evidence = part["evidence"].flatten().to_numpy()

    def gains(self, fit: _FitState) -> np.ndarray:
        """Return the log-likelihood gain minus the step cost, indexed by [step, term]."""
        weights = np.array([fit.weights.get(term, 0.0) for term in self.terms])
        margins = (fit.signs * (fit.totals + fit.bias))[self.rows]
        losses = np.logaddexp(0, -margins)
        signed_evidence = fit.signs[self.rows] * self.evidence
        gains = np.empty((len(WEIGHT_STEPS), len(weights)))
        for gain, step in zip(gains, WEIGHT_STEPS):
            loss_reduction = losses - np.logaddexp(0, -margins - step * signed_evidence)
            gain[:] = np.bincount(self.columns, loss_reduction, len(weights))
            gain -= np.where(weights > 0, CHANGE_COST, ENTRY_COST)
            gain[(weights + step < 0) | (weights + step > MAX_WEIGHT)] = 0
        # Round so that tie-breaking does not depend on floating-point summation order.
        return gains.round(6)

    def improve(self, fit: _FitState) -> _FitState:
        """Greedily apply the best weight step for these terms until no net gain is positive."""
        while (gains := self.gains(fit)).max() > 0:
            step, column = np.unravel_index(gains.argmax(), gains.shape)
            term = self.terms[column]
            term_mask = self.columns == column
            doc_evidence = np.bincount(
                self.rows[term_mask], self.evidence[term_mask], len(fit.totals)
            )
            weights = {
                **fit.weights,
                term: fit.weights.get(term, 0.0) + WEIGHT_STEPS[step],
            }
            fit = replace(
                fit,
                totals=fit.totals + WEIGHT_STEPS[step] * doc_evidence,
                weights=weights,
            )
        return fit


def _sum_log_odds(
    matrix: DataFrame, weights: Mapping[str, float], doc_ids: np.ndarray
) -> np.ndarray:
    """Sum the log-odds contributions of all terms per document, using the given ``weights``."""
    weight_rows = [
        {"term": term, "weight": float(weight)} for term, weight in weights.items()
    ]
    weights_df = create_summary_df(
        matrix.sparkSession, weight_rows, "term string, weight double"
    )
    sums = (
        matrix.join(weights_df, "term")
        .select("weight", F.inline(F.arrays_zip("doc_ids", "evidence")))
        .groupBy(F.col("doc_ids").alias("doc_id"))
        .agg(F.sum(F.col("weight") * F.col("evidence")).alias("total"))
        .toArrow()
    )
    totals = np.zeros(len(doc_ids))
    totals[np.searchsorted(doc_ids, sums["doc_id"].to_numpy())] = sums[
        "total"
    ].to_numpy()
    return totals


def _compute_best_gains(
    fit: _FitState, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gains = _SparseTermMatrix(batch, fit.doc_ids).gains(fit).max(axis=0)
        match_counts = batch["doc_ids"].value_lengths()
        yield pa.record_batch(
            {"term": batch["term"], "matches": match_counts, "gain": gains}
        )


def _fit_weights(matrix: DataFrame, fit: _FitState, matches_per_pass: int) -> _FitState:
    """Rank terms in Spark and fit the top ones on the driver until none has a positive gain."""
    while top_terms := (
        matrix.mapInArrow(
            partial(_compute_best_gains, fit), "term string, matches int, gain double"
        )
        .filter(F.col("gain") > 0)
        .orderBy(F.desc("gain"), "term")
        .take(_TERMS_PER_PASS)
    ):
        offsets = lengths_to_offsets([row.matches for row in top_terms])
        terms = [
            row.term
            for row, offset in zip(top_terms, offsets)
            if offset < matches_per_pass
        ]
        submatrix = matrix.filter(F.col("term").isin(terms)).toArrow().sort_by("term")
        fit = _SparseTermMatrix(
            pa.concat_batches(submatrix.to_batches()), fit.doc_ids
        ).improve(fit)
    return fit


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_rows: int = 30_000,
    matches_per_pass: int = 1_000_000,
) -> ToxicityModel:
    """Fit the insult weights and bias of ``start`` to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_rows`` labelled documents, sampled by id hash, and all their
    candidate terms. Besides the labels and the term list, each pass collects to the driver at most
    ``matches_per_pass`` (document, term) pairs plus the pairs of one more term. Remaining terms are
    deferred to a later pass.

    Null ids and labels are skipped, a text with conflicting labels counts as toxic, and
    near-duplicates with the same label count once. ``start`` is returned unchanged unless both
    classes are present.
    """
    if matches_per_pass < 1:
        raise ValueError("matches_per_pass must be at least 1")
    texts, metrics = materialize_with_metrics(
        _sample_labelled_docs(docs, labels, max_rows), toxic_share=F.avg("toxic")
    )
    if not 0 < (metrics["toxic_share"] or 0) < 1:
        return start
    deduplicated = materialize(_deduplicate_sample(texts))
    sample = spread(texts).join(deduplicated, "doc_id", "semi")
    sample_labels = deduplicated.toArrow().sort_by("doc_id")
    doc_ids = sample_labels["doc_id"].to_numpy()
    toxic = sample_labels["toxic"].to_numpy()
    candidates = _candidates(sample, float(toxic.mean())).toArrow()["term"].to_pylist()
    if not (terms := sorted({*candidates, *start.insults})):
        return start
    matrix = materialize(_build_term_matrix(sample, terms))
    release_materialized(texts, deduplicated)

    fit = _FitState(
        doc_ids,
        2.0 * toxic - 1,
        _sum_log_odds(matrix, start.insults, doc_ids),
        start.insults,
    )
    fit = _fit_weights(matrix, fit, matches_per_pass)
    release_materialized(matrix)
    insults = {term: weight for term, weight in fit.weights.items() if weight}
    return replace(start, insults=insults, bias=fit.bias)
