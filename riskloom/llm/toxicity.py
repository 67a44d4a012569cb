"""Document toxicity scoring based on clause matches from a weighted finite-state grammar."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import toxicity_grammar as grammar
from riskloom.llm.arrays import find_row_indices
from riskloom.llm.texts import WordBatch, map_texts, split_terms
from riskloom.llm.transducers import Automaton
from riskloom.operators.frames import spread

CLAUSE_DELIMITERS = ".!?;\n"
# Log-odds per unit of the maximum clause weight. Not length-normalized, so benign text cannot
# dilute it.
_CLAUSE_EVIDENCE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the toxicity grammar.

    A term is a word or a stem followed by ``*``. The weights of all matching terms are summed.
    ``bias`` is the log-odds of a text with no matches. The defaults target English and require no
    labelled data.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: grammar.parse_term_weights(grammar.INSULT_WORDS)
    )
    violence: Mapping[str, float] = field(
        default_factory=lambda: grammar.parse_term_weights(grammar.VIOLENT_WORDS)
    )
    context: grammar.ContextWeights = grammar.ContextWeights()
    bias: float = -5.0


def tokenize_clauses(column: pa.Array) -> WordBatch:
    """Tokenize text into lowercase words and the punctuation used by the grammar."""
    return split_terms(
        pc.replace_substring_regex(column, "[“”„«»]", '"'), CLAUSE_DELIMITERS + ',"'
    )


def evidence_per_match(n_tokens: np.ndarray) -> np.ndarray:
    """Return the log-odds added by a match of weight 1.

    The value decreases with text length, since longer texts have more chance matches.
    """
    return 50 / np.sqrt(n_tokens + 50)


def match_terms(
    words: pa.Array, terms: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching (word indices, term indices) for whole words and for each stem length."""
    indices_by_length = defaultdict(list)
    for index, term in enumerate(terms):
        indices_by_length[len(term) - 1 if term.endswith("*") else None].append(index)
    for length, term_indices in indices_by_length.items():
        patterns = pa.array(
            [terms[index][:length] for index in term_indices], words.type
        )
        prefixes = (
            words if length is None else pc.utf8_slice_codeunits(words, 0, length)
        )
        matches = pc.index_in(prefixes, patterns).fill_null(-1).to_numpy()
        yield np.flatnonzero(matches >= 0), np.array(term_indices)[
            matches[matches >= 0]
        ]


def _sum_term_values(words: pa.Array, values: Mapping[str, float]) -> np.ndarray:
    totals = np.zeros(len(words))
    term_values = np.array(list(values.values()))
    for word_indices, term_indices in match_terms(words, list(values)):
        totals[word_indices] += term_values[term_indices]
    return totals


def _score(model: ToxicityModel, automaton: Automaton, column: pa.Array) -> pa.Array:
    tokens = tokenize_clauses(column)
    encoded = tokens.strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    words = encoded.dictionary
    classes = _sum_term_values(
        words, grammar.parse_term_weights(grammar.CLASS_WORDS)
    ).astype(int)
    insult_weights = _sum_term_values(words, model.insults)
    violence_weights = _sum_term_values(words, model.violence)

    def get_weighted_symbols(code: int) -> list[tuple[int, float]]:
        hostile_pairs = (grammar.INSULT, insult_weights.item(code)), (
            grammar.VIOLENCE,
            violence_weights.item(code),
        )
        return [(classes.item(code), 1.0), *(pair for pair in hostile_pairs if pair[1])]

    is_delimiter = _sum_term_values(words, dict.fromkeys(CLAUSE_DELIMITERS, 1)) > 0
    offsets = np.union1d(tokens.bounds, np.flatnonzero(is_delimiter[codes]) + 1)
    # Skip clauses without a hostile word, since the grammar has no accepting path for them.
    clause_indices = np.unique(
        find_row_indices(
            offsets, np.flatnonzero((insult_weights + violence_weights > 0)[codes])
        )
    )
    lattices = (
        map(get_weighted_symbols, codes[offsets[i] : offsets[i + 1]].tolist())
        for i in clause_indices
    )
    weights = np.fromiter(map(automaton.weigh, lattices), float, len(clause_indices))

    doc_indices = find_row_indices(tokens.bounds, offsets[clause_indices])
    max_weights = np.zeros(len(column))
    np.maximum.at(max_weights, doc_indices, weights)
    density = np.bincount(doc_indices, weights, len(column)) * evidence_per_match(
        tokens.counts
    )
    log_odds = model.bias + np.maximum(density, _CLAUSE_EVIDENCE * max_weights)
    return pa.record_batch(
        {
            "score": 1 / (1 + np.exp(-log_odds)),
            "n_clauses": np.bincount(doc_indices, minlength=len(column)),
            "heaviest_clause": max_weights,
        }
    ).to_struct_array()


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column of toxicity metrics for ``text``.

    The fields are ``score`` (0 to 1), ``n_clauses`` (number of matched clauses) and
    ``heaviest_clause`` (maximum clause weight).
    """
    score_batch = partial(_score, model, grammar.build_clause_automaton(model.context))
    return_type = "struct<score: double, n_clauses: long, heaviest_clause: double>"
    return map_texts(F.make_valid_utf8(text), score_batch, return_type)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id`` and the ``toxicity`` fields for each input row.

    Null and empty texts have no matches and get the lowest score. Long texts are not truncated.
    Rows are scored independently, so null ids and duplicate rows are preserved and identical texts
    get the same score. Only ``text`` is scored; other columns are ignored. Empty input produces an
    empty result.
    """
    texts = spread(docs.select("doc_id", "text"))
    return texts.select("doc_id", toxicity("text", model).alias("it")).select(
        "doc_id", "it.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(toxicity("text", model)["score"] < threshold)
