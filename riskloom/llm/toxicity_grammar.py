"""Grammar for hostile clauses: five small transducers over word classes, plus their lexicons.

Each insulting or violent word has two candidate symbols: a hostile one with its lexical weight, and
an ordinary one. An accepting path uses exactly one hostile symbol and is weighted by its context,
so the weight of a clause is the sum of its match weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from riskloom.llm.transducers import Arc, Automaton, Transducer, compose

SYMBOLS = range(10)
OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, MATCH = SYMBOLS

# Function words by class. Tokens split on apostrophes, so "I'll" gives "ll" and "isn't" gives "isn".
CLASS_WORDS = {
    INTENT: "will ll shall gonna going want wanna should hope deserve deserves go",
    TARGET: "you your yours yourself yourselves u ur he she him her they them",
    NEGATION: "not never no nobody hardly isn aren wasn weren ain don doesn didn wouldn shouldn",
    REPORT: "said says wrote writes called calls calling told claimed quoted reported according",
    QUOTE: '"',
    PAUSE: ", but",
}

# Hostile English words by weight. Lower-weighted words also have benign meanings.
# "*" matches any suffix.
INSULT_WORDS = {
    1.0: "asshole* bastard* bitch* cretin* dumbass* idiot* imbecil* lowlife* moron* scum*",
    0.5: "clown clowns disgusting dumb fool fools jerk jerks loser losers pathetic stupid trash "
    "ugly vermin worthless",
}
VIOLENT_WORDS = {
    2.0: "behead kill lynch murder stab strangle torture",
    1.0: "die hurt punch shoot",
}


def parse_term_weights(terms_by_weight: dict[float, str]) -> dict[str, float]:
    return {
        term: weight
        for weight, terms in terms_by_weight.items()
        for term in terms.split()
    }


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to the weight of a match in each context."""

    targeted: float = 3.0
    negated: float = 0.1
    reported: float = 0.2
    # Violent verb with no stated intent, e.g. "Kill the process".
    unintended: float = 0.05
    # Violent verb with intent but no victim, e.g. "We will kill the process".
    victimless: float = 0.1


def build_reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that downweights hostile words in quotes or after a reporting verb."""

    def arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
        quoted = state[0] != (symbol == QUOTE)
        reported = state[1] or symbol == REPORT
        downweighted = symbol in (INSULT, VIOLENCE) and (quoted or reported)
        yield (quoted, reported), symbol, weight if downweighted else 1.0

    return Transducer((False, False), arcs)


def _advance_scope(words_left: int, symbol: int, trigger: int, scope_size: int) -> int:
    """Count down the ``scope_size`` words after a ``trigger``. A pause ends the scope early."""
    return (
        scope_size
        if symbol == trigger
        else 0 if symbol == PAUSE else max(words_left - 1, 0)
    )


def build_negation_transducer(weight: float, scope_size: int = 3) -> Transducer:
    """Build a transducer that downweights hostile words shortly after a negation."""

    def arcs(words_left: int, symbol: int) -> Iterator[Arc]:
        downweighted = symbol in (INSULT, VIOLENCE) and words_left
        yield _advance_scope(words_left, symbol, NEGATION, scope_size), symbol, (
            weight if downweighted else 1.0
        )

    return Transducer(0, arcs)


def build_insult_transducer() -> Transducer:
    """Build a transducer that rewrites ``INSULT`` to ``MATCH``."""

    def arcs(state: int, symbol: int) -> Iterator[Arc]:
        yield state, MATCH if symbol == INSULT else symbol, 1.0

    return Transducer(0, arcs)


def build_threat_transducer(
    unintended: float, victimless: float, scope_size: int = 4
) -> Transducer:
    """Build a transducer that rewrites ``VIOLENCE`` to ``MATCH``.

    The match gets full weight only if it follows an intent word and is adjacent to a target.
    """

    def arcs(state: tuple[int, bool, bool], symbol: int) -> Iterator[Arc]:
        words_left, follows_target, expects_target = state
        is_violent = symbol == VIOLENCE
        weight = victimless if expects_target and symbol != TARGET else 1.0
        weight *= unintended if is_violent and not words_left else 1.0
        scope = _advance_scope(words_left, symbol, INTENT, scope_size)
        next_state = scope, symbol == TARGET, is_violent and not follows_target
        yield next_state, MATCH if is_violent else symbol, weight

    return Transducer(
        (0, False, False), arcs, lambda state: victimless if state[2] else 1.0
    )


def target(weight: float, words_before: int = 5, words_after: int = 2) -> Transducer:
    """Build a transducer that accepts exactly one match and upweights it near a target word."""

    def arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
        matched, words_left = state
        if symbol == MATCH:
            if not matched:
                yield (True, 0 if words_left else words_after), symbol, (
                    weight if words_left else 1.0
                )
        elif not matched:
            yield (
                False,
                _advance_scope(words_left, symbol, TARGET, words_before),
            ), symbol, 1.0
        else:
            targeted = symbol == TARGET and words_left
            yield (True, _advance_scope(words_left, symbol, TARGET, 0)), symbol, (
                weight if targeted else 1.0
            )

    return Transducer((False, 0), arcs, lambda state: float(state[0]))


def build_clause_automaton(weights: ContextWeights) -> Automaton:
    """Compose the five transducers and compile the result into an automaton."""
    grammar = compose(
        build_reported_speech_transducer(weights.reported),
        build_negation_transducer(weights.negated),
        build_insult_transducer(),
        build_threat_transducer(weights.unintended, weights.victimless),
        target(weights.targeted),
    )
    return Automaton.of(grammar, len(SYMBOLS))
