"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two can each rewrite a word in the clause to ``ATTACK``. The third requires exactly one attack and
links it to a target. The last two penalize attacks that are negated or in reported speech. A path's weight
is the log-odds that the clause is abusive, so "you idiot" scores higher than "idiot", while "you are not an idiot"
and "they called me an idiot" score low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from emberlake.llm.transducers import Arc, Transducer

ALPHABET = (
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    SPEAKER,
    REPORT,
    QUOTE,
    PAUSE,
    ATTACK,
) = "other insult violence intent target negation speaker report quote pause attack".split()

# English words and punctuation for each class. Insults in other languages and slang are learned from labeled data.
WORD_CLASSES = {
    INSULT: "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk moron morons scumbag stupid",
    VIOLENCE: "beat burn destroy hang hurt kill murder punch shoot stab strangle torture",
    INTENT: "going gonna i'll shall should wanna want we'll will",
    TARGET: "her him them u y'all you you're your yourself yourselves",
    NEGATION: "ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't won't wouldn't",
    SPEAKER: "i i've we we've",
    REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but",
}


@dataclass(frozen=True)
class GrammarWeights:
    """Log-odds contribution of each feature, and the scope of a cue in words (``reach``)."""

    insult: float = 0.5
    announced_violence: float = 0.0
    bare_violence: float = -3.0
    untargeted_violence: float = -3.0
    target: float = 2.5
    negated: float = -6.0
    reported: float = -5.0
    reach: int = 4


def build_abuse_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Build the composed transducer, which accepts only clauses containing an insult or a violent term."""
    builders = (insults, threats, targets, negations, reported_speech)
    return reduce(Transducer.then, (builder(weights) for builder in builders))


def insults(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally rewrites any insult to ``ATTACK``."""

    def transition(state: None, symbol: str) -> Iterator[Arc]:
        yield state, symbol, 0.0
        if symbol == INSULT:
            yield state, ATTACK, weights.insult

    return Transducer.explored(ALPHABET, None, transition)


def threats(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally rewrites a violent term to ``ATTACK``.

    The weight is highest when the term follows an intent cue and has a person as its object.
    """

    def transition(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
        intent_scope, expects_target = state
        if expects_target and symbol != TARGET:
            return
        yield (
            (
                weights.reach
                if symbol == INTENT
                else _advance_cue_scope(intent_scope, symbol)
            ),
            False,
        ), symbol, 0.0
        if symbol == VIOLENCE:
            weight = (
                weights.announced_violence if intent_scope else weights.bare_violence
            )
            yield (0, True), ATTACK, weight
            yield (0, False), ATTACK, weight + weights.untargeted_violence

    return Transducer.explored(
        ALPHABET, (0, False), transition, lambda state: not state[1]
    )


def targets(weights: GrammarWeights) -> Transducer:
    """Build a transducer that requires exactly one attack and boosts it once for a nearby target on either side."""

    def transition(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
        seen_attack, scope = state
        if symbol == ATTACK:
            if not seen_attack:
                yield (
                    ((True, 0), symbol, weights.target)
                    if scope
                    else ((True, weights.reach), symbol, 0.0)
                )
        elif symbol == TARGET and seen_attack:
            yield (True, 0), symbol, weights.target if scope else 0.0
        else:
            yield (
                seen_attack,
                weights.reach if symbol == TARGET else max(scope - 1, 0),
            ), symbol, 0.0

    return Transducer.explored(ALPHABET, (False, 0), transition, lambda state: state[0])


def negations(weights: GrammarWeights) -> Transducer:
    """Build a transducer that penalizes an attack within the scope of a preceding negation."""

    def transition(scope: int, symbol: str) -> Iterator[Arc]:
        weight = weights.negated if scope and symbol == ATTACK else 0.0
        yield (
            weights.reach if symbol == NEGATION else _advance_cue_scope(scope, symbol)
        ), symbol, weight

    return Transducer.explored(ALPHABET, 0, transition)


def reported_speech(weights: GrammarWeights) -> Transducer:
    """Build a transducer that penalizes an attack after a reporting verb or inside quotation marks.

    First-person reporting, such as "I said", does not trigger the penalty.
    """

    def transition(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
        is_reported, in_quotes, after_speaker = state
        weight = (
            weights.reported if (is_reported or in_quotes) and symbol == ATTACK else 0.0
        )
        is_reported = is_reported or (symbol == REPORT and not after_speaker)
        yield (
            is_reported,
            in_quotes != (symbol == QUOTE),
            symbol == SPEAKER,
        ), symbol, weight

    return Transducer.explored(ALPHABET, (False, False, False), transition)


def _advance_cue_scope(remaining_words: int, symbol: str) -> int:
    """Return a cue's remaining scope after consuming one symbol. ``PAUSE`` resets it to 0."""
    return 0 if symbol == PAUSE else max(remaining_words - 1, 0)
