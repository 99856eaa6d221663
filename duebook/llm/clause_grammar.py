"""A weighted finite-state grammar for scoring abusive clauses.

A clause is a sequence of word classes. Three transducers tag words that are negated, in reported speech or aimed
at someone; two more use those tags to weight insults and threats. They compose into a single deterministic
transducer, so scoring a clause takes one table lookup per word.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

OTHER, INSULT, THREAT, TARGET, NEGATOR, REPORTER, QUOTE = CLASSES = range(7)

# Seed lexicon per class, in English, French, German and Spanish. More insults are learned from labelled text.
SEED_WORDS = {
    INSULT: """idiot idiots moron morons imbecile stupid dumbass jerk loser losers scum scumbag bastard asshole
        crétin connard abruti imbécile dummkopf arschloch trottel idiota imbécil estúpido gilipollas""",
    THREAT: """kill murder stab strangle shoot punch hurt
        tuer frapper égorger töten umbringen erschießen matar mataré golpear""",
    TARGET: "you your yourself him her them tu toi te vous du dich dir euch tú eres usted ustedes",
    NEGATOR: """not never no nobody cannot don doesn didn isn aren wasn weren wouldn won
        pas jamais nicht nie niemals kein keine nunca jamás""",
    REPORTER: """said says wrote writes called claimed claims quoted reported shouted testified
        dit écrit traité sagte schrieb nannte dijo escribió llamó""",
}

# Multiplier applied to an attack's weight for each tag.
DAMPING = {"negated": 0.1, "reported": 0.25}

Symbol = tuple[int, frozenset[str]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``step(state, symbol)`` returns the next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and sums their weights."""

    def step(states, symbol):
        first_state, symbol, first_weight = first.step(states[0], symbol)
        second_state, symbol, second_weight = second.step(states[1], symbol)
        return (first_state, second_state), symbol, first_weight + second_weight

    return Transducer((first.start, second.start), step)


def build_scope_transducer(trigger: int, tag: str, reach: int) -> Transducer:
    """Build a transducer that tags the ``reach`` words after each word of class ``trigger``."""

    def step(remaining, symbol):
        word_class, tags = symbol
        return (
            reach if word_class == trigger else max(remaining - 1, 0),
            (word_class, tags | {tag} if remaining else tags),
            0.0,
        )

    return Transducer(0, step)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that tags words after a reporting verb or inside quotation marks."""

    def step(state, symbol):
        (after_reporter, in_quotes), (word_class, tags) = state, symbol
        output = word_class, (
            tags | {"reported"} if after_reporter or in_quotes else tags
        )
        return (
            (
                after_reporter or word_class == REPORTER,
                in_quotes != (word_class == QUOTE),
            ),
            output,
            0.0,
        )

    return Transducer((False, False), step)


def build_attack_transducer(
    trigger: int,
    untargeted: float,
    after_target: float,
    before_target: float,
    reach: int = 2,
) -> Transducer:
    """Build a transducer that weights ``trigger`` words: untargeted, after a target, or up to ``reach`` words before one."""

    def step(state, symbol):
        (pending_weight, remaining), (word_class, tags) = state, symbol
        if word_class == trigger:
            damping = math.prod(
                factor for tag, factor in DAMPING.items() if tag in tags
            )
            weight = after_target if "aimed" in tags else untargeted
            return (
                (damping * max(before_target - weight, 0), reach),
                symbol,
                damping * weight,
            )
        awaiting_target = remaining > 1 and word_class != TARGET
        return (
            (pending_weight, remaining - 1) if awaiting_target else (0.0, 0),
            symbol,
            pending_weight if word_class == TARGET else 0.0,
        )

    return Transducer((0.0, 0), step)


def build_abuse_grammar() -> Transducer:
    negation = build_scope_transducer(NEGATOR, "negated", 4)
    target = build_scope_transducer(TARGET, "aimed", 4)
    insult = build_attack_transducer(INSULT, 1, 2, 1.5)
    threat = build_attack_transducer(THREAT, 0, 1, 3)
    return reduce(
        compose, [negation, build_reported_speech_transducer(), target, insult, threat]
    )


def build_transition_table(transducer: Transducer) -> list[list[tuple[int, float]]]:
    """Return the next state and weight for each reachable state and word class. State 0 is the start state."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for word_class in CLASSES:
            next_state, _, weight = transducer.step(state, (word_class, frozenset()))
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], weight))
    return table


def score_clause(
    table: list[list[tuple[int, float]]], word_classes: Iterable[int]
) -> float:
    state, total = 0, 0.0
    for word_class in word_classes:
        state, weight = table[state][word_class]
        total += weight
    return total
