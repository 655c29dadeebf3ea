"""Grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

The first three detect matches. An insult emits ``ABUSE``, with a higher weight if it targets a person. A
sequence of intent, harm and target emits ``THREAT``. The last two down-weight matches in negated or reported
speech. Every transducer resets at the end of a clause, so an unclosed quote cannot mask later clauses.
"""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce

from scorekit.llm.transducers import Transducer


class Symbol(IntEnum):
    WORD = 0
    END = auto()
    OPEN_QUOTE = auto()
    CLOSE_QUOTE = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    NEGATION = auto()
    CONTRAST = auto()
    REPORT = auto()
    # The last three are output-only symbols. MENACE marks an intended harm that has no target yet.
    MENACE = auto()
    ABUSE = auto()
    THREAT = auto()


# English words for each class. "n't" is normalized to "not", and "ll" comes from tokenizing "I'll".
ENGLISH: Mapping[Symbol, str] = {
    Symbol.INSULT: "coward dumb fool idiot idiots imbecile jerk liar loser moron stupid ugly",
    Symbol.INTENSIFIER: "absolute complete really so total utter very",
    Symbol.INTENT: "go going gonna ll shall should want will",
    Symbol.HARM: "beat burn destroy hurt kill murder punch shoot stab strangle",
    Symbol.TARGET: "he her him she them they you your yourself",
    Symbol.NEGATION: "hardly never no nobody not",
    Symbol.CONTRAST: "although because but however yet",
    Symbol.REPORT: "according called claimed said says shouted told wrote",
}


@dataclass(frozen=True)
class Grammar:
    """Match weights and cue scopes (in words) for the abuse grammar.

    An insult has base weight 1, and a threat has weight ``threat``. The ``intensified`` multiplier applies to
    an insult directly after an intensifier or another insult, and ``targeted`` to an insult within
    ``target_reach`` words after a target. A harm verb counts as a threat if it starts the clause or occurs
    within ``intent_reach`` words after an intent cue, and a target follows within ``victim_reach`` words.
    ``negated`` applies within ``negation_reach`` words after a negation, and ``reported`` applies inside quotes
    or after a reporting verb. A contrast word such as "but" ends the scope of a negation or reporting verb.
    """

    threat: float = 4.0
    intensified: float = 1.5
    targeted: float = 3.0
    negated: float = 0.05
    reported: float = 0.1
    target_reach: int = 5
    intent_reach: int = 3
    victim_reach: int = 3
    negation_reach: int = 4

    def compose(self) -> Transducer:
        return reduce(Transducer.then, self.transducers())

    def transducers(self) -> list[Transducer]:
        """Return the transducers for insults, threats, targets, negation and reported speech, in that order."""
        return [
            _build_clause_transducer(False, self._insult),
            _build_clause_transducer(1, self._threat),
            _build_clause_transducer((0, 0), self._target),
            _build_clause_transducer(0, self._negation),
            _build_clause_transducer(Symbol.WORD, self._reported_speech),
        ]

    def _insult(
        self, is_intensified: bool, symbol: Symbol
    ) -> tuple[bool, Symbol, float]:
        if symbol == Symbol.INSULT:
            return True, Symbol.ABUSE, self.intensified if is_intensified else 1
        return symbol == Symbol.INTENSIFIER, symbol, 1

    def _threat(self, scope: int, symbol: Symbol) -> tuple[int, Symbol, float]:
        output = Symbol.MENACE if scope and symbol == Symbol.HARM else symbol
        return (
            _update_cue_scope(scope, symbol == Symbol.INTENT, self.intent_reach),
            output,
            1,
        )

    def _target(
        self, state: tuple[int, int], symbol: Symbol
    ) -> tuple[tuple[int, int], Symbol, float]:
        target_scope, menace_scope = state
        next_scope = _update_cue_scope(
            target_scope, symbol == Symbol.TARGET, self.target_reach
        )
        if menace_scope and symbol == Symbol.TARGET:
            return (next_scope, 0), Symbol.THREAT, self.threat
        weight = self.targeted if target_scope and symbol == Symbol.ABUSE else 1
        return (
            (
                next_scope,
                _update_cue_scope(
                    menace_scope, symbol == Symbol.MENACE, self.victim_reach
                ),
            ),
            symbol,
            weight,
        )

    def _negation(self, scope: int, symbol: Symbol) -> tuple[int, Symbol, float]:
        weight = self.negated if scope and symbol >= Symbol.ABUSE else 1
        # Restart the scope at a negated harm verb so the negation extends to its target.
        restart = symbol == Symbol.NEGATION or scope and symbol == Symbol.MENACE
        return (
            (
                0
                if symbol == Symbol.CONTRAST
                else _update_cue_scope(scope, restart, self.negation_reach)
            ),
            symbol,
            weight,
        )

    def _reported_speech(
        self, active_cue: Symbol, symbol: Symbol
    ) -> tuple[Symbol, Symbol, float]:
        weight = (
            self.reported if active_cue != Symbol.WORD and symbol >= Symbol.ABUSE else 1
        )
        if (
            symbol == Symbol.CLOSE_QUOTE
            or symbol == Symbol.CONTRAST
            and active_cue == Symbol.REPORT
        ):
            return Symbol.WORD, symbol, weight
        opens_scope = (
            symbol == Symbol.OPEN_QUOTE
            or symbol == Symbol.REPORT
            and active_cue == Symbol.WORD
        )
        return symbol if opens_scope else active_cue, symbol, weight


def _update_cue_scope(remaining: int, restart: bool, max_scope: int) -> int:
    """Return the number of words left in a cue's scope after consuming one word."""
    return max_scope if restart else max(remaining - 1, 0)


def _build_clause_transducer[State: Hashable](
    initial_state: State, rule: Callable[[State, Symbol], tuple[State, Symbol, float]]
) -> Transducer:
    def transition(state: State, symbol: Symbol) -> tuple[State, Symbol, float]:
        return (
            (initial_state, symbol, 1) if symbol == Symbol.END else rule(state, symbol)
        )

    return Transducer.from_rule(Symbol, initial_state, transition)
