"""Toxicity pattern grammar, composed from five transducers over word classes.

The first two detect attacks (insults and threats). The other three weight each attack by its
context within the clause: whether it is targeted, negated or in reported speech. A clause ends at a
sentence boundary or a conjunction such as "but".
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick

from shoptally.llm.toxicity.transducers import Transducer
from shoptally.llm.toxicity.vocabulary import (
    BREAK,
    INSULT,
    INTENSIFIER,
    INTENT,
    NEGATION,
    OTHER,
    QUOTE,
    REPORT,
    TARGET,
    VIOLENCE,
    WORD_CLASSES,
)

ATTACK = "attack"

INSULT_WEIGHT = 1.0
THREAT_WEIGHT = 0.5
ANNOUNCED_THREAT_WEIGHT = 2.0
INTENSIFIED = 1.5
AIMED = 2.0
DENIED = 0.1
REPORTED = 0.2

# Number of subsequent words for which a cue stays active.
_CUE_WINDOW = 4

_ALPHABET = (OTHER, ATTACK, *dict.fromkeys(WORD_CLASSES.values()))
_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[;\"“”„«»]")
_SENTENCE_END = re.compile(r"[.!?\n]")


def _insult_step(intensified: int, symbol: str) -> tuple[int, str, float]:
    """Detect insults matching ``[intensifier [any word]] insult``."""
    if symbol == INSULT:
        return 0, ATTACK, INSULT_WEIGHT * (INTENSIFIED if intensified else 1)
    return 2 if symbol == INTENSIFIER else _decay_cue(intensified, symbol), symbol, 1


def _threat_step(
    state: tuple[int, int, int], symbol: str
) -> tuple[tuple[int, int, int], str, float]:
    """Detect ``[intent] violence target`` or ``intent target violence`` ("je vais te tuer")."""
    intent, violence, target = state
    if symbol == TARGET and violence or symbol == VIOLENCE and intent and target:
        return (0, 0, 0), ATTACK, ANNOUNCED_THREAT_WEIGHT if intent else THREAT_WEIGHT
    next_state = (
        _CUE_WINDOW if symbol == INTENT else _decay_cue(intent, symbol),
        2 if symbol == VIOLENCE else _decay_cue(violence, symbol),
        3 if symbol == TARGET else _decay_cue(target, symbol),
    )
    return next_state, symbol, 1


def _target_step(aimed: int, symbol: str) -> tuple[int, str, float]:
    """Upweight targeted attacks, matching ``target ... attack``."""
    weight = AIMED if symbol == ATTACK and aimed else 1
    return (
        _CUE_WINDOW if symbol == TARGET else _decay_cue(aimed, symbol),
        symbol,
        weight,
    )


def _negation_step(denied: int, symbol: str) -> tuple[int, str, float]:
    """Downweight negated attacks, matching ``negation ... attack``."""
    weight = DENIED if symbol == ATTACK and denied else 1
    return (
        _CUE_WINDOW if symbol == NEGATION else _decay_cue(denied, symbol),
        symbol,
        weight,
    )


def _reported_speech_step(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple[bool, bool], str, float]:
    """Downweight attacks that follow a reporting verb or appear inside quotation marks."""
    reported, quoted = state
    if symbol == QUOTE:
        return (False, not quoted), symbol, 1
    weight = REPORTED if symbol == ATTACK and (reported or quoted) else 1
    return (symbol == REPORT or reported and symbol != BREAK, quoted), symbol, weight


def _decay_cue(remaining: int, symbol: str) -> int:
    """Decrement a cue's remaining window. Attacks leave it unchanged; a clause break clears it."""
    return 0 if symbol == BREAK else max(remaining - (symbol != ATTACK), 0)


def compose_grammar() -> Transducer:
    stages = [
        (_insult_step, 0),
        (_threat_step, (0, 0, 0)),
        (_target_step, 0),
        (_negation_step, 0),
        (_reported_speech_step, (False, False)),
    ]
    return reduce(
        Transducer.compose, (Transducer.of(*stage, _ALPHABET) for stage in stages)
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that extend the built-in insults. ``harmless`` words never match a stem."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()


class Matcher:
    """Runs the grammar on the sentences of a text."""

    def __init__(self, lexicon: Lexicon, grammar: Transducer) -> None:
        self.grammar, self.stems = grammar, lexicon.stems
        self.stem_lengths = sorted(set(map(len, lexicon.stems)))
        learned = dict.fromkeys(lexicon.harmless, OTHER) | dict.fromkeys(
            lexicon.words, INSULT
        )
        self.classes = learned | WORD_CLASSES
        self.triggers = ahocorasick.Automaton()
        for word, word_class in (
            *self.classes.items(),
            *((stem, INSULT) for stem in self.stems),
        ):
            if word_class in (INSULT, VIOLENCE):
                self.triggers.add_word(word, word)
        self.triggers.make_automaton()

    def attacks(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield the lowercased sentence and the weight of each attack in ``text``.

        Sentences without an insult or violence term cannot contain an attack and are skipped.
        """
        text = text.lower().replace("’", "'")
        trigger_offsets = [offset for offset, _ in self.triggers.iter(text)]
        if not trigger_offsets:
            return
        boundaries = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text) + 1,
        ]
        for index in sorted(
            {bisect_right(boundaries, offset) for offset in trigger_offsets}
        ):
            sentence = text[boundaries[index - 1] : boundaries[index]].strip()
            for symbol, weight in self.grammar.run(
                map(self._class_of, _TOKEN.findall(sentence))
            ):
                if symbol == ATTACK:
                    yield sentence, weight

    def _class_of(self, token: str) -> str:
        if token in self.classes:
            return self.classes[token]
        prefixes = (
            token[:length] for length in self.stem_lengths if length < len(token)
        )
        return OTHER if self.stems.isdisjoint(prefixes) else INSULT
