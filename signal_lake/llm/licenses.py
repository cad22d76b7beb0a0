"""License texts and notices, recognised by templates with optional and replaceable regions.

A template is its mandatory wording with markup: ``[...]`` is a region that a
text may leave out, ``<n>`` stands for up to n words of the text's own, such
as a holder's name. Templates are compiled into one automaton over words. A
place in a text is accepted when all mandatory words follow one another exactly.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.license_texts import TEXTS
from signal_lake.llm.workers import send_code

#: Short phrases that name a license; every place where one stands is counted.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Wording of licenses, in full, and of the short notices that name them, by label.
TEMPLATES = [
    *TEXTS,
    ("mit", "the mit license [mit]"),
    ("apache-2", "licensed under the apache license version 2 [0]"),
    ("cc-by-nc", "creative commons attribution non commercial <3> license"),
    ("cc-by-nc", "creative commons attribution noncommercial <3> license"),
    ("cc-by-sa", "cc by sa [4 0]"),
    ("cc-by-sa", "creative commons attribution sharealike [4 0] [international] license"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3 [of the license]"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2 [of the license]"),
    ("lgpl", "gnu lesser general public license [as published by the free software foundation] [either] version <2>"),
    ("mpl-2", "mozilla public license [v] [version] 2 0"),
]
#: ASCII bytes that are neither digits nor small letters part words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
ANY = b""


class Automaton:
    """States joined by words; a state may also be passed without reading a word."""

    def __init__(self, templates: tuple[tuple[str, str, bool], ...]):
        """Templates are (label, wording, whether it is a phrase)."""
        self.words: list[dict[bytes, int]] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, int] = {}
        self.templates = templates
        self.starts = [self._compile(k, wording) for k, (_, wording, _) in enumerate(templates)]
        self.first: dict[bytes, list[int]] = {}
        for start in self.starts:
            for state in self._reach({start}):
                for word in self.words[state]:
                    self.first.setdefault(word, []).append(start)
        self.size = [len(re.findall(r"\w+", wording)) for _, wording, _ in templates]

    def _state(self) -> int:
        self.words.append({})
        self.skips.append([])
        return len(self.words) - 1

    def _compile(self, template: int, wording: str) -> int:
        start = state = self._state()
        optional = []
        for mark in re.findall(r"\[|\]|<\d+>|\w+", wording):
            if mark == "[":
                optional.append(state)
            elif mark == "]":
                self.skips[optional.pop()].append(state)
            elif mark[0] == "<":
                entry = [state]
                for _ in range(int(mark[1:-1])):
                    state = self._then(state, ANY)
                    entry.append(state)
                for earlier in entry[:-1]:
                    self.skips[earlier].append(state)
            else:
                state = self._then(state, mark.encode())
        self.accepts[state] = template
        return start

    def _then(self, state: int, word: bytes) -> int:
        self.words[state][word] = self._state()
        return len(self.words) - 1

    def _reach(self, states: set[int]) -> set[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for other in self.skips[waiting.pop()]:
                if other not in found:
                    found.add(other)
                    waiting.append(other)
        return found

    def match(self, words: list[bytes], at: int) -> dict[int, int]:
        """Templates accepted from this word on, with the number of words that each took at most."""
        states, found = self._reach(set(self.first[words[at]])), {}
        for read in range(at, len(words)):
            following = {s for state in states for w in (words[read], ANY) if (s := self.words[state].get(w)) is not None}
            if not following:
                break
            states = self._reach(following)
            found.update((self.accepts[s], read + 1 - at) for s in states if s in self.accepts)
        return found


@lru_cache(maxsize=2)
def automaton(templates: tuple[tuple[str, str, bool], ...]) -> Automaton:
    return Automaton(templates)


def scan_text(text: str, known: Automaton) -> dict:
    """Places of phrases and labels of all accepted templates in one text."""
    words = text.encode().lower().translate(WORD_BYTES).split()
    places, phrases, labels, score = 0, set(), set(), 0.0
    at_phrase = []
    for at in [i for i, w in enumerate(words) if w in known.first]:
        for template, length in known.match(words, at).items():
            label, _, phrase = known.templates[template]
            labels.add(label)
            score = max(score, min(1.0, length / known.size[template]))
            if phrase:
                places += 1
                phrases.add(label)
                at_phrase.append(at)
    ends = (at_phrase[0], at_phrase[-1]) if at_phrase else (None, None)
    return {"n_words": len(words), "n_phrases": places, "first_word": ends[0], "last_word": ends[1], "phrase_labels": sorted(phrases), "labels": sorted(labels), "score": score}


FIELDS = [
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
]


def scan(df: DataFrame, text: str = "text", phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add the licenses that each text names or contains.

    ``n_phrases`` counts the places of the short phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them (words from 0; null
    without any). ``labels`` are those of all accepted wordings. ``score`` is
    the largest share of an accepted template that the text has, 0 without
    one. Null and empty texts have no words and no labels.
    """
    known = (
        *((label, wording, True) for label, wording in (PHRASES if phrases is None else phrases).items()),
        *((label, wording, False) for label, wording in (TEMPLATES if templates is None else templates)),
    )
    send_code(df)

    @F.arrow_udf(
        "struct<n_words:bigint,n_phrases:bigint,first_word:bigint,last_word:bigint,phrase_labels:array<string>,labels:array<string>,score:double>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t or "", automaton(known)) for t in texts.to_pylist()], pa.struct(FIELDS))

    found = df.withColumn("__found", scanned(F.col(text)))
    return found.withColumns({name: F.col(f"__found.{name}") for name, _ in FIELDS}).drop("__found")
