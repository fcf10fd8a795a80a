"""Licence notices in texts, found with a suffix automaton of known notices.

The automaton accepts every run of words of any notice.  Streaming a text
through it gives, at each word, the longest run that ends there and occurs in a
notice.  Runs are chained in every notice that has them, and a notice counts as
present when a chain covers enough of its words.  Licences share passages:
where notices of several licences fit the same words, the one that explains
most of them is meant.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.licence_texts import NOTICES

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Names that mark a licence wherever they stand, with its label."""

LEAST_RUN = 4
"""Words of the shortest run that takes part in a chain."""

GAP = 30
"""Words of other text between two runs of a chain, at most."""

COVER = 0.6
"""Share of a notice's words that must be covered."""


class Run(NamedTuple):
    """Words ``start`` to ``end`` of a text that stand in the notices at ``places`` (notice, end)."""

    start: int
    end: int
    places: tuple[tuple[int, int], ...]


class Chain(NamedTuple):
    """Runs in the order of one notice: the words of the text they span, and how many of the notice they cover."""

    start: int
    end: int
    stop: int
    covered: int


def words_of(text: str) -> list[bytes]:
    """Words of a text, A to Z in lower case."""
    return WORD.findall(text.encode().lower())


class NoticeAutomaton:
    """Generalised suffix automaton over the words of all phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: Sequence[tuple[str, str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.notices = [(words_of(n), label) for label, n in notices]
        found: defaultdict[int, set[tuple[int, int]]] = defaultdict(set)
        for words, _ in self.phrases:
            self._insert(words)
        for number, (words, _) in enumerate(self.notices):
            for end, state in enumerate(self._insert(words), 1):
                found[state].add((number, end))
        self.vocabulary = {w for words, _ in [*self.phrases, *self.notices] for w in words}
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):  # a run also stands wherever a longer run that ends with it does
            found[self.link[state]] |= found[state]
        self.places = [tuple(sorted(found[state])) for state in range(len(self.next))]
        self.ends: list[list[int]] = [[] for _ in self.next]
        for number, (words, _) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.ends[state].append(number)
        for state in by_length:
            self.ends[state] += self.ends[self.link[state]]

    def _insert(self, words: list[bytes]) -> list[int]:
        """Add a text; the state after each of its words."""
        states = [0]
        for word in words:
            states.append(self._extend(states[-1], word))
        return states[1:]

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state`` + ``word`` whose longest run is exactly that."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[Run]]:
        """Phrases (start, number), and the runs that no further word extends."""
        named, runs = [], []
        state = length = 0
        edges, link, vocabulary = self.next, self.link, self.vocabulary
        for i in [i for i, w in enumerate(words) if w in vocabulary]:
            if length and i != at + 1:
                if length >= LEAST_RUN:
                    runs.append(Run(at + 1 - length, at + 1, self.places[state]))
                state = length = 0
            at, word = i, words[i]
            if word not in edges[state]:
                if length >= LEAST_RUN:
                    runs.append(Run(i - length, i, self.places[state]))
                while state and word not in edges[state]:
                    state = link[state]
                length = self.length[state]
            state, length = edges[state][word], length + 1
            for number in self.ends[state]:
                size = len(self.phrases[number][0])
                if length >= size:
                    named.append((i + 1 - size, number))
        if length >= LEAST_RUN:
            runs.append(Run(at + 1 - length, at + 1, self.places[state]))
        return named, runs

    def chains(self, runs: list[Run]) -> dict[int, list[Chain]]:
        """By notice, for each run the chain ending with it that covers most of the notice."""
        found: defaultdict[int, list[Chain]] = defaultdict(list)
        for start, end, places in runs:
            for notice, stop in places:
                best = Chain(start, end, stop, end - start)
                for before in reversed(found[notice]):
                    if start - before.end > GAP:
                        break
                    if before.end < end and before.stop < stop:
                        more = min(end - max(start, before.end), stop - max(stop - (end - start), before.stop))
                        if before.covered + more > best.covered:
                            best = Chain(before.start, end, stop, before.covered + more)
                found[notice].append(best)
        return found

    def spans(self, chains: dict[int, list[Chain]]) -> list[tuple[int, int, str]]:
        """Places (start, end, label) of recognised notices, in order.

        A place gives way to one of another licence that covers more words and
        at least half of it; places of one licence that overlap become one.
        """
        longest: dict[tuple[int, int], Chain] = {}
        for notice, found in chains.items():
            for chain in found:
                best = longest.get((notice, chain.start))
                if chain.covered >= COVER * len(self.notices[notice][0]) and (not best or chain.covered > best.covered):
                    longest[notice, chain.start] = chain
        known = sorted((c.start, c.end, self.notices[notice][1], c.covered) for (notice, _), c in longest.items())
        beaten = set()
        for i, (start, end, label, covered) in enumerate(known):
            for j in range(i + 1, len(known)):
                other = known[j]
                if other[0] >= end:
                    break
                shared = 2 * (min(end, other[1]) - other[0])
                if label != other[2] and covered < other[3] and shared >= end - start:
                    beaten.add(i)
                if label != other[2] and covered > other[3] and shared >= other[1] - other[0]:
                    beaten.add(j)
        last: dict[str, tuple[int, int]] = {}
        merged = []
        for start, end, label, _ in (k for i, k in enumerate(known) if i not in beaten):
            if label in last and start < last[label][1]:
                last[label] = last[label][0], max(end, last[label][1])
            else:
                if label in last:
                    merged.append((*last[label], label))
                last[label] = start, end
        return sorted(merged + [(*place, label) for label, place in last.items()])


@lru_cache(maxsize=2)
def automaton(notices: tuple[tuple[str, str], ...] = NOTICES) -> NoticeAutomaton:
    """The automaton of ``PHRASES`` and ``notices``, built once in each process."""
    return NoticeAutomaton(PHRASES, notices)


COLUMNS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans string"
)
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def scan_text(text: str, machine: NoticeAutomaton) -> tuple[int, int, int | None, int | None, str, str, float, str]:
    """What ``find_licences`` returns for one text."""
    words = words_of(text)
    named, runs = machine.scan(words)
    base = {machine.phrases[number][1] for _, number in named}
    chains = machine.chains(runs)
    spans = machine.spans(chains)
    starts = [start for start, _ in named]
    shares = (c.covered / len(machine.notices[notice][0]) for notice, found in chains.items() for c in found)
    score = 1.0 if base else max(shares, default=0.0)
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {label for _, _, label in spans})),
        score,
        ",".join(f"{label}:{start}:{end}" for start, end, label in spans),
    )


def _scan(frames: Iterator[pd.DataFrame], notices: tuple[tuple[str, str], ...]) -> Iterator[pd.DataFrame]:
    machine = automaton(notices)
    for frame in frames:
        found = pd.DataFrame([scan_text(t, machine) for t in frame["text"]], columns=NAMES)
        yield found.astype({"first_word": "Int64", "last_word": "Int64"}).assign(doc_id=frame["doc_id"].array)


def find_licences(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licences named or quoted in each text, one row per input row.

    ``base_labels`` are those of ``PHRASES`` found, ``labels`` also those of
    ``notices`` recognised; both sorted, joined by commas and empty if there are
    none.  ``spans`` gives the words that recognised notices take up
    (``label:start:end``, from 0, end exclusive).  ``score`` is the largest share of
    a notice covered, and 1 with a phrase.  ``notices`` are labels with texts of any
    length, such as whole licences.  NULL counts as the empty text, which has no words.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    light = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scan = partial(_scan, notices=tuple(notices))
    return light.mapInPandas(scan, f"{COLUMNS}, doc_id {kind}").select("doc_id", *NAMES)
