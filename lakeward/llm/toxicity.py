"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick in folded text.

Folding undoes the usual disguises before matching: letter case, accents,
look-alike letters of other scripts and digits or signs that stand for letters.
The lexicon is learned from labelled documents: beginnings of words that occur
in toxic documents far more often than chance allows.  Longer words that share
such a beginning but are harmless become exceptions, which silence the term
they contain; callers can add exception phrases of their own.  The summed
weights, divided by the text's length, are calibrated to a probability.
"""

from __future__ import annotations

import heapq
import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.calibration import Calibration, fit
from lakeward.llm.labelled import training_sample

#: Labelled documents that the lexicon is learned from.
TRAINING_ROWS = 4_000
#: Shortest and longest beginning of a word that can become a term.
SHORTEST, LONGEST = 3, 8
#: Terms and exceptions in a lexicon, strongest first.
LEXICON_TERMS = 2_000

#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones, and dotless i.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαεικνορτυχı", "abekmhopctyxijsdgaeikvoptuxi", strict=True))


class _Folding(dict):
    """Code point to its folded form; marks vanish, all but letters and digits become spaces."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        if char in SUBSTITUTES or char in LOOKALIKES:
            folded = SUBSTITUTES.get(char) or LOOKALIKES[char]
        elif unicodedata.combining(char) or unicodedata.category(char) == "Cf":
            folded = None
        else:
            folded = char if char.isalnum() else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold_text(text: str) -> str:
    """``text`` as it is matched: folded words between single or more spaces, one at each end."""
    return f" {unicodedata.normalize('NFKD', text.lower()).translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Folded strings with weights; strings in ``exceptions`` silence the terms inside them."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "_automaton": None}

    def rate(self, text: str | None) -> float:
        """Summed weights of the terms in ``text`` for each word of it; 0 without text."""
        if not text or not self.weights:
            return 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), 0.0))
            self._automaton.make_automaton()
        folded = fold_text(text)
        best: dict[int, tuple[int, float]] = {}  # the longest match that starts at each place
        silent = []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight == 0:
                silent.append((start, end))
            elif length > best.get(start, (0, 0.0))[0]:
                best[start] = (length, weight)
        if not best:
            return 0.0
        total, reach = 0.0, -1
        silent.sort(reverse=True)
        for start in sorted(best):
            while silent and silent[-1][0] <= start:
                reach = max(reach, silent.pop()[1])  # how far the exceptions that have begun go
            length, weight = best[start]
            total += weight if start + length - 1 > reach else 0.0
        return total / len(folded.split())


def _beginnings(text: str) -> set[str]:
    """What a text can contribute to a lexicon: beginnings of its words, and its whole words."""
    found = set()
    for word in set(fold_text(text).split()):
        if len(word) >= SHORTEST and not word.isdigit():
            found.update(f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST) + 1))
            if len(word) <= 2 * LONGEST:
                found.add(f" {word} ")
    return found


def _without_near_copies(texts: Iterable[str], labels: Iterable[int]) -> Iterator[tuple[str, int]]:
    """Leaves out texts that share one of their four smallest five-word hashes with an earlier one.

    A copied toxic text would otherwise make each of its harmless words look toxic.
    """
    seen: set[int] = set()
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        smallest = heapq.nsmallest(4, {zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))})
        if seen.isdisjoint(smallest):
            yield text, int(label)
        seen.update(smallest)


def learn_lexicon(texts: Iterable[str], labels: Iterable[int], exceptions: Iterable[str] = ()) -> Lexicon:
    """Terms whose share of toxic documents can't be chance, given how many strings were looked at."""
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    count = Counter()
    for text, label in _without_near_copies(texts, labels):
        seen[label].update(_beginnings(text))
        count[label] += 1
    base = (count[1] + 1) / (count[0] + count[1] + 2)
    frequent = [t for t, toxic in seen[1].items() if toxic >= 3]
    bar = math.log(len(frequent) + 1)

    def evidence(term: str) -> float:
        """Log-likelihood ratio of the term's toxic share against the base share."""
        toxic, clean = seen[1][term], seen[0][term]
        n = toxic + clean
        share = toxic / n
        return sum(k * math.log(s / b) for k, s, b in ((toxic, share, base), (clean, 1 - share, 1 - base)) if k)

    strong = {t: e for t in frequent if seen[1][t] > 4 * seen[0][t] and (e := evidence(t)) > bar}
    weights: dict[str, float] = {}
    taken: set[str] = set()  # the terms and all their beginnings
    for term in sorted(strong, key=lambda t: (-strong[t], t[-1] == " ", -len(t), t)):
        begins = {term[:n] for n in range(SHORTEST + 1, len(term) + 1)}
        if term not in taken and begins.isdisjoint(weights) and len(weights) < LEXICON_TERMS:
            taken |= begins
            weights[term] = math.log((seen[1][term] + 0.5) / (count[1] + 1)) - math.log((seen[0][term] + 0.5) / (count[0] + 1))
    harmless = [
        word
        for word, clean in seen[0].most_common()
        if word[-1] == " " and clean >= 2 and clean > 4 * seen[1][word] and word not in weights and any(word[:n] in weights for n in range(SHORTEST + 1, len(word)))
    ]
    own = [f" {' '.join(fold_text(phrase).split())} " for phrase in exceptions]
    return Lexicon(weights, tuple(dict.fromkeys([*own, *harmless[:LEXICON_TERMS]])))


def _features(rates: np.ndarray) -> np.ndarray:
    return np.c_[np.log1p(1e4 * rates), rates > 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibration of its rates."""

    lexicon: Lexicon
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, over the whole text; null and empty texts get the base score."""
        model = self

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rates = np.array([model.lexicon.rate(x) for x in texts], float)
                yield pd.Series(model.calibration.probability(_features(rates)) if len(rates) else rates)

        return probability(text)

    def rejects(self, text: Column, least: float) -> Column:
        """Whether a text has a term of the lexicon and at least this probability of being toxic.

        The base score alone, all that there is without usable labels, is no
        evidence against a text.  Never null.
        """
        model = self

        @F.pandas_udf("boolean")
        def rejected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rates = np.array([model.lexicon.rate(x) for x in texts], float)
                yield pd.Series((rates > 0) & (model.calibration.probability(_features(rates)) >= least), dtype=bool)

        return rejected(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from the documents that ``labels`` (doc_id, toxic) marks, at most ``rows`` of them.

    One half of the sample gives a lexicon whose rates on the other half set the
    calibration; the final lexicon uses all of it.  Without labels every document
    gets the same score of one half.
    """
    sample = training_sample(docs, labels, "toxic", rows)
    half = np.arange(len(sample)) % 2 == 0
    rates, y = np.zeros(len(sample)), sample["label"].to_numpy(float)
    for part in (half, ~half):
        lexicon = learn_lexicon(sample["text"][part], sample["label"][part])
        rates[~part] = [lexicon.rate(x) for x in sample["text"][~part]]
    return ToxicityModel(learn_lexicon(sample["text"], sample["label"], exceptions), fit(_features(rates), y))
