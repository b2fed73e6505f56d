"""Toxic language by a weighted lexicon.

Texts are folded first: lower case, letter variants (full-width, mathematical),
look-alike letters of other alphabets and digits that stand for letters become the
letters meant, and signs without width go. Accents tell words apart in many languages,
so they stay, but a term without accents is also found in a word that has some. Terms are whole words
or word beginnings; all are looked for in one pass (Aho-Corasick). Their
weights add up, are set against the text's length and give one probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common English insults, known without any labels.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "imbecile", "retard", "bastard", "bitch", "asshole")
INSULT_WEIGHT = 4.0
#: Phrases in which such a word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "class clown", "pathetic fallacy", "idiot proof",
              "sore loser", "stupid simple")
#: Letters of other alphabets that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіѕјԁɡαειοκνρτυχ", "abekmhopctyxisjdgaeiokvptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
OTHER_SIGNS = {c: " " for c in "\t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~2689"}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | OTHER_SIGNS)
#: Accents that no letter has of its own, and signs without width.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060-\u2064\ufeff]")
#: Accented Latin letters without their accents.
PLAIN = {k: unicodedata.normalize("NFD", chr(k))[0] for k in range(0xe0, 0x250)}
#: Lengths of word beginnings that can be terms.
BEGINNINGS = (4, 5, 6)


def fold(text: str) -> str:
    """Folded words, with one space before and after each."""
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKC", text))
    return f" {' '.join(text.lower().translate(FOLD).split())} "


def _terms(word: str) -> list[str]:
    return [f" {word} ", *(f" {word[:n]}" for n in BEGINNINGS if len(word) > n)]


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    #: Log-odds: constant, per log of the sum of weights, per weight in a hundred words.
    odds: np.ndarray = field(default_factory=lambda: np.array([-4.0, 3.0, 1.0]))

    def __post_init__(self) -> None:
        self.finder = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.finder.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for term, weight in self.weights.items():
            self.finder.add_word(term, (len(term), weight))
        if len(self.finder):
            self.finder.make_automaton()

    def measures(self, text: str) -> np.ndarray:
        """1, log of the sum of weights, and weight in a hundred words. Each
        word counts once, with its heaviest term, and not within an exception."""
        folded = fold(text)
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        spellings = [folded] if folded.isascii() else [folded, folded.translate(PLAIN)]  # letters keep their places
        for end, (length, weight) in chain.from_iterable(map(self.finder.iter, spellings)) if len(self.finder) else ():
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for start, end in harmless:
            for place in range(start, end):
                found.pop(place, None)
        total = sum(found.values())
        return np.array([1.0, np.log1p(total), min(100 * total / max(folded.count(" ") - 1, 20), 10.0)])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.measures(text) @ self.odds))))


def _contexts(texts: Iterable[str], only: set[str] | None = None) -> dict[str, int]:
    """In how many contexts (words before it) each term occurs. Copies of a
    text add nothing, so their words don't look typical of the label."""
    seen = defaultdict(set)
    for text in texts:
        before = ""
        for word in fold(text).split():
            for term in _terms(word) if len(word) > 2 else ():
                if only is None or term in only:
                    seen[term].add(hash(before))
            before = word
    return {term: len(places) for term, places in seen.items()}


def learn(texts: list[bytes], labels: list[int], least_contexts: int = 4) -> Lexicon:
    """Lexicon of all terms typical of texts with label 1, beside the known
    insults, and the odds that turn weights into a probability. Without texts
    of both labels only the known insults count, by default odds."""
    decoded = [t.decode("utf-8", "replace") for t in texts]
    toxic = [t for t, label in zip(decoded, labels) if label]
    clean = [t for t, label in zip(decoded, labels) if not label]
    weights = {f" {word} ": INSULT_WEIGHT for word in INSULTS}
    if not toxic or not clean:
        return Lexicon(weights)
    often = {t: n for t, n in _contexts(toxic).items() if n >= least_contexts}
    elsewhere = _contexts(clean, set(often))
    ratio = sum(map(len, clean)) / max(1, sum(map(len, toxic)))
    learned = {t: float(np.log((n + 0.5) / (elsewhere.get(t, 0) + 0.5) * ratio)) for t, n in often.items()}
    lexicon = Lexicon(weights | {t: w for t, w in learned.items() if w > 3})
    x, y = np.stack([lexicon.measures(t) for t in decoded]), np.array(labels, dtype=float)
    odds = np.zeros(3)
    for _ in range(30):  # Newton's method with a small penalty, which bounds the odds of separable labels
        p = 1 / (1 + np.exp(-np.clip(x @ odds, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * odds
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
        odds -= step / max(1.0, np.abs(step).max() / 2)
    lexicon.odds = odds
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, to every row of
    ``docs``. The whole text counts; null texts count as empty. An existing
    ``score`` column is replaced."""
    kept = docs.drop("score")
    place = kept.columns.index(text_col)
    weights, exceptions, odds = lexicon.weights, lexicon.exceptions, lexicon.odds

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(weights, exceptions, odds)
        for batch in batches:
            yield batch.append_column("score", pa.array([own.score(t.as_py() or "") for t in batch.column(place)], pa.float64()))

    return kept.mapInArrow(score, kept.withColumn("score", F.lit(0.0)).schema)
