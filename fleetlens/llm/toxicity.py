"""Toxicity of documents from a learned lexicon that also catches misspellings.

The lexicon is learned from labelled documents: words, and beginnings of words,
found almost only in toxic ones. It is kept as a trie. A Levenshtein automaton
of each new word walks the trie and so finds the terms within one edit. Every
hit is scored in the context of the words around it: quotation marks and words of
reporting or warning speak for a quotation, not for abuse. A logistic regression
turns the scores of a document into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents, about, that lexicon and regression are fitted on.
SAMPLE_DOCS = 20_000
#: A term is found in this many toxic documents, and this share of all documents
#: with it are toxic.
LEAST_TOXIC, LEAST_SHARE = 4, 0.85
#: A word within one edit of a term is innocent if this many clean documents use it,
#: other than as a quotation, and they are this share of all that do.
LEAST_CLEAN, INNOCENT_SHARE = 4, 0.7
MOST_TERMS = 5000
STEM_LENGTHS = range(4, 9)
#: Terms of this length or more match with one edit.
FUZZY_LENGTH = 5
EDIT_FACTOR, QUOTED_FACTOR = 0.7, 0.3
CONTEXT_WORDS = 6
MEMORY = 1 << 19
REPORTING = frozenset("""said says say told called calls quote quoted quotes wrote writes reported word words term
    terms insult insults slur slurs phrase means meaning definition offensive example""".split())
QUOTES = "\"“”„«»‘’`"
_WORDS = re.compile(r"\w+")


class Lexicon:
    """Terms in a trie. A term that ends in ``*`` matches longer words that
    begin with it; others match whole words, within one edit if long enough."""

    END = ""

    def __init__(self, terms: list[str]):
        self.words = {t for t in terms if not t.endswith("*")}
        self.stems = tuple({t[:-1] for t in terms if t.endswith("*")})
        self.trie: dict = {}
        fuzzy = sorted(t for t in self.words if len(t) >= FUZZY_LENGTH)
        for term in fuzzy:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[self.END] = term
        # One edit leaves the first half of a term at the start of the word or the
        # second half at its end.
        self.starts = tuple({t[:len(t) // 2] for t in fuzzy})
        self.ends = tuple({t[len(t) // 2:] for t in fuzzy})

    def edits(self, word: str) -> int | None:
        """0 or 1 edits between ``word`` and its nearest term, or None."""
        if word in self.words or word[:-1].startswith(self.stems):
            return 0
        near = word.startswith(self.starts) or word.endswith(self.ends)
        return 1 if near and self._within_one_edit(word) else None

    def _within_one_edit(self, word: str) -> bool:
        """Walk the trie with the automaton's states. Without an edit there is one
        state, the place that the letters so far have reached; each state after an
        edit has to match the rest of the word exactly."""
        node = self.trie
        for i in range(len(word) + 1):
            here, after = word[i:], word[i + 1:]
            if self._holds(node, here) or here and self._holds(node, after):
                return True
            for letter, below in node.items():
                if letter != self.END and (self._holds(below, here) or here and self._holds(below, after)):
                    return True
            node = node.get(here[:1]) if here else None
            if node is None:
                return False
        return False

    def _holds(self, node: dict, rest: str) -> bool:
        """Whether a term goes on from ``node`` with just ``rest``."""
        for letter in rest:
            node = node.get(letter)
            if node is None:
                return False
        return self.END in node


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    #: Words within one edit of a term that mostly clean documents use.
    innocent: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 9.0, 0.0]))
    seen: dict[str, int | None] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    def hits(self, text: str | None) -> dict[str, int]:
        """Words of the text that match a term, with their edits."""
        words = set(_WORDS.findall((text or "").lower()))
        if len(self.seen) > MEMORY:
            self.seen.clear()
        for word in words.difference(self.seen):
            edits = self.lexicon.edits(word)
            self.seen[word] = None if edits and word in self.innocent else edits
        return {word: edits for word in words if (edits := self.seen[word]) is not None}

    def found(self, text: str | None) -> list[tuple[str, int, bool]]:
        """Every place where a word of the text matches a term: the word, its edits
        and whether the context makes it a quotation."""
        hits = self.hits(text)
        if not hits:
            return []
        lower = text.lower()
        spans = [m.span() for m in _WORDS.finditer(lower)]
        words = [lower[a:b] for a, b in spans]
        places = []
        for i, word in enumerate(words):
            if word not in hits:
                continue
            first, last = max(0, i - CONTEXT_WORDS), min(len(words), i + CONTEXT_WORDS + 1)
            before, after = lower[spans[first][0]:spans[i][0]], lower[spans[i][1]:spans[last - 1][1] + 1]
            in_quotes = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
            places.append((word, hits[word], in_quotes or not REPORTING.isdisjoint(words[first:last])))
        return places

    def features(self, text: str | None) -> tuple[float, float]:
        """Abuse and quotation found in a text, both 0 or more."""
        return strengths(self.found(text))

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = self.weights[0] + features @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def strengths(places: list[tuple[str, int, bool]]) -> tuple[float, float]:
    """Abuse and quotation in the places where terms were found."""
    abuse = quoted = 0.0
    for _, edits, quotation in places:
        strength = EDIT_FACTOR ** edits
        if quotation:
            quoted += strength
            strength *= QUOTED_FACTOR
        abuse += strength
    return float(np.log1p(abuse)), float(np.log1p(quoted))


def innocent_words(places: list[list[tuple[str, int, bool]]], toxic: list[int]) -> set[str]:
    """Words within one edit of a term that are mostly found in clean documents,
    quotations left out. ``places`` and ``toxic`` have an entry per document."""
    users, clean = Counter(), Counter()
    for found, label in zip(places, toxic):
        near = {word for word, edits, quotation in found if edits and not quotation}
        users.update(near)
        if not label:
            clean.update(near)
    return {word for word, n in clean.items() if n >= LEAST_CLEAN and n >= INNOCENT_SHARE * users[word]}


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and word beginnings that mark toxic documents."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    found = (labelled.select("doc_id", "toxic", F.explode(words).alias("word"))
             .select("doc_id", "toxic", F.explode(F.array(F.when(F.length("word") >= 3, F.col("word")), *stems)).alias("term"))
             .where("term is not null").distinct()
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
             .where(f"toxic >= {LEAST_TOXIC} and toxic >= {LEAST_SHARE} * n")
             .orderBy(F.col("toxic").desc(), F.length("term").desc(), "term").limit(MOST_TERMS).collect())
    terms: list[str] = []
    counts = {row["term"]: row["toxic"] for row in found}
    for term, toxic in counts.items():
        # A beginning that only one listed word has is that word, not a family.
        longer = [t for t, n in counts.items() if n == toxic and t != term and t.rstrip("*").startswith(term[:-1])]
        if not (term.endswith("*") and longer):
            terms.append(term)
    return terms


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(labels)), features])
    weights, ridge = np.zeros(x.shape[1]), np.array([1e-3, 1e-1, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn lexicon and weights from about ``sample_docs`` rows of ``labelled``
    (``doc_id``, ``text``, ``toxic`` 0 or 1), chosen by a hash of the id."""
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where(
        "text is not null and toxic is not null")
    parts = 1 << 20
    share = min(1.0, sample_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < round(share * parts))
    model = ToxicityModel(Lexicon(learn_terms(sample)))
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.found(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"]} | {
                name: [[place[k] for place in places] for places in found]
                for k, name in enumerate(("words", "edits", "quoted"))})

    rows = sample.mapInPandas(
        measure, "toxic int, words array<string>, edits array<int>, quoted array<boolean>").toPandas()
    if not rows["toxic"].nunique() == 2:
        return model
    places = [list(zip(*found)) for found in zip(rows["words"], rows["edits"], rows["quoted"])]
    model.innocent = innocent_words(places, rows["toxic"].tolist())
    values = [strengths([p for p in found if not (p[1] and p[0] in model.innocent)]) for found in places]
    model.weights = _fit_weights(np.array(values), rows["toxic"].to_numpy(float))
    return model


def document_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every
    row of ``docs``; null and empty texts score like texts without a hit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = np.array([shared.value.features(text) for text in batch["text"]]).reshape(-1, 2)
            scores = shared.value.score(features)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double, predicted int")
