"""Language of documents from a linear-chain conditional random field.

Every word gets a score per language from its affixes, character trigrams and a
lexicon of common words; learned transitions tie neighbouring words together.
Forward-backward gives each word's probability of each language, also where a
text switches between languages, and their mean is the document's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled documents of each language, about, that the model is fitted on.
LANGUAGE_DOCS = 500
#: Words of a training sequence, and of a run within it from one document.
SEQUENCE, RUN = 48, 12
TRAINING_RUNS = 30_000
STEPS = 40
#: Words scored at once, and distinct words whose scores one task remembers.
BATCH_WORDS, MEMORY = 1 << 20, 1 << 18
_WORDS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """Affixes of up to three letters, trigrams and the word itself."""
    edged = f"^{word}$"
    return ([f"<{word[:n]}" for n in (1, 2, 3)] + [f">{word[-n:]}" for n in (1, 2, 3)]
            + [edged[i:i + 3] for i in range(len(edged) - 2)] + [f"={word}"])


def _shares(values: np.ndarray) -> np.ndarray:
    """Scale the labels' values of each word to sum to 1."""
    return values / values.sum(-1, keepdims=True)


def forward_backward(scores: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward shares of every word; their product, scaled, is
    the probability of each label.

    ``scores`` has a row of positive label scores per word, sequences one after
    the other, the longest first. Each step advances all sequences that long.
    """
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1))
    ahead = scores.copy()
    ahead[starts] = _shares(ahead[starts])
    for t in range(1, lengths[0]):
        at = starts[:running[t]] + t
        ahead[at] = _shares(ahead[at - 1] @ transitions * scores[at])
    behind = np.ones_like(scores)
    for t in range(lengths[0] - 2, -1, -1):
        at = starts[:running[t + 1]] + t
        behind[at] = _shares((behind[at + 1] * scores[at + 1]) @ transitions.T)
    return ahead, behind


@dataclass
class LanguageModel:
    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    seen: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}, "scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Positive label scores of each word, largest 1."""
        if self.scores is None or len(self.seen) > MEMORY:
            self.seen.clear()
            self.scores = np.empty((0, len(self.languages)), np.float32)
        new = sorted(set(words).difference(self.seen))
        if new:
            # The last row of the padded weights is 0, for features not learned.
            padded, none = np.vstack([self.weights, np.zeros(len(self.languages))]), len(self.weights)
            rows = [[self.features.get(f, none) for f in word_features(word)] for word in new]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            total = np.add.reduceat(padded[[row for own in rows for row in own]], starts)
            scores = np.exp(np.maximum(total - total.max(1, keepdims=True), -30))
            self.seen.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, scores.astype(np.float32)])
        return self.scores[np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its mean word probability for every text."""
        split = [_WORDS.findall((text or "").lower()) for text in texts]
        lengths = np.array([len(words) for words in split], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        found = np.zeros((len(texts), len(self.languages)))
        # Texts of similar length go together, so few steps serve many of them.
        ends = np.cumsum(lengths[order])
        batch = np.searchsorted(np.arange(BATCH_WORDS, ends[-1] if len(ends) else 0, BATCH_WORDS), ends)
        for part in np.split(order, np.flatnonzero(np.diff(batch)) + 1) if len(order) else []:
            words = [word for i in part for word in split[i]]
            ahead, behind = forward_backward(self.word_scores(words), lengths[part], self.transitions)
            odds = _shares(ahead * behind)
            starts = np.concatenate(([0], np.cumsum(lengths[part])[:-1]))
            found[part] = np.add.reduceat(odds, starts, dtype=np.float64) / lengths[part, None]
        best = found.argmax(1)
        known = [n > 0 and any(map(str.isalpha, text)) for n, text in zip(lengths, texts)]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, np.clip(found.max(1), 0, 1), 0.0)


def train(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Fit the model on labelled texts by gradient ascent on the likelihood.

    Training sequences switch language: they are put together from runs of
    words of random documents.
    """
    languages = sorted(set(labels))
    split = [_WORDS.findall(text.lower()) for text in texts]
    vocabulary = {word: i for i, word in enumerate(sorted({w for words in split for w in words}))}
    runs = [([vocabulary[w] for w in words[i:i + RUN]], languages.index(label))
            for words, label in zip(split, labels) for i in range(0, len(words) - RUN + 1, RUN)]
    runs += [([vocabulary[w] for w in (words * RUN)[:RUN]], languages.index(label))
             for words, label in zip(split, labels) if 0 < len(words) < RUN]
    counts = Counter(f for word in vocabulary for f in word_features(word) if f[0] != "=")
    common = Counter(w for words in split for w in words)
    features = {f: i for i, f in enumerate(sorted(
        [f for f, n in counts.items() if n >= 3] + [f"={w}" for w, n in common.items() if n >= 5]))}
    n_labels = len(languages)
    if not runs or n_labels < 2:
        return LanguageModel(languages or [UNKNOWN], features, np.zeros((len(features), max(n_labels, 1))),
                             np.ones((max(n_labels, 1),) * 2))

    rng = np.random.default_rng(seed)
    per_sequence = SEQUENCE // RUN
    n = max(per_sequence, min(len(runs), TRAINING_RUNS) // per_sequence * per_sequence)
    chosen = rng.permutation(np.resize(rng.permutation(len(runs)), n))
    words = np.array([runs[i][0] for i in chosen]).ravel()
    truth = np.repeat([runs[i][1] for i in chosen], RUN)
    lengths = np.full(len(words) // SEQUENCE, SEQUENCE)
    # Only the chosen runs are needed from here on.
    del split, runs, counts, common

    # Numbers of word and feature in turn: as objects they would take many times the memory.
    pairs = np.fromiter((number for word, w in vocabulary.items() for f in word_features(word) if f in features
                         for number in (w, features[f])), np.int64)
    of_word, of_feature = pairs.reshape(-1, 2).T.copy()
    weights, links = np.zeros((len(features), n_labels)), np.zeros((n_labels, n_labels))
    sums = [np.full_like(weights, 1e-6), np.full_like(links, 1e-6)]
    wanted = np.eye(n_labels)[truth]
    inside = np.arange(len(words)) % SEQUENCE > 0
    seen_links = wanted[np.flatnonzero(inside) - 1].T @ wanted[inside]

    def add_up(rows: np.ndarray, values: np.ndarray, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.stack([np.bincount(rows, values[at, k], size) for k in range(n_labels)], 1)

    for _ in range(STEPS):
        total = add_up(of_word, weights, len(vocabulary), of_feature)
        scores = np.exp(np.maximum(total - total.max(1, keepdims=True), -30))[words]
        transitions = np.exp(links)
        ahead, behind = forward_backward(scores, lengths, transitions)
        odds = _shares(ahead * behind)
        # Shares of all pairs of labels of neighbouring words, summed without listing them.
        before, after = ahead[np.flatnonzero(inside) - 1], (scores * behind)[inside]
        weight = (before @ transitions * after).sum(1, keepdims=True)
        expected = transitions * (before.T @ (after / weight))
        slopes = [add_up(of_feature, add_up(words, wanted - odds, len(vocabulary)), len(features), of_word)
                  - 0.1 * weights, (seen_links - expected) - 0.1 * links]
        for value, slope, square in zip((weights, links), slopes, sums):
            square += slope ** 2
            value += 0.5 * slope / np.sqrt(square)
    transitions = np.exp(links - links.max())
    return LanguageModel(languages, features, weights, transitions)


def fit_languages(labelled: DataFrame, language_docs: int = LANGUAGE_DOCS) -> LanguageModel:
    """Fit on about ``language_docs`` rows of each language of ``labelled``
    (``doc_id``, ``text``, ``lang``), or all it has, chosen by a hash of the id;
    rows with a null are left out."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    parts = 1 << 40
    shares = labelled.groupBy("lang").agg((F.lit(float(parts) * language_docs) / F.count(F.lit(1))).alias("below"))
    rows = (labelled.join(F.broadcast(shares), "lang")
            .where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < F.col("below"))
            .select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text", "lang"]))
    return train(rows["text"].tolist(), rows["lang"].tolist())


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``; texts
    that are null or have no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(label, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Whether the CRC-32 of the ``doc_id`` text leaves ``part`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
