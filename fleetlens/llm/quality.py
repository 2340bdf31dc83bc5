"""Text quality from a generalised additive model with pairwise interactions.

Each text is described by a few figures of its whole form: how it repeats itself,
what its words and lines look like. Every figure has a lookup table over its bins,
and the pairs of figures that say most together have one over both. Shallow trees,
fitted to one figure after the other in many small steps, fill the tables; a text's
score is the sum of the entries it falls into, put between 0 and 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents, about, whose figures the model is fitted on.
SAMPLE_DOCS = 20_000
#: Texts with at least this score count as good.
GOOD_QUALITY = 0.7
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 8
RATE, LEAST_WEIGHT = 0.15, 1.0

FIGURES = ["words", "word_length", "longest_word", "letters", "capitals", "digits", "marks", "marked_words",
           "letterless_words", "single_letters", "distinct_words", "commonest_word", "repeated_triples",
           "repeated_lines", "line_words", "ended_lines", "stop_distance", "packed"]
_ENDS = (".", "!", "?", "…", '"', "”", "»", ")")
_PLAIN = ".,;:!?'’\"()-"
_LETTER, _CAPITAL, _DIGIT, _MARK, _SPACE, _END = 1, 2, 4, 8, 16, 32


def _kind(c: str) -> int:
    if c.isspace():
        return _SPACE
    return (_LETTER * c.isalpha() | _CAPITAL * c.isupper() | _DIGIT * c.isdigit() | _END * (c in _ENDS)
            | _MARK * (not c.isalnum() and c not in _PLAIN))


#: The kind of every character of the basic plane; the few others count as marks.
_KINDS = np.array([_kind(chr(i)) for i in range(1 << 16)] + [_MARK], np.uint8)


def text_figures(text: str | None) -> list[float]:
    """The ``FIGURES`` of a text. An empty or null one has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FIGURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, 1 << 16)]
    inside = np.concatenate(([False], kinds != _SPACE))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    lengths = np.add.reduceat(inside[1:], starts, dtype=np.int64)
    any_of = np.bitwise_or.reduceat(kinds, starts)
    n, size = len(starts), int(lengths.sum())
    letters, capitals, digits, marks = (np.count_nonzero(kinds & kind) for kind in (_LETTER, _CAPITAL, _DIGIT, _MARK))
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    names = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    triples = (names[:-2] * len(numbers) + names[1:-1]) * len(numbers) + names[2:]
    last = kinds[starts + lengths - 1]
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    encoded = text.encode("utf-8", "surrogatepass")
    return [
        np.log1p(n), size / n, lengths.max(), letters / size, capitals / max(letters, 1), digits / size, marks / size,
        np.count_nonzero(any_of & _MARK) / n, np.count_nonzero(any_of & _LETTER == 0) / n,
        np.count_nonzero(lengths == 1) / n, len(numbers) / n, np.bincount(names).max() / n,
        1 - len(np.unique(triples)) / len(triples) if len(triples) else 0.0,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)), np.log1p(n / len(lines)),
        sum(line.endswith(_ENDS) for line in lines) / len(lines),
        np.log1p(n / (1 + np.count_nonzero(last & _END))),
        len(zlib.compress(encoded, 1)) / len(encoded),
    ]


def _gain(slopes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.where(weights >= LEAST_WEIGHT, slopes ** 2 / (weights + 1), 0)


def _split(slopes: np.ndarray, weights: np.ndarray) -> int:
    """Bins left of the best cut; 0 if none is worth it."""
    left, heavy = np.cumsum(slopes)[:-1], np.cumsum(weights)[:-1]
    right, rest = slopes.sum() - left, weights.sum() - heavy
    gains = np.where((heavy >= LEAST_WEIGHT) & (rest >= LEAST_WEIGHT), _gain(left, heavy) + _gain(right, rest), 0)
    best = int(gains.argmax()) if len(gains) else 0
    return best + 1 if len(gains) and gains[best] > _gain(slopes.sum(), weights.sum()) else 0


def tree_steps(slopes: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree over the bins of one figure adds to each of them."""
    cut = _split(slopes, weights) if depth else 0
    if cut:
        return np.concatenate([tree_steps(slopes[:cut], weights[:cut], depth - 1),
                               tree_steps(slopes[cut:], weights[cut:], depth - 1)])
    return np.full(len(slopes), RATE * slopes.sum() / (weights.sum() + 1))


def cross_steps(slopes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """What a tree that cuts each of two figures once adds to their shared bins,
    and how much it gains."""
    def quarters(values: np.ndarray) -> np.ndarray:
        low = values.cumsum(0).cumsum(1)
        corner = low[:-1, :-1]
        return np.stack([corner, low[:-1, -1:] - corner, low[-1:, :-1] - corner,
                         low[-1, -1] - low[:-1, -1:] - low[-1:, :-1] + corner])

    slope, weight = quarters(slopes), quarters(weights)
    gains = _gain(slope, weight).sum(0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    steps = RATE * np.where(weight[:, a, b] >= LEAST_WEIGHT, slope[:, a, b] / (weight[:, a, b] + 1), 0)
    side = np.arange(len(slopes)) > a
    return steps[2 * side[:, None] + (np.arange(slopes.shape[1]) > b)], float(gains[a, b])


@dataclass
class QualityModel:
    """Lookup tables of every figure (``single``) and of chosen pairs (``double``)."""

    base: float
    cuts: list[np.ndarray]
    single: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    double: dict[tuple[int, int], np.ndarray]

    def score(self, figures: np.ndarray) -> np.ndarray:
        """The likelihood of good quality for each row of figures."""
        total = np.full(len(figures), self.base)
        for column, cuts, table in zip(figures.T, self.cuts, self.single):
            total += table[np.searchsorted(cuts, column)]
        for (a, b), table in self.double.items():
            total += table[np.searchsorted(self.pair_cuts[a], figures[:, a]),
                           np.searchsorted(self.pair_cuts[b], figures[:, b])]
        return 1 / (1 + np.exp(-total))


def _cuts(figures: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in figures.T]


def train(figures: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the tables to rows of figures labelled 0 or 1. Without rows every score is 0.5."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = figures.shape[1]
    if not len(labels):
        none = [np.empty(0)] * width
        return QualityModel(0.0, none, [np.zeros(1)] * width, none, {})
    model = QualityModel(float(np.log(share / (1 - share))), _cuts(figures, BINS), [], _cuts(figures, PAIR_BINS), {})
    bins = [np.searchsorted(cuts, column) for cuts, column in zip(model.cuts, figures.T)]
    model.single = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    total = np.full(len(labels), model.base)

    def slopes_and_weights() -> tuple[np.ndarray, np.ndarray]:
        odds = 1 / (1 + np.exp(-total))
        return labels - odds, odds * (1 - odds)

    for _ in range(ROUNDS):
        for own, table in zip(bins, model.single):
            slopes, weights = slopes_and_weights()
            steps = tree_steps(np.bincount(own, slopes, len(table)), np.bincount(own, weights, len(table)))
            table += steps
            total += steps[own]

    coarse = [np.searchsorted(cuts, column) for cuts, column in zip(model.pair_cuts, figures.T)]

    def crossed(a: int, b: int) -> tuple[np.ndarray, np.ndarray, float]:
        shape = len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        slopes, weights = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in slopes_and_weights())
        return cell, *cross_steps(slopes, weights)

    varied = [i for i, cuts in enumerate(model.pair_cuts) if len(cuts)]
    chosen = sorted(combinations(varied, 2), key=lambda pair: -crossed(*pair)[2])[:PAIRS]
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            cell, steps, _ = crossed(*pair)
            model.double[pair] = model.double.get(pair, 0) + steps
            total += steps.ravel()[cell]
    return model


def document_figures(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, and the text's ``figures``."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(figures=[text_figures(text) for text in batch["text"]])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.select(*docs.drop("text").columns, "text").mapInPandas(describe, f"{kept}, figures array<double>")


def fit_quality(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on about ``sample_docs`` rows of ``labelled`` (``doc_id``, ``text``,
    ``quality``), or all it has, chosen by a hash of the id. Only their figures
    leave the executors. Rows without a label are left out."""
    labelled = labelled.select("doc_id", "text", F.col("quality").cast("double").alias("quality")).dropna(
        subset=["doc_id", "quality"])
    parts = 1 << 40
    below = parts * sample_docs // max(labelled.count(), 1)
    sample = document_figures(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < below)).toPandas()
    sample = sample.sort_values(["doc_id", "quality"])
    return train(np.array(sample["figures"].tolist()).reshape(-1, len(FIGURES)), sample["quality"].to_numpy(float))


def document_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.
    Empty and null texts share one score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = np.array([text_figures(text) for text in batch["text"]]).reshape(-1, len(FIGURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(figures)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
