"""Phrases against a count of every phrase, and the quality model on texts of known
quality. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import phrases
from fleetlens.llm.phrases import Trie, collocations, split_words
from fleetlens.llm.quality import FIGURES, cross_steps, document_quality, fit_quality, text_figures, tree_steps

SCHEMA = "doc_id long, lang string, text string, source string, phrase string, n long, words string"


def documents(spark, rows):
    return spark.createDataFrame([(i, lang, text, None, "x", 1, "y") for i, (lang, text) in enumerate(rows)], SCHEMA)


def brute_force(rows, least, most_words, top, covered=50):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, most_words + 1)
                          for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (lang, phrase), a in frequent.items():
        if any(own == lang and len(other) > len(phrase) and 100 * b >= covered * a
               and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
               for (own, other), b in frequent.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, found in out.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def some_texts(rng, n):
    """Short words with odd spaces, marks, capitals and letters of several bytes."""
    words = ["a", "b", "ab", "A", "é", "É", "ж", "abc", "the", "THE", "of", "x\x1cy", " "]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r\n ", " ! "]
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("most_words, least, tries", [(3, 10, 4_000_000), (4, 3, 150), (2, 2, 20)])
def test_phrases_equal_a_count_of_every_phrase(spark, monkeypatch, most_words, least, tries):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", tries)
    rng = random.Random(most_words)
    rows = [(rng.choice(["en", "en", None, "und", "fr"]), text) for text in some_texts(rng, 150)]
    rows += [(None, None), ("fr", ""), ("de", " . "), ("en", "long" * 3000 + " word " * 12), ("en", "of the " * 500)]
    got = collocations(documents(spark, rows), least, most_words, 40).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, least, most_words, 40)


def test_more_phrases_take_no_more_passes_over_the_texts(spark, monkeypatch):
    passes, summed = [], phrases._summed
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 2)
    monkeypatch.setattr(phrases, "_summed", lambda *given: passes.append(given) or summed(*given))
    assert collocations(documents(spark, [("en", "a b c d e f. " * 20)])).count() > 0
    assert len(passes) == 3


def test_no_documents_have_no_phrases(spark):
    assert collocations(documents(spark, [])).count() == 0


def test_trie_counts_each_phrase_where_words_end():
    rng = random.Random(4)
    known = sorted({"".join(rng.choice("abc ") for _ in range(rng.randrange(1, 9))).strip() or "a" for _ in range(900)})
    known = [p for p in known if "  " not in p]
    texts = ["".join(rng.choice("abc ") for _ in range(300)) for _ in range(20)]
    trie = Trie(pa.table({"lang": ["l"] * len(known), "phrase": known}))
    found = trie.count(split_words(["l"] * 20 + ["other"], texts + texts[:1])).to_pydict()
    spaced = [" " + " ".join(text.split()) + " " for text in texts]
    expected = {p: sum(text.startswith(f" {p} ", i) for text in spaced for i in range(len(text))) for p in known}
    assert dict(zip(found["phrase"], found["n"])) == {p: n for p, n in expected.items() if n}


def test_trees_fit_steps_and_corners():
    weights = np.ones(8) * 10
    steps = tree_steps(np.array([-5, -5, -5, 5, 5, 5, -5, -5.]), weights)
    assert (np.sign(steps) == [-1, -1, -1, 1, 1, 1, -1, -1]).all()
    corner = np.where(np.add.outer(np.arange(4) > 1, np.arange(5) > 2) == 1, 3.0, -3.0)
    steps, gain = cross_steps(corner, np.full(corner.shape, 10.0))
    assert (np.sign(steps) == np.sign(corner)).all() and gain > 0


def test_quality_is_learned_from_labelled_texts(spark):
    rng = random.Random(2)
    good, bad = [], []
    for _ in range(150):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(80)]
        good.append(" ".join(words).capitalize() + ".")
        bad.append(" ".join(w + "$%" if rng.random() < 0.6 else w for w in words) if rng.random() < 0.5
                   else " ".join(words[:3] * 25))
    texts = good + bad
    rows = [(i, text, i < 150 if i % 7 else None, "x") for i, text in enumerate(texts)]
    labelled = spark.createDataFrame([(i, t, None if q is None else int(q), s) for i, t, q, s in rows],
                                     "doc_id long, text string, quality int, score string")
    model = fit_quality(labelled)
    odd = [(-1, None), (None, ""), (-3, "word " * 100_000), (-4, "\U0001f600")]
    found = document_quality(spark.createDataFrame([(i, t) for i, t, *_ in rows] + odd, "doc_id long, text string"), model)
    scores = [r.score for r in found.collect()]
    assert len(scores) == 304 and all(0 <= s <= 1 for s in scores)
    held_out = [(s > 0.5) == (i < 150) for i, s in enumerate(scores[:300]) if i % 7 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert scores[300] == scores[301]
    assert text_figures(None) == text_figures(" \n ") == [0.0] * len(FIGURES)


def test_quality_without_labels_is_even(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert document_quality(docs, fit_quality(none)).first().score == 0.5
