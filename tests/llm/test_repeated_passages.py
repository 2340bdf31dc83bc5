"""Suffix arrays and repeated passages against brute-force versions. All texts are
made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from fleetlens.llm.repeated_passages import PIECE, chunks, passage_runs, without_repeated_passages
from fleetlens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, context long, repeats string, slice int, anchor string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def expected(rows, length=50):
    """What is left of each document, found string by string."""
    seen, out = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        own = [data[k:k + length] for k in range(len(data) - length + 1)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(length)}
        seen.update(own)
        kept = hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()
        out[doc_id] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), kept)
    return out


def removed(spark, rows, **options):
    docs = spark.createDataFrame([(i, text, 1, "x", 2, "y") for i, text in rows], SCHEMA)
    return [(r[0], tuple(r[1:])) for r in without_repeated_passages(docs.repartition(3), **options).collect()]


def collection(rng):
    """Long, overlapping and very common passages, copies, and texts of one letter."""
    passages = ["é" + words(rng, 12) for _ in range(3)] + [words(rng, 60)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 200, "x" * 120, "ab" * 90, "ba" * 60, passages[3]]
    for _ in range(60):
        one, other = rng.choice(passages), rng.choice(passages)
        texts.append(words(rng, rng.randrange(9)) + one + other[rng.randrange(20):] + words(rng, 3))
    texts += texts[12:20] + [passages[0] + words(rng, 2) for _ in range(20)]
    rng.shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_passages_match_brute_force(spark, crowded):
    rows = collection(random.Random(7))
    got = removed(spark, rows, crowded=crowded)
    assert len(got) == len(rows) and dict(got) == expected(rows)


def test_another_length_and_repeated_rows(spark):
    rows = collection(random.Random(8))[:40]
    got = removed(spark, rows + rows[:9], length=37)
    assert len(got) == len(rows) + 9 and dict(got) == expected(rows, 37)


def test_rows_without_an_id_and_an_empty_table(spark):
    assert removed(spark, [(None, "x" * 80), (1, "x" * 80)]) == [(1, (80, 0, 0, hashlib.sha256(b"x" * 80).hexdigest()))]
    assert removed(spark, []) == []
    with pytest.raises(ValueError):
        removed(spark, [], length=31)


def test_a_text_longer_than_one_piece(spark):
    rng = random.Random(9)
    shared = words(rng, 40, 10**6)
    long = "".join(chr(97 + b % 26) for b in rng.randbytes(PIECE - 100)) + shared + words(rng, 30, 10**6)
    rows = [(1, shared), (2, long), (3, "start " + long)]
    got = dict(removed(spark, rows))
    size = len(shared)
    assert got[2][:3] == (len(long), size, 1)
    assert got[3][:3] == (len(long) + 6, len(long), 1)
    assert got[3][3] == hashlib.sha256(b"start ").hexdigest()


def test_every_passage_lies_in_one_run():
    rng = random.Random(10)
    texts = [words(rng, n).encode() for n in (0, 9, 40, 200)] + [b"z" * 300]
    places = []
    for chunk in chunks(texts, 50):
        runs, _ = passage_runs(chunk.data, chunk.ends, 50)
        for first, last, piece in zip(runs.first, runs.last, runs.piece):
            places += [(chunk.rows[piece], k + chunk.offsets[piece]) for k in range(first, last + 1)]
    assert sorted(places) == [(row, k) for row, text in enumerate(texts) for k in range(len(text) - 49)]
