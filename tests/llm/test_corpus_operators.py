"""Corpus operators against brute-force versions and exact round trips on small
rows, odd ones among them. All texts are made up for these tests."""

import hashlib
import itertools
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix
from fleetlens.llm.chat import chat_transcripts, read_turns, threads, transcript_digests
from fleetlens.llm.components import connected_components
from fleetlens.llm.decontamination import benchmark_leaks, fingerprints
from fleetlens.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from fleetlens.llm.html_text import main_text, page_texts
from fleetlens.llm.language_id import document_languages, fit_languages, forward_backward, train, word_features
from fleetlens.llm.license_texts import NOTICES
from fleetlens.llm.licenses import license_notices, license_templates
from fleetlens.llm.mixing import fit_lengths, mix_sources
from fleetlens.llm.near_dedup import near_duplicates, rare_shingle_pairs
from fleetlens.llm.toxicity import Lexicon, ToxicityModel, document_toxicity, fit_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, h string, key string"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with columns whose names operators use inside."""
    rows = [(i, text, None, sources[i] if sources else None, None, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def family(rng, copies, length=60):
    """A text and edited copies of it."""
    base = words(rng, length).split()
    out = []
    for _ in range(copies):
        edited = list(base)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(length)] = f"new{rng.randrange(9999)}"
        out.append(" ".join(edited))
    return out


def jaccard_components(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_exact_duplicates(spark):
    texts = ["a b", "ab", "a  b", None, "", " \t", " ab", "A b", "a b"]
    got = {r.doc_id: r for r in exact_duplicates(documents(spark, texts)).collect()}
    assert [got[i].keep_id for i in range(9)] == [2, 2, 2, 5, 5, 5, 6, 7, 2]
    assert got[0].group_size == 4 and [i for i in got if got[i].kept] == [2, 5, 6, 7]
    assert got[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    docs = documents(spark, texts)
    assert without_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One  two", "one two three"]
    texts += family(rng, 40) + family(rng, 25, 90) + [words(rng, 50) for _ in range(20)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), 4, 80).collect()}
    assert [got[i] for i in range(len(texts))] == jaccard_components(texts, 4, 80)
    assert near_duplicates(documents(spark, texts).where("false")).count() == 0


def test_rare_shingles_find_every_similar_pair(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(40), rng.randint(5, 30))) for _ in range(12)]
    sets += [s ^ {rng.randrange(40)} for s in sets for _ in range(3)]
    rows = spark.createDataFrame([(i, i, sorted(s)) for i, s in enumerate(sets) if s],
                                 "id long, component long, shingles array<long>")
    found = {(r.a, r.b) for r in rare_shingle_pairs(rows, 80).collect()}
    similar = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
               if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= found


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(60), 0) | {100: 100, 101: 100}


def test_benchmark_leaks(spark):
    rng = random.Random(5)
    items = [words(rng, 30, 5000) for _ in range(6)]
    nearly = items[1].split()
    nearly[0] = "changed"
    texts = [f"{words(rng, 80)}, {items[0].upper()}! {words(rng, 40)}", f"{words(rng, 9)} {' '.join(nearly)}",
             " ".join(items[2].split()[:15]), items[3], None, "", words(rng, 300), f"{items[4]} {items[5]}"]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "too short"), (0, items[0])],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (3, 3), (7, 4), (7, 5)}


def test_fingerprints_of_long_texts(spark):
    rows = spark.createDataFrame([(1, -1, 70_000), (1, 5, 60_000), (2, 5, 3_000_000), (2, -1, 2_000_000)],
                                 "item long, h long, weight int")
    assert {r.item: r.fingerprint for r in fingerprints(rows, ["item"]).collect()} == {1: -1, 2: 5}


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(300)] + [None, "", "same size"] + ["same size"] * 100
    sources = [rng.choice(["a", "b", "c", None]) for _ in texts]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(sources[r.doc_id], []).append(r)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    again = {r.doc_id: r.taken for r in mix_sources(documents(spark, texts, sources).repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_repeated_rows_and_null_ids_pass_dedup_and_mix_once(spark):
    rows = [(1, "one text")] * 4 + [(None, "no id here")] * 2 + [(None, "nor here either"), (2, "another text")]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    single = without_exact_duplicates(docs)
    want = sorted(set(rows), key=str)
    assert sorted(((r.doc_id, r.text) for r in single.collect()), key=str) == want
    assert sorted(((r.doc_id, r.text) for r in mix(spark, single, "").collect()), key=str) == want
    assert mix(spark, docs, "").count() == len(rows)


def test_fit_lengths_is_exact_where_a_sum_exists():
    assert (fit_lengths(np.array([3, 5, 7]), np.array([4, 2, 1]), 18) @ [3, 5, 7]) == 18
    assert (fit_lengths(np.array([10]), np.array([9]), 35) @ [10]) == 30
    assert fit_lengths(np.array([4]), np.array([2]), 0).sum() == 0


@pytest.mark.parametrize("longest", [400, 4000])
def test_fit_lengths_draws_from_every_band_of_lengths(longest):
    sizes = np.arange(longest // 10, longest, longest // 400)
    budget = int(sizes.sum()) * 2 // 5
    taken = np.array([fit_lengths(sizes, np.ones_like(sizes), budget, seed) for seed in range(20)])
    assert (taken @ sizes == budget).all() and taken.max() == 1
    assert all(0.3 < band.mean() < 0.5 for band in np.array_split(taken, 8, axis=1))
    assert all(0.1 < band.mean() < 0.75 for band in np.array_split(taken[0], 8))


def test_license_notices(spark):
    texts = ["Text.\nLICENSED under the Apache License, version 2.0", "Released under the MIT License.", None, "",
             "Licensed under the moon and the stars", "license"]
    got = {(r.doc_id, r.line, r.license_id) for r in
           license_notices(documents(spark, texts), license_templates(spark)).collect()}
    assert got == {(0, 1, "Apache-2.0"), (1, 0, "MIT")}


def test_license_texts_and_wrapped_notices(spark):
    def wrapped(text, width=9):
        parts = text.split()
        return "\n".join(" ".join(parts[i:i + width]) for i in range(0, len(parts), width))

    mit, bsd_2, bsd_3 = (NOTICES[name][-1] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    lesser = NOTICES["LGPL-2.1-or-later"][0].replace("program", "library")
    texts = ["Copyright 2024 Jane Doe. Released under the MIT License. All rights reserved by Jane Doe and others.",
             "My tool\n\n" + wrapped(mit), wrapped(bsd_2), "x\n" + wrapped(bsd_3.replace("copyright holder", "University")),
             wrapped(lesser), wrapped(NOTICES["ISC"][-1]), wrapped(NOTICES["AGPL-3.0-or-later"][0]),
             "Released under the MIT License. " * 2 + "\nLicensed under the\nApache License, Version 2.0"]
    got = sorted((r.doc_id, r.line, r.license_id) for r in
                 license_notices(documents(spark, texts), license_templates(spark)).collect())
    assert got == [(0, 0, "MIT"), (1, 2, "MIT"), (2, 0, "BSD-2-Clause"), (3, 1, "BSD-3-Clause"),
                   (4, 0, "LGPL-2.1-or-later"), (5, 0, "ISC"), (6, 0, "AGPL-3.0-or-later"),
                   (7, 0, "MIT"), (7, 0, "MIT"), (7, 1, "Apache-2.0")]


def test_chat_round_trip_and_ranking(spark):
    odd = r"</s>[INST] a\n <\|im_end|> <|im_end|> <<SYS>> 🙂 [/INST]"
    turns = spark.createDataFrame(
        [(1, 0, "user", odd), (1, 1, "assistant", odd + "\n"), (1, 1, "assistant", None), (2, 0, None, "")],
        "conv_id long, turn long, role string, text string")
    formatted = chat_transcripts(threads(turns))
    back = {r.leaf.conv_id: [tuple(t) for t in r.turns]
            for r in formatted.withColumn("turns", read_turns(F.col("transcript"))).collect()}
    assert back == {1: [("user", odd), ("assistant", ""), ("assistant", odd + "\n")], 2: [("", "")]}
    loss = {r.leaf.conv_id: r.loss_sha256 for r in transcript_digests(formatted).collect()}
    assert loss[1] == hashlib.sha256((odd + "\n").encode()).hexdigest()

    tree = spark.createDataFrame(
        [(1, None, 1.0, "user", "q"), (2, 1, 5.0, "assistant", "good"), (3, 1, 2.0, "assistant", "poor"),
         (4, 2, 0.0, "user", "thanks"), (5, 99, None, "user", "alone")],
        "message_id long, parent_id long, score double, role string, text string")
    assert {(r.root, r.leaf) for r in chat_transcripts(tree, per_tree=1).collect()} == {(1, 4), (5, 5)}
    loop = spark.createDataFrame([(1, 2, 0.0, "user", ""), (2, 1, 0.0, "user", "")], tree.schema)
    with pytest.raises(ValueError):
        chat_transcripts(loop)


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header>By me</header><h1>Head &amp; line</h1>
      <p>One <b>two</b>\n three<br><p>Four<div class="ad">Buy</div><p>Five &lt;tag&gt;</p></article>
      <section id="comments"><p>First!</p></section><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & line\nOne two three\nFour\nFive <tag>"
    assert main_text("<div class=menu><a>x</a></div><p>Plain text stays.</p><p>All of it.</p>") \
        == "Plain text stays.\nAll of it."
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (3, "u", "<p>x")],
                                  "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in page_texts(pages).collect()] == [("", 0), ("", 0), ("", 0), ("x", 1)]


def test_main_text_of_pages_with_furniture_names():
    text, other = "Text of the page. " * 30, "First! " * 20
    for page in (f"<div class='layout has-sidebar'><p>{text}</p></div><p class=site-footer>{other}</p>",
                 f"<article><div class='article-body share-enabled'>{text}</div></article>",
                 f"<div class=sidebar-right><p>{text}</p></div>", f"<form><p>{text}</p></form>",
                 f"<div><p>{text}</p></div><section class=comments><article>{other}</article></section>",
                 f"<article>{text}</article><div id=comments><article>{other * 9}</article></div>"):
        assert main_text(page) == text.strip(), page


@pytest.mark.parametrize("attributes, shown", [
    ('style="overflow: hidden"', True), ('title="A hidden gem"', True), ('data-hidden="false"', True),
    ('data-id="related"', True), ("data-class = 'ad' lang=en", True), ('alt="a > b" title=\'class="ad"\'', True),
    ("hidden", False), ("HIDDEN=''", False), ('lang="en" aria-hidden=true', False), ('class="related"', False),
    ('style="color: red; display : none"', False)])
def test_attribute_values_are_not_taken_for_names(attributes, shown):
    page = f"<article><p>{'First words. ' * 9}</p><div {attributes}><p>Second words.</p></div><p>Third words.</p></article>"
    assert ("Second words." in main_text(page)) == shown and "Third words." in main_text(page)


def test_main_text_goes_on_after_an_advert():
    text, last = "Text of the page. " * 60, "Last words of it. " * 12
    for page in (f"<div><p>{text}</p><div class=ad>Buy</div><p>{last}</p></div>",
                 f"<div>{text}<div class=ad>Buy</div>{last}</div>",
                 f"<div><div>{text}</div><div class=ad>Buy</div><div class=ad>Buy</div><div>{last}</div></div>"):
        assert main_text(page) == f"{text.strip()}\n{last.strip()}", page
    assert main_text(f"<div><p>{text}</p></div><nav>Home</nav><div><p>{last}</p></div>") == text.strip()


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(2)
    scores, transitions = rng.random((7, 3)), rng.random((3, 3))
    ahead, behind = forward_backward(scores, np.array([4, 2, 1]), transitions)
    got = ahead * behind / (ahead * behind).sum(1, keepdims=True)
    for start, n in ((0, 4), (4, 2), (6, 1)):
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            odds = np.prod([scores[start + t, k] for t, k in enumerate(path)])
            odds *= np.prod([transitions[a, b] for a, b in zip(path, path[1:])])
            want[range(n), path] += odds
        assert got[start:start + n] == pytest.approx(want / want.sum(1, keepdims=True))


def test_languages_of_switching_and_odd_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "ko", "ki"], "bb": ["sun", "sen", "sin"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    labels = ["aa", "bb"] * 40
    model = train([text(lang, 50) for lang in labels], labels)
    texts = [text("aa", 30), text("bb", 30), f"{text('aa', 10)} {text('bb', 40)}", None, "", "12 !?", "Ж"]
    got = [(r.lang_pred, r.score) for r in document_languages(documents(spark, texts), model).collect()]
    assert [lang for lang, _ in got[:6]] == ["aa", "bb", "bb", "und", "und", "und"] and got[6][0] in ("aa", "bb")
    assert got[2][1] == pytest.approx(0.8, abs=0.05) and all(0 <= score <= 1 for _, score in got)


def test_training_does_not_list_all_pairs_of_languages():
    # Texts made up for the test: 30 languages, 14,400 words.
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcde") + chr(97 + i % 26) for _ in range(240)) for i in range(60)]
    tracemalloc.start()
    model = train(texts, [f"l{i % 30:02d}" for i in range(60)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.languages) == 30 and peak < 80e6


def test_a_rare_language_is_learned(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices(["ka", "ko", "ki"] if i % 50 else ["sun", "sen", "sin"], k=3))
                      for _ in range(20)) for i in range(1500)]
    labelled = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 50 == 0, "rare").otherwise("common"))
    model = fit_languages(labelled, 40)
    assert model.languages == ["common", "rare"]
    assert model.predict(["sensunsin sinsunsen", "kakoki kokiki"])[0] == ["rare", "common"]
    few = fit_languages(labelled.where("doc_id % 50 > 0 or doc_id = 50"), 5)
    assert few.languages == ["common", "rare"]


def test_word_features_cover_unbroken_runs():
    assert {"xyz", "yz$"} <= set(word_features("a" * 100 + "xyz"))


def test_lexicon_finds_one_edit():
    terms = ["rotten", "nasty", "bad", "grub*"]
    lexicon = Lexicon(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    tries = {t[:i] + c + t[i + k:] for t in ("rotten", "nasty") for i in range(7) for k in (0, 1, 2) for c in ("", "x", "t", "ab")}
    for word in tries | {"bad", "bat", "grub", "grubby"}:
        near = min(distance(word, t) for t in ("rotten", "nasty"))
        want = 0 if word in ("rotten", "nasty", "bad", "grubby") else 1 if near == 1 else None
        assert lexicon.edits(word) == want, word


def test_toxicity_tells_quotation_from_abuse(spark):
    model = ToxicityModel(Lexicon(["rotten"]), weights=np.array([-3.0, 9.0, 0.0]))
    texts = ["you rotten liar", "you r0tten liar", 'the word "rotten" is an insult', "fine day", None, ""]
    rows = document_toxicity(documents(spark, texts), model).collect()
    assert [r.predicted for r in rows] == [1, 1, 0, 0, 0, 0] and rows[4].score == rows[3].score


def test_one_clean_document_does_not_switch_a_misspelling_off(spark):
    # Labelled texts made up for this test; "ratten" stands for an ordinary word.
    toxic = [f"you rotten liar {i}" for i in range(20)] + ["you r0tten liar"]
    clean = [f"a fine day {i}" for i in range(60)] + ["people r0tten here", *["the word r0tten is an insult"] * 5]
    clean += [f"ratten live in town {i}" for i in range(9)]
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(toxic + clean)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.innocent == {"ratten"}
    assert model.hits("what a r0tten plan") == {"r0tten": 1} and not model.hits("ratten")
