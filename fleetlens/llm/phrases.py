"""Phrases whose words belong together: collocations of each language.

A phrase can be frequent only if its parts are. So phrases grow word by word from
those whose parts passed. Hashes are counted first. Then one pass over the texts takes from
every word on the longest phrase whose hash is frequent, and Spark sums equal ones. They hold
all frequent phrases at their beginning. Each task puts its share of them into double-array
tries of bounded size, where numpy moves the states of all at once, letter by letter,
and counts the phrases that end on the way; Spark sums the counts of all tries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned

LEAST_COUNT, MOST_WORDS, MOST_PHRASES = 10, 3, 2000
#: A phrase goes if a longer one around it is at least this often as frequent, in percent.
COVERED = 50
#: Longest phrases that are counted in one trie.
TRIE_PHRASES = 1_000_000
#: Nodes of a trie that are given places at once.
PLACED = 500_000
#: Bits of the table that tells which hashes are frequent: 32 MB. It never denies a
#: frequent phrase; the more there are, the more others it lets through to be counted.
FILTER_BITS = 1 << 28
#: Bytes of text that a task works on at once, but for longer texts.
SLICE_BYTES = 1 << 21
NO_LANGUAGE = "und"

_SPACE, _BREAK = 32, 10
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n long"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


@dataclass
class Words:
    """The words of many texts: ``data`` holds them in lower case, one space between
    words of a piece and a line break between pieces."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray      # of each word, its place in ``langs``
    langs: list[str]

    def following(self, words: int) -> np.ndarray:
        """Words that begin a phrase of so many words, by position."""
        joined = (self.data[self.ends[:-1]] == _SPACE) & (self.starts[1:] == self.ends[:-1] + 1)
        count = max(len(self.starts) - words + 1, 0)
        return np.flatnonzero(np.logical_and.reduce([np.ones(count, bool), *(joined[k:k + count] for k in range(words - 1))]))

    def hashes(self, at: np.ndarray, words: int) -> np.ndarray:
        """A 64-bit hash of each phrase with its language."""
        salts = np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs], np.uint64)
        out = salts[self.lang[at]] + np.uint64(words)
        own = self._word_hashes()
        for k in range(words):
            out = _mixed(out * _FACTOR + own[at + k])
        return out

    def _word_hashes(self) -> np.ndarray:
        if not hasattr(self, "_own"):
            out, longest = np.zeros(len(self.starts), np.uint64), self.ends - self.starts
            alive = np.arange(len(self.starts))
            for k in range(int(longest.max(initial=0))):
                alive = alive[longest[alive] > k]
                out[alive] = _mixed((out[alive] + self.data[self.starts[alive] + k]) * _FACTOR)
            self._own = out
        return self._own

    def counted(self, at: np.ndarray, words: int) -> pa.RecordBatch:
        """Each distinct phrase of so many words that starts ``at`` these words."""
        _, first, n = np.unique(self.hashes(at, words), return_index=True, return_counts=True)
        first = at[first]
        return self.batch(first, self.ends[first + words - 1], n)

    def listed(self, at: np.ndarray, words: int, table: np.ndarray) -> np.ndarray:
        """Those of the phrases ``at`` these words whose bit is set in ``table``."""
        bit = self.hashes(at, words) & np.uint64(FILTER_BITS - 1)
        return at[table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1]

    def batch(self, words: np.ndarray, ends: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        starts = self.starts[words]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        taken = self.data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
        phrase = pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(taken))
        lang = pa.DictionaryArray.from_arrays(self.lang[words], self.langs).cast(pa.string()) if self.langs \
            else pa.array([], pa.string())
        return pa.RecordBatch.from_arrays([lang, phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def split_words(langs: list[str | None], texts: list[str | None]) -> Words:
    joined = "\n".join(text or "" for text in texts) + "\n"
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass").translate(_LETTERS), np.uint8)
    before = np.concatenate(([_BREAK], data[:-1]))
    blank, blank_before = (data == _SPACE) | (data == _BREAK), (before == _SPACE) | (before == _BREAK)
    kept = ~((data == _SPACE) & blank_before)
    sizes = np.array([len((text or "").encode("utf-8", "surrogatepass")) + 1 for text in texts])
    names = [lang if lang is not None else NO_LANGUAGE for lang in langs]
    distinct = sorted(set(names))
    place = np.repeat(np.array([distinct.index(name) for name in names], np.int32), sizes)
    starting = ~blank & blank_before
    lang, starting = place[starting], starting[kept]
    data, blank = data[kept], blank[kept]
    starts = np.flatnonzero(starting)
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    return Words(data, starts, ends, lang, distinct)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a partition's texts, some megabytes at a time."""
    langs, texts, size = [], [], 0
    for part in (batch.slice(i, 100) for batch in batches for i in range(0, batch.num_rows, 100)):
        for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
            langs.append(lang)
            texts.append(text)
            size += len(text or "")
            if size >= SLICE_BYTES:
                yield split_words(langs, texts)
                langs, texts, size = [], [], 0
    if texts:
        yield split_words(langs, texts)


class Trie:
    """Phrases of several languages in a double array.

    The state after a letter is ``base[state] + letter``, if ``check`` there names
    the state before. ``phrase`` holds the number of the phrase that ends at a state,
    from 1. Every language has a first state of its own.
    """

    def __init__(self, phrases: pa.Table):
        """``phrases`` has the columns ``lang`` and ``phrase`` and no row twice."""
        phrases = phrases.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
        names = phrases["lang"].to_pandas()
        self.langs = names.unique().tolist()
        texts = pa.concat_arrays(phrases["phrase"].cast(pa.large_binary()).chunks or [pa.array([], pa.large_binary())])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1] \
            if len(texts) else np.zeros(1, np.int64)
        data, lengths = np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.diff(offsets)
        # Nodes in order of depth; phrases below one node stand side by side.
        node = names.map({lang: i for i, lang in enumerate(self.langs)}).to_numpy(np.int32)
        n, rows = len(self.langs), np.arange(len(texts))
        parents, letters, last = [], [], np.zeros(len(texts), np.int32)
        for depth in range(int(lengths.max(initial=0))):
            alive = lengths[rows] > depth
            rows, node = rows[alive], node[alive]
            letter = data[offsets[rows] + depth]
            new = np.ones(len(rows), bool)
            new[1:] = (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])
            parents.append(node[new])
            letters.append(letter[new])
            node = n - 1 + np.cumsum(new, dtype=np.int32)
            n += int(new.sum())
            last[rows] = node
        slot = self._place(n, np.concatenate([np.empty(0, np.int32), *parents]),
                           np.concatenate([np.empty(0, np.uint8), *letters]))
        self.size = len(texts)
        self.phrase = np.zeros(len(self.check), np.int32)
        self.phrase[slot[last]] = np.arange(1, self.size + 1)

    def _place(self, nodes: int, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The state of every node. Finds each a base at which no child meets another node's child: try
        places at random, those with most children first."""
        first, size = len(self.langs), 2 * nodes + 512
        base, slot = np.zeros(nodes, np.int32), np.arange(nodes, dtype=np.int32)
        check, claimed = np.full(size, -1, np.int32), np.empty(size, np.int32)
        check[:first] = -2
        # Children of one node stand side by side, since nodes are numbered by depth.
        begin = np.flatnonzero(np.diff(parents, prepend=-1)).astype(np.int32)
        members = np.diff(begin, append=len(parents)).astype(np.int32)
        rng = np.random.default_rng(1)
        for low, high in ((65, 256), (17, 64), (9, 16), (5, 8), (3, 4), (2, 2), (1, 1)):
            waiting = np.flatnonzero((members >= low) & (members <= high)).astype(np.int32)
            for left in np.split(waiting, range(PLACED, len(waiting), PLACED)):
                while len(left):
                    tried = rng.integers(0, size - 256, len(left), np.int32)
                    family = np.repeat(np.arange(len(left), dtype=np.int32), members[left])
                    child = (begin[left] - np.cumsum(members[left]) + members[left])[family] + np.arange(len(family))
                    spot = tried[family] + letters[child]
                    claimed[spot] = family
                    free = (claimed[spot] == family) & (check[spot] == -1)
                    fits = np.bincount(family, free, len(left)) == members[left]
                    good = fits[family]
                    base[parents[begin[left[fits]]]] = tried[fits]
                    slot[first + child[good]] = spot[good]
                    check[spot[good]] = parents[child[good]]
                    left = left[~fits]
        taken = np.flatnonzero(check >= 0)
        check[taken] = slot[check[taken]]
        self.check, self.base = check, np.zeros(size, np.int32)
        self.base[slot] = base
        return slot

    def count(self, words: Words, times: np.ndarray | None = None) -> pa.RecordBatch:
        """How often each phrase is in ``words``. With ``times``, one that starts at a word
        counts as often as this says."""
        first = {lang: i for i, lang in enumerate(self.langs)}
        state = np.array([first.get(lang, -1) for lang in words.langs], np.int32)[words.lang]
        if times is not None:
            state[times == 0] = -1
        word = np.flatnonzero(state >= 0)
        state, at = state[word], words.starts[word]
        n, where, end = (np.zeros(self.size + 1, np.int64) for _ in range(3))
        while len(word):
            letter = words.data[at]
            found = np.where((letter == _SPACE) | (letter == _BREAK), self.phrase[state], 0)
            hit = np.flatnonzero(found)
            if len(hit):
                n += np.bincount(found[hit], None if times is None else times[word[hit]], len(n)).astype(np.int64)
                where[found[hit]], end[found[hit]] = word[hit], at[hit]
            step = self.base[state] + letter
            alive = np.flatnonzero(self.check[step] == state)
            word, at, state = word[alive], at[alive] + 1, step[alive]
        seen = np.flatnonzero(n)
        return words.batch(where[seen], end[seen], n[seen])


def _summed(docs: DataFrame, count: Callable[[Words], Iterator[pa.RecordBatch]], schema: str = _COUNTS) -> DataFrame:
    """Sums of the ``n`` that ``count`` finds in each slice of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            yield from count(words)

    found = docs.select("lang", "text").mapInArrow(run, schema)
    return found.groupBy(*found.columns[:-1]).agg(F.sum("n").alias("n"))


def frequent_hashes(docs: DataFrame, least: int, most_words: int) -> np.ndarray:
    """A table of bits in which those of all phrases found ``least`` times are set."""
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    for sizes in [(1, 2), *((k,) for k in range(3, most_words + 1))]:
        # The first pass takes all phrases and needs no table.
        shared = docs.sparkSession.sparkContext.broadcast(table if sizes[0] > 2 else None)

        def hashed(words: Words, sizes: tuple = sizes, shared=shared) -> Iterator[pa.RecordBatch]:
            for k in sizes:
                at = words.following(k)
                for part in (0, 1) if k > 2 else ():
                    at = words.listed(at + part, k - 1, shared.value) - part
                found, n = np.unique(words.hashes(at, k), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

        bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
        rows = (_summed(docs, hashed, "hash long, n long").where(F.col("n") >= least)
                .groupBy(F.shiftright(bit, 6).alias("place"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")))
                     .alias("bits")).toArrow())
        table = table.copy()
        table[rows["place"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return table


def _beginnings(phrases: pa.Table) -> Iterator[pa.RecordBatch]:
    """Counts, by a trie, of the phrases that begin those of a table; the empty one stays."""
    empty = pc.equal(phrases["phrase"], "")
    yield from phrases.filter(empty).to_batches()
    phrases = phrases.filter(pc.invert(empty))
    if phrases.num_rows:
        words = split_words(phrases["lang"].to_pylist(), phrases["phrase"].to_pylist())
        sizes = pc.count_substring(phrases["phrase"], " ").to_numpy() + 1
        first, times = np.cumsum(sizes) - sizes, np.zeros(len(words.starts), np.int64)
        times[first] = phrases["n"].to_numpy()
        known = pa.Table.from_batches([words.counted(first[sizes >= k], k) for k in range(1, sizes.max() + 1)])
        yield Trie(known.select(["lang", "phrase"])).count(words, times)


def frequent_phrases(docs: DataFrame, least: int, most_words: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases found ``least`` times or more. The
    empty phrase counts all words of its language."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_hashes(docs, least, most_words))
    trie_phrases = TRIE_PHRASES

    def longest(words: Words) -> Iterator[pa.RecordBatch]:
        _, first, n = np.unique(words.lang, return_index=True, return_counts=True)
        yield words.batch(first, words.starts[first], n)
        size = np.zeros(len(words.starts), np.int32)
        for k in range(1, most_words + 1):
            size[words.listed(words.following(k), k, shared.value)] = k
        for k in range(1, most_words + 1):
            yield words.counted(np.flatnonzero(size == k), k)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in (batch.slice(i, trie_phrases) for batch in batches for i in range(0, batch.num_rows, trie_phrases)):
            if rows + batch.num_rows > trie_phrases:
                yield from _beginnings(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
            waiting.append(batch)
            rows += batch.num_rows
        if waiting:
            yield from _beginnings(pa.Table.from_batches(waiting))

    counts = _summed(docs, longest).mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return pinned(counts.where((F.col("n") >= least) | (F.col("phrase") == "")))


def _joined(words: Column | str, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                 most_phrases: int = MOST_PHRASES, covered: int = COVERED) -> DataFrame:
    """The ``most_phrases`` best phrases of every language in ``docs`` (``lang``, ``text``).

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and these into words at
    spaces and tabs, with A-Z in lower case. A phrase has 2 to ``most_words`` words of a
    piece and is found ``a`` times, at least ``least``. Cut in two parts found ``l`` and
    ``r`` times, it scores a million times ``a * a / (l * r)``, rounded down; the cut
    with the lowest score counts, the first of equal ones. Phrases go that lie in a
    longer one which is ``covered`` percent as frequent.

    Returns ``lang`` (null becomes ``und``), ``rank`` from 1 by score, count and phrase,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Null and empty texts have no words; repeated rows count each.
    """
    counts = frequent_phrases(docs, least, most_words)
    phrases = counts.select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    phrases = phrases.withColumn("size", F.size("words")).where("size > 1")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("first"),
                       _joined("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products of two counts may pass 64 bits.
    exact = {name: f"cast({name} as decimal(18,0))" for name in "alr"}
    score = F.expr("(1000000 * {a} * {a}) div ({l} * {r})".format(**exact))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(_joined("words", 1, F.col("size") - 1), _joined("words", 2, F.col("size") - 1)))
    around = (phrases.where("size > 2").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.*"))

    # A language's best phrases are among the best of each of its parts.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))) \
            .where(F.col("rank") <= most_phrases)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
