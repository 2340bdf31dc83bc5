"""Passages that repeat across documents, removed byte by byte.

A passage is a string of ``LENGTH`` bytes. Sorting every suffix of a corpus would
move many times its size, so only those that can have an equal are sorted:

1. A passage is filed under its anchor, the least hash among its strings of 16
   bytes. Equal passages have equal anchors. Neighbouring passages with one anchor
   form a run, and the bytes under a run are its context.
2. Of equal contexts the smallest document keeps its copy. Anchors of a single
   context or document are done.
3. The other contexts are brought together by anchor. Those that share no bytes beside
   it with another document are done. A difference-cover suffix array of the rest puts
   equal passages in adjacent places, where comparing their first bytes finds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mixed
from fleetlens.llm.suffix_array import suffix_array
from fleetlens.llm.tables import pinned

LENGTH = 50
#: Bytes of the strings that anchors are taken from.
ANCHOR = 16
#: Passages in one run at most, so that a run's repeats fit the bits of a long.
RUN = 32
#: Different contexts under one anchor from which on passages are compared by name.
CROWDED = 10_000
#: Text bytes worked on at once; few enough for a processor's cache.
PIECE = 1 << 16
#: Runs that one task gathers before it sends them on.
GATHERED = 1 << 20
#: Text bytes whose runs meet in one group.
SLICE_BYTES = 32 << 20
#: Symbols in one suffix array; whole anchors only, so a crowded one may add to it.
SORTED = 50_000

# What is known of a run: repeated as a whole, to be compared by suffixes or by names.
WHOLE, BY_SUFFIX, BY_NAME = (1 << RUN) - 1, 0, -1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of passages: first and last start, anchor, hash of the context, piece."""
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    context: np.ndarray
    piece: np.ndarray


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer."""
    values = data.astype(np.uint64)
    for width in (1, 2, 4):
        values = values[:-width] | values[width:] << np.uint64(8 * width)
    return values


def _offsets(length: int) -> list[int]:
    """Places of eight bytes that together cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _anchor_hashes(eights: np.ndarray) -> np.ndarray:
    return mixed(mixed(eights[:-8] * _FACTOR) + eights[8:])


def _anchor_names(hashes: np.ndarray) -> np.ndarray:
    """Least hashes are small ones; names use the whole range of 48 bits."""
    return (mixed(hashes) >> np.uint64(16)).view(np.int64)


def _passage_names(eights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    names = np.full(len(starts), length, np.uint64)
    for offset in _offsets(length):
        names = mixed(names * _FACTOR + eights[starts + offset])
    return names


def passage_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[Runs, np.ndarray]:
    """Runs of all passages of the pieces that end at ``ends``, and ``_eights`` of the data."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return Runs(none, none, none, none, none), none
    eights = _eights(data)
    least = _anchor_hashes(eights)
    covered, window = 1, length - ANCHOR + 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.ones(len(least), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return Runs(none, none, none, none, none), eights
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(new)
    stops = np.append(begins[1:], len(starts))
    for run in np.flatnonzero(stops - begins > RUN).tolist():
        new[begins[run]:stops[run]:RUN] = True
    begins = np.flatnonzero(new)
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    # The first and the last passage of a run overlap, so they cover its context.
    context = mixed(_passage_names(eights, first, length) * _FACTOR
                    + _passage_names(eights, last, length) + (last - first).astype(np.uint64))
    return Runs(first, last, _anchor_names(least[begins]), context.view(np.int64),
                np.searchsorted(ends, first, side="right")), eights


class Chunk(NamedTuple):
    """Bytes of several documents, or of a part of a long one."""
    data: np.ndarray
    ends: np.ndarray
    rows: np.ndarray      # of each piece, its row in the batch
    offsets: np.ndarray   # of each piece, its place in the document less that in the data


def chunks(texts: list[bytes], length: int) -> Iterator[Chunk]:
    """The texts in chunks of about ``PIECE`` bytes; parts of a text overlap, so that
    each of its passages lies in just one."""
    parts: list[bytes] = []
    rows, offsets, size = [], [], 0

    def chunk() -> Chunk:
        return Chunk(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]),
                     np.array(rows), np.array(offsets))

    for row, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PIECE):
            part = text[start:start + PIECE + length - 1]
            parts.append(part)
            rows.append(row)
            offsets.append(start - size)
            size += len(part)
            if size >= PIECE:
                yield chunk()
                parts, rows, offsets, size = [], [], [], 0
    if parts:
        yield chunk()


def _packed(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, which compresses well when they are small."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(blocks: pd.Series) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]
                           for b in blocks])


def _file_runs(batches: Iterator[pd.DataFrame], slices: int, length: int) -> Iterator[pd.DataFrame]:
    """Blocks of runs by slice of the anchors. Runs that repeat within what a task has
    gathered are known to be repeats; they go into slices below 0, spread by document."""
    held: list[np.ndarray] = []

    def blocks() -> pd.DataFrame:
        anchor, context, doc = np.concatenate(held, axis=1)
        order = np.lexsort((doc, context, anchor))
        anchor, context, doc = anchor[order], context[order], doc[order]
        same = np.zeros(len(order), bool)
        same[1:] = (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1])
        owner = doc[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        later = np.flatnonzero(same & (doc != owner) & (doc != np.roll(doc, 1)))
        # Within a slice the anchors still ascend, so that small steps can stand for them.
        out = []
        for rows, share in ((np.flatnonzero(~same), anchor), (later, doc)):
            slot = share[rows] % slices
            rows = rows[np.argsort(slot, kind="stable")]
            slot = np.sort(slot)
            for part in np.split(rows, np.flatnonzero(np.diff(slot)) + 1):
                if len(part):
                    number = int(share[part[0]] % slices)
                    out.append((number if share is anchor else -1 - number,
                                _packed(np.diff(anchor[part], prepend=0)) if share is anchor else b"",
                                _packed(context[part]), _packed(doc[part])))
        held.clear()
        return pd.DataFrame(out, columns=["slice", "anchors", "contexts", "docs"])

    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        for chunk in chunks([_bytes(t) for t in batch["text"]], length):
            runs, _ = passage_runs(chunk.data, chunk.ends, length)
            held.append(np.stack([runs.anchor, runs.context, ids[chunk.rows[runs.piece]]]))
            if sum(h.shape[1] for h in held) >= GATHERED:
                yield blocks()
    if held:
        yield blocks()


def _settle(group: pd.DataFrame, crowded: int) -> pd.DataFrame:
    """What is known of the runs of one slice; those without an equal are left out."""
    context, doc = _unpacked(group["contexts"]), _unpacked(group["docs"])
    if group["slice"].iloc[0] < 0:
        return pd.DataFrame({"doc_id": doc, "context": context, "repeats": WHOLE})
    anchor = np.concatenate([np.cumsum(_unpacked(pd.Series([b]))) for b in group["anchors"]])
    order = np.lexsort((doc, context, anchor))
    anchor, context, doc = anchor[order], context[order], doc[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = new_anchor | np.append(True, context[1:] != context[:-1])
    whole = doc != doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    # Of each context its smallest document; contexts of one document need no comparison.
    starts = np.flatnonzero(new_anchor[new])
    number = np.cumsum(new_anchor[new]) - 1
    owners = doc[new]
    differ = (np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts))[number]
    by_name = (np.diff(np.append(starts, len(owners))) > crowded)[number]
    return pd.DataFrame({
        "doc_id": np.concatenate([doc[whole], owners[differ]]),
        "context": np.concatenate([context[whole], context[new][differ]]),
        "repeats": np.concatenate([np.full(whole.sum(), WHOLE), np.where(by_name[differ], BY_NAME, BY_SUFFIX)])})


def _known_runs(batch: pd.DataFrame, length: int) -> Iterator[tuple[Chunk, Runs, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each chunk, the runs whose context the row lists, with the bits listed for it."""
    texts = [_bytes(t) if c is not None else b"" for t, c in zip(batch["text"], batch["contexts"])]
    listed = [np.empty(0, np.int64) if c is None else np.asarray(c, np.int64) for c in batch["contexts"]]
    bits = [np.empty(0, np.int64) if b is None else np.asarray(b, np.int64) for b in batch["repeats"]]
    for chunk in chunks(texts, length):
        runs, eights = passage_runs(chunk.data, chunk.ends, length)
        rows = np.unique(chunk.rows)
        row = np.repeat(rows, [len(listed[r]) for r in rows])
        keys = mixed(np.concatenate([listed[r] for r in rows]).view(np.uint64) + row.astype(np.uint64) * _FACTOR)
        keys, place = np.unique(keys, return_inverse=True)
        known = np.zeros(len(keys), np.int64)
        np.bitwise_or.at(known, place, np.concatenate([bits[r] for r in rows]))
        wanted = mixed(runs.context.view(np.uint64) + chunk.rows[runs.piece].astype(np.uint64) * _FACTOR)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = np.flatnonzero(keys[place] == wanted) if len(keys) else np.empty(0, np.int64)
        yield chunk, Runs(*(part[found] for part in runs)), known[place[found]], eights, rows


def _contexts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The bytes of the listed runs, once for each document."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        for chunk, runs, _, _, _ in _known_runs(batch, length):
            data = chunk.data.tobytes()
            yield pd.DataFrame({
                "anchor": runs.anchor, "context": runs.context, "doc_id": ids[chunk.rows[runs.piece]],
                "body": [data[a:b + length] for a, b in zip(runs.first.tolist(), runs.last.tolist())],
            }).drop_duplicates(["context", "doc_id"])


def _names(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """A name for every passage of the listed runs."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        for chunk, runs, _, eights, _ in _known_runs(batch, length):
            sizes = runs.last - runs.first + 1
            run = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pd.DataFrame({
                "name": _passage_names(eights, runs.first[run] + place, length).view(np.int64),
                "context": runs.context[run], "doc_id": ids[chunk.rows[runs.piece]][run], "repeats": 1 << place})


def may_repeat(bodies: list[bytes], anchors: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which bodies can have a passage in common with another document.

    A passage holds its anchor and half of its other bytes on at least one side of
    it, so bodies that share neither half with another document share no passage.
    """
    data = np.frombuffer(b"".join(bodies), np.uint8)
    ends = np.cumsum([len(b) for b in bodies])
    begins = np.append(0, ends[:-1])
    eights = _eights(data)
    body = np.repeat(np.arange(len(bodies)), ends - begins)[:len(eights) - 8]
    places = np.flatnonzero(_anchor_names(_anchor_hashes(eights)) == anchors[body])
    body, half = body[places], (length - ANCHOR) // 2
    left = places - half >= begins[body]
    right = places + ANCHOR + half <= ends[body]
    sides = np.concatenate([_passage_names(eights, places[left] - half, ANCHOR + half),
                            ~_passage_names(eights, places[right], ANCHOR + half)])
    body = np.concatenate([body[left], body[right]])
    order = np.argsort(sides)
    sides, body = sides[order], body[order]
    new = np.append(True, sides[1:] != sides[:-1])
    starts, owners = np.flatnonzero(new), docs[body]
    shared = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
    found = np.zeros(len(bodies), bool)
    found[body[shared[np.cumsum(new) - 1]]] = True
    return found


def repeats_by_suffix(bodies: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """Of each body, the bits of the passages that also start in a smaller document's."""
    data = np.frombuffer(b"\0".join(bodies), np.uint8).astype(np.int64) + 1
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes + 1) - sizes - 1
    data[begins[1:] - 1] = 257
    body = np.repeat(np.arange(len(bodies)), sizes + 1)[:-1]
    place = np.arange(len(data)) - begins[body]
    order = suffix_array(data)
    order = order[place[order] <= (sizes - length)[body[order]]]
    eights = _eights((data - 1).astype(np.uint8))
    new = np.zeros(len(order), bool)
    new[0] = True
    for offset in _offsets(length):
        words = eights[order + offset]
        new[1:] |= words[1:] != words[:-1]
    owners = docs[body[order]]
    smallest = np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
    later = order[owners > smallest]
    # Each bit is added once, and sums below 2^53 are exact.
    return np.bincount(body[later], 2.0 ** place[later], len(bodies)).astype(np.int64)


def _compare(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeats in one slice, a few anchors at a time."""
    group = group.drop_duplicates(["context", "doc_id"]).sort_values("anchor", kind="stable", ignore_index=True)
    group = group[may_repeat(group["body"].tolist(), group["anchor"].to_numpy(), group["doc_id"].to_numpy(),
                             length)].reset_index(drop=True)
    edges = np.append(np.flatnonzero(group["anchor"].diff().to_numpy() != 0), len(group))
    ends = np.append(0, np.cumsum(group["body"].str.len().to_numpy() + 1))
    repeats = np.zeros(len(group), np.int64)
    start = 0
    while start < len(group):
        stop = max(edges[np.searchsorted(ends[edges], ends[start] + SORTED, side="right") - 1],
                   edges[np.searchsorted(edges, start, side="right")])
        repeats[start:stop] = repeats_by_suffix(group["body"].iloc[start:stop].tolist(),
                                                group["doc_id"].to_numpy()[start:stop], length)
        start = stop
    return group[["doc_id", "context"]].assign(repeats=repeats)[repeats != 0]


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Take the listed passages out of the texts."""
    for batch in batches:
        edges: dict[int, np.ndarray] = {}
        for chunk, runs, known, _, rows in _known_runs(batch, length):
            run, place = np.nonzero(known[:, None] >> np.arange(RUN) & 1)
            inside = runs.first[run] + place <= runs.last[run]
            run, place = run[inside], place[inside]
            piece = runs.piece[run]
            starts, row = runs.first[run] + place + chunk.offsets[piece], chunk.rows[piece]
            cuts = np.searchsorted(row, np.append(rows, rows[-1] + 1))
            for r, a, b in zip(rows.tolist(), cuts[:-1], cuts[1:]):
                edges[r] = np.concatenate([edges.get(r, starts[:0]), starts[a:b]])
        out = []
        for row, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"])):
            data, starts = _bytes(text), edges.get(row, ())
            kept, runs, end, removed = hashlib.sha256(), 0, 0, 0
            if len(starts):
                # Starts ascend; a new span begins where one is past the end of the last.
                first = np.append(True, np.diff(starts) > length)
                begins, stops = starts[first], starts[np.append(first[1:], True)] + length
                for a, b in zip(begins.tolist(), stops.tolist()):
                    kept.update(data[end:a])
                    runs, end, removed = runs + 1, b, removed + b - a
            kept.update(data[end:])
            out.append((doc_id, len(data), removed, runs, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Remove bytes covered by a passage that also starts in a document with a
    smaller id.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept_sha256`` (of the bytes left). Texts are
    UTF-8; null counts as empty. Passages have ``length`` bytes, 32 at least; they are
    judged on the texts as given and never cross documents. Rows without a ``doc_id``
    are left out; rows that repeat one must repeat its text. ``crowded`` bounds what one
    suffix array holds of an anchor; beyond it passages are compared by 64-bit names.
    """
    if length < RUN:
        raise ValueError(f"passages of {length} bytes; {RUN} at least")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES

    filed = docs.mapInPandas(lambda batches: _file_runs(batches, slices, length),
                             "slice long, anchors binary, contexts binary, docs binary")
    marks = "doc_id long, context long, repeats long"
    found = pinned(filed.groupBy("slice").applyInPandas(lambda group: _settle(group, crowded), marks))

    def beside_texts(rows: DataFrame, how: str) -> DataFrame:
        listed = rows.groupBy("doc_id").agg(F.collect_list("context").alias("contexts"),
                                            F.collect_list("repeats").alias("repeats"))
        return docs.join(listed, "doc_id", how)

    bodies = beside_texts(found.where(F.col("repeats") == BY_SUFFIX), "inner").mapInPandas(
        lambda batches: _contexts(batches, length), "anchor long, context long, doc_id long, body binary")
    # Few enough anchors in a slice that its contexts fit a task many times over.
    repeats = found.where(F.col("repeats") == WHOLE).unionByName(
        bodies.groupBy((F.col("anchor") % (4 * slices)).alias("slice")).applyInPandas(
            lambda group: _compare(group, length), marks))
    many = found.where(F.col("repeats") == BY_NAME)
    if not many.isEmpty():
        named = beside_texts(many, "inner").mapInPandas(
            lambda batches: _names(batches, length), "name long, context long, doc_id long, repeats long")
        first = named.groupBy("name").agg(F.min("doc_id").alias("first"))
        repeats = repeats.unionByName(named.join(first, "name").where("doc_id > first")
                                      .groupBy("doc_id", "context").agg(F.bit_or("repeats").alias("repeats")))
    return beside_texts(repeats, "left").mapInPandas(
        lambda batches: _cut(batches, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
