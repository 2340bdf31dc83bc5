"""Near duplicates: MinHash signatures joined within a Hamming radius.

A signature has ``CHUNKS`` chunks of ``CHUNK_VALUES`` b-bit values. Two
signatures that differ in fewer than ``CHUNKS * (ERRORS + 1)`` values agree in
some chunk but for ``ERRORS`` value at most (pigeonhole), so a document is filed
under each chunk with each single value left out, and every pair within that
radius shares a key. Pairs found are confirmed on their full shingle sets.

Groups of copies never become all pairs. Texts with equal shingle sets form one
class first. Under each key every class meets the key's smallest class; links
found that way join most of a group. What is left are pairs under a shared key
whose classes are still in different components. Under keys of few classes all
of those are tested. Classes under crowded keys meet by their rarest shingles
instead, which finds every similar pair (``rare_shingle_pairs``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.shingles import Shingler, mixed
from fleetlens.llm.tables import pinned

CHUNKS = 7
CHUNK_VALUES = 5
VALUES = CHUNKS * CHUNK_VALUES
BITS = 16
#: Classes under one key, at most, whose pairs are tested without looking for
#: shared rare shingles first.
FEW_CLASSES = 12
#: Pairs whose signatures differ in more values are not confirmed: at a
#: similarity of 0.8 the difference is 7 on average with a deviation of 2.4, so
#: 20 lies over five deviations above.
MOST_DIFFERENT = 20
_SEEDS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set, ``BITS`` bits each."""
    return np.array([mixed(shingles ^ seed).min() for seed in _SEEDS]) & np.uint64((1 << BITS) - 1)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (digest of the set; null if it is
    empty) and ``signature`` of every document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            sets = [shingler(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": [signature(s).astype(np.int32) if len(s) else None for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` (distinct hashes) of every document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"],
                                "shingles": [shingler(text).view(np.int64) for text in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(cut, "id long, shingles array<long>")


def chunk_keys(classes: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``signature``: a row per chunk and left-out value."""
    value = [F.get("signature", F.lit(i)) for i in range(VALUES)]
    keys = [F.xxhash64(F.lit(chunk * CHUNK_VALUES + out),
                       *[value[chunk * CHUNK_VALUES + k] for k in range(CHUNK_VALUES) if k != out])
            for chunk in range(CHUNKS) for out in range(CHUNK_VALUES)]
    return classes.select(F.explode(F.array(*keys)).alias("key"), "id")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int,
              percent: int) -> DataFrame:
    """The distinct pairs (``a``, ``b``) whose shingle sets have a Jaccard
    similarity of ``percent`` hundredths or more."""
    size_a, size_b = F.col("n_a"), F.col("n_b")
    different = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x != y), lambda x: x))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("signature").alias(f"sig_{name}"))

    close = pinned(pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                   .where(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
                   .where(different <= MOST_DIFFERENT).select("a", "b"))
    wanted = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    sets = pinned(shingle_sets(docs.join(wanted, "doc_id", "left_semi"), width))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b")
    return (close.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .where(100 * shared >= percent * (both - shared)).select("a", "b"))


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``component`` that can be similar.

    ``sets`` has ``id``, ``component`` and ``shingles``. With each set ordered
    from its rarest shingle on, the first shingle that two similar sets share
    stands early in both: enough shingles must follow it in either to make up
    the overlap that their sizes ask for. Edited copies of one text begin with
    shingles of their own, so those too far apart never meet.
    """
    each = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("h"))
    spread = each.groupBy("h").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("id").orderBy("holders", "h")
    left = F.col("n") - F.row_number().over(order) + 1
    # Shingles that one set alone holds count for the order but meet nothing.
    placed = pinned(each.join(spread, "h").withColumn("left", left).where("holders > 1")
                    .where(100 * F.col("left") >= percent * F.col("n")))

    def side(name: str) -> DataFrame:
        return placed.select("h", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "component", "n", "left")])

    smaller = side("a").where((100 + percent) * F.col("left_a") >= 2 * percent * F.col("n_a"))
    return (smaller.join(side("b"), "h")
            .where("n_a <= n_b and component_a != component_b")
            .where((100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents of similar word-shingle sets and name their components.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (the document is that smallest one). Null and empty texts have no
    shingles and are linked with nothing. Rows without a ``doc_id`` are left
    out; rows that repeat one must repeat its text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = pinned(signatures(docs, width))
    class_ids = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    classes = pinned(signed.join(class_ids, "set_id").where("doc_id = id")
                     .select("id", "n_shingles", "signature").dropDuplicates(["id"]))

    keys = pinned(chunk_keys(classes))
    shared = (keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last"))
              .where("a != last").select("key", "a"))
    met = pinned(keys.join(shared, "key"))
    stars = met.where("a != id").select("a", F.col("id").alias("b"))
    links = pinned(confirmed(stars, classes, docs, width, percent))

    grouped = connected_components(links)
    placed = (met.join(grouped, met["id"] == grouped["node"], "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    apart = (placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                       F.count(F.lit(1)).alias("classes"))
             .where("first != last").select("key", "classes"))
    open_keys = pinned(placed.join(apart, "key"))
    few = open_keys.where(F.col("classes") <= FEW_CLASSES)
    near = (few.select("key", F.col("id").alias("a"), F.col("component").alias("component_a"))
            .join(few.select("key", F.col("id").alias("b"), F.col("component").alias("component_b")), "key")
            .where("a < b and component_a != component_b").select("a", "b"))
    crowded = pinned(open_keys.where(F.col("classes") > FEW_CLASSES).select("id", "component").distinct())
    crowd = shingle_sets(docs.join(crowded.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), width)
    far = rare_shingle_pairs(crowd.dropDuplicates(["id"]).join(crowded, "id"), percent)
    more = confirmed(near.union(far), classes, docs, width, percent)
    components = connected_components(links.union(more))

    component_id = F.coalesce("component", "id", "doc_id")
    return (signed.join(class_ids, "set_id", "left")
            .join(components, F.col("id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"),
                    (F.col("doc_id") == component_id).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component of near duplicates; rows
    without a ``doc_id`` stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
