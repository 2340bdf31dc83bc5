"""Mixing sources to target weights by fitting token budgets exactly.

A source whose target is k times its size plus a remainder is read k times in
full; the remainder is a subset-sum problem over document lengths. Documents
are counted by exact length, so the problem has one entry per distinct length,
however many documents there are. The remainder is shared over all lengths in
proportion, rounded-off shares by a seeded draw; a bounded-knapsack dynamic
program fits the last few documents.
The documents of each length are then chosen in a seeded random order.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned

WORD = r"[^\x20\x09-\x0D]+"
#: Most tokens that the dynamic program fits.
KNAPSACK_TOKENS = 1 << 16
#: Drawn documents that the program may exchange at first to meet a budget.
LAST_DOCS = 4
#: Parts into which the documents of one length are dealt for ranking.
RANK_BUCKETS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], epochs: float,
                   max_repeats: int) -> DataFrame:
    """Token target of each source: ``source``, ``source_size``, ``target``.

    The sources, in code-point order with null last, take the ``weights`` in
    turn and share ``epochs`` times all tokens. No target exceeds
    ``max_repeats`` times its source; what that frees is shared again by
    weight. With sources in the order of cap / weight, those below the water
    level ``level`` are full, and the level is the highest that any prefix of
    full sources gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(epochs)
    return (totals.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", (budget - full) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int | list[int] = 0) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to
    ``budget`` or as little below it as the dynamic program can reach.

    Every document has about the same chance: each size gives its proportional
    share, and what rounding leaves over goes to sizes in a seeded random order
    that weighs their rounded-off parts. The program fits the last few documents;
    only if it misses the budget does it get more of them to exchange.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    shares = [divmod(int(c) * budget, total) for c in counts]
    taken = np.array([whole for whole, _ in shares], dtype=np.int64)
    part = np.array([rest / total for _, rest in shares])
    dice = np.random.default_rng(seed).random(len(sizes))
    order = np.lexsort((dice, dice / np.maximum(part, 1e-12)))
    left = budget - int((sizes * taken).sum())
    drawn: list[int] = []
    for i in order:
        # Within reach of the program, the first document that does not fit ends the draw.
        if sizes[i] <= left:
            drawn.append(i)
            left -= int(sizes[i])
        elif left <= KNAPSACK_TOKENS:
            break
    best, missed, back = taken, budget + 1, LAST_DOCS
    while missed:
        kept = max(0, len(drawn) - back)
        open_tokens = left + int(sizes[drawn[kept:]].sum())
        while open_tokens > KNAPSACK_TOKENS and kept < len(drawn):
            open_tokens -= int(sizes[drawn[kept]])
            kept += 1
        trial = taken.copy()
        trial[drawn[:kept]] += 1
        still = _fill(sizes, counts, trial, open_tokens, np.concatenate((order[kept:], order[:kept])))
        if still < missed:
            best, missed = trial, still
        if kept == 0 or len(drawn) - kept < back:
            break
        back *= 4
    return best


def _fill(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, left: int, order: np.ndarray) -> int:
    """Add documents to ``taken``, sizes in the given order, that sum to ``left``
    or as little below it as possible; returns what is missing."""
    reach, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i in order:
        spare, bundle = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare > 0 and not reach >> left & 1:
            bundle = min(bundle, spare)
            steps.append((i, bundle, reach))
            reach |= reach << bundle * int(sizes[i]) & mask
            spare -= bundle
            bundle *= 2
    at = reach.bit_length() - 1
    missing = left - at
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * int(sizes[i])
    return missing


def _fit_source(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    lengths = lengths.sort_values("size", ignore_index=True)
    own_seed = [seed, zlib.crc32(lengths["source_key"].iloc[0].encode())]
    extra = fit_lengths(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["rest"].iloc[0]), own_seed)
    return lengths[["source_key", "size"]].assign(extra=extra)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), epochs: float = 1.5,
                max_repeats: int = 2, seed: int = 17, size: Column | None = None) -> DataFrame:
    """Choose how often each document enters a weighted mix of its sources.

    Returns a row per row of ``docs``: ``doc_id``, ``size`` (tokens),
    ``source_size``, ``target`` (its source's), ``repeats`` and ``taken``
    (tokens the mix takes, repeats counted). ``size`` defaults to the number
    of words between ASCII white space. Null and empty texts have size 0 and
    are repeated with the full passes of their source; null is a source of
    its own. The same documents and seed give the same mix.
    """
    words = word_count(F.col("text")) if size is None else size.cast("long")
    # A key that tells a null source from every text.
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = pinned(docs.select("doc_id", "source", source_key.alias("source_key"), words.alias("size")))
    lengths = pinned(sized.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("n")))

    totals = lengths.groupBy("source", "source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    keyed = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = (source_targets(totals.drop("source_key"), weights, epochs, max_repeats)
            .withColumn("source_key", keyed).drop("source")
            .withColumn("passes", passes.cast("long"))
            .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    plan = pinned(plan)

    extras = (lengths.where("size > 0").join(plan.select("source_key", "rest"), "source_key")
              .groupBy("source_key").applyInPandas(lambda rows: _fit_source(rows, seed), "source_key string, size long, extra long")
              .where("extra > 0"))

    # Rank within (source, size) in two steps, so that one very common length
    # is ranked by many tasks: place in the bucket, plus all earlier buckets.
    dice = F.xxhash64("doc_id", F.lit(seed))
    group = ["source_key", "size"]
    dealt = sized.withColumn("dice", dice).withColumn("bucket", F.pmod("dice", F.lit(RANK_BUCKETS)))
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (dealt.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .join(extras, group)
               .select(*group, "bucket", (F.col("extra") - F.col("before")).alias("open"))
               .where("open > 0"))
    in_bucket = Window.partitionBy(*group, "bucket").orderBy("dice", "doc_id")
    chosen = (dealt.withColumn("place", F.row_number().over(in_bucket))
              .join(buckets, [*group, "bucket"], "left")
              .join(plan.select("source_key", "source_size", "target", "passes"), "source_key"))
    repeats = F.col("passes") + F.coalesce(F.col("place") <= F.col("open"), F.lit(False)).cast("long")
    return (chosen.withColumn("repeats", repeats)
            .select("doc_id", "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))
