"""Benchmark passages inside training documents, by SimHash and shingles.

A document that holds a benchmark item has a window of the item's size whose
word shingles resemble the item's. Such a window shares at least one shingle
with the item, which places it: only windows aligned on a shared shingle are
fingerprinted. Window and item fingerprints meet in a multi-index Hamming join:
64 bits in ``RADIUS + 1`` blocks, of which one is equal for every pair within the
radius. The weighted similarity of the full shingle sets decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned, written

WIDTH = 5
#: At a similarity of 0.8 two SimHash values differ in 10 of 64 bits on average
#: with a deviation of 3.
RADIUS = 19
#: Bits 0 and 32: two counters that add up inside one long. Each has room for a
#: weight of 2^31, more than the shingles of the longest text reach.
_COUNTERS = 0x0000000100000001


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """Hashes of every run of ``width`` words, in order; words are lower-case
    letters and digits. Null and shorter texts give an empty array or null."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    hashes = F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))

    def runs(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))),
                           lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, width)]))

    # An outer array of one element, so that the words are hashed once per text
    # and not once per run.
    return F.get(F.transform(F.array(hashes), runs), F.lit(0))


def fingerprints(shingles: DataFrame, key: list[str]) -> DataFrame:
    """SimHash of each ``key`` from its rows (``h``, ``weight``).

    A bit is set if the hashes that have it outweigh the others. Each of 32 sums
    counts two bits at once, in 32 bits each.
    """
    spread = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_COUNTERS)) * F.col("weight"))
              .alias(f"s{j}") for j in range(32)]
    sums = shingles.groupBy(*key).agg(F.sum("weight").alias("total"), *spread)
    numbered = F.array(*[F.struct(F.lit(j).alias("bit"), F.col(f"s{j}").alias("counters")) for j in range(32)])

    def set_bits(bits: Column, group: Column) -> Column:
        for field in range(2):
            count = F.shiftrightunsigned(group["counters"], 32 * field).bitwiseAND(F.lit(0xFFFFFFFF))
            outweighs = (2 * count > F.col("total")).cast("long")
            bits = bits + F.call_function("shiftleft", outweighs, group["bit"] + 32 * field)
        return bits

    # Kept, as the joins that follow would work the bits out again for each use.
    return pinned(sums.select(*key, F.aggregate(numbered, F.lit(0).cast("long"), set_bits).alias("fingerprint")))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` blocks, each with its number."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.explode(F.array(*[
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)) * 64 + k
        for k, (low, high) in enumerate(zip(edges, edges[1:]))]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, or nearly so.

    Returns ``doc_id``, ``item_id``, ``start`` (shingle number of the best
    window) and ``similarity``: shared over total shingle weight, where
    shingles found in few items weigh most. Items of fewer than five words, or
    null, are too short to tell a leak and match nothing, as do null and empty
    documents. Equal windows of a document count once; of equal similarities
    the first window is named.
    """
    spark = docs.sparkSession
    items = (benchmark.select("item_id", shingle_hashes(F.col("text")).alias("hashes"))
             .where("size(hashes) > 0").withColumn("length", F.size("hashes"))
             .withColumn("item", F.xxhash64("item_id", "hashes")).dropDuplicates(["item"]))
    items = written(items, "benchmark-items")
    n_items = items.count()
    most = max(n_items, 1).bit_length()
    places = items.select("item", "length", F.posexplode("hashes").alias("at", "h"))
    # Rarer shingles weigh more: one step for each halving of the item count.
    rarity = F.greatest(F.lit(1), F.lit(most) - F.floor(F.log2(F.count_distinct("item"))))
    weights = places.groupBy("h").agg(rarity.cast("int").alias("weight"))
    anchors = written(places.select("h", "length", "at").distinct(), "benchmark-anchors")
    vocabulary = written(weights, "benchmark-weights")

    cut = docs.select("doc_id", shingle_hashes(F.col("text")).alias("hashes"))
    hits = (cut.select("doc_id", F.posexplode("hashes").alias("pos", "h"))
            .join(vocabulary.select("h"), "h"))
    hits = pinned(hits)
    holders = hits.select("doc_id").distinct()
    held = pinned(docs.join(holders, "doc_id", "left_semi")
                  .select("doc_id", shingle_hashes(F.col("text")).alias("hashes"))
                  .dropDuplicates(["doc_id"]))
    starts = (hits.join(anchors, "h")
              .select("doc_id", "length", (F.col("pos") - F.col("at")).alias("start")).distinct())
    windows = pinned(starts.join(held, "doc_id")
                     .withColumn("start", F.greatest(F.lit(0), F.least("start", F.size("hashes") - F.col("length"))))
                     .select("doc_id", "length", "start",
                             F.slice("hashes", F.col("start") + 1, F.col("length")).alias("window"))
                     .dropDuplicates(["doc_id", "length", "start"]))

    def weighted(rows: DataFrame) -> DataFrame:
        return (rows.join(vocabulary, "h", "left")
                .withColumn("weight", F.coalesce("weight", F.lit(most))))

    window_key = ["doc_id", "length", "start"]
    window_rows = pinned(weighted(windows.select(*window_key, F.explode(F.array_distinct("window")).alias("h"))))
    item_rows = pinned(weighted(items.select("item", "length", F.explode(F.array_distinct("hashes")).alias("h"))))
    item_prints = fingerprints(item_rows, ["item", "length"])
    window_prints = fingerprints(window_rows, window_key)
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    pairs = (window_prints.withColumn("block", _blocks("fingerprint"))
             .join(item_prints.withColumnRenamed("fingerprint", "item_fingerprint")
                   .withColumn("block", _blocks("item_fingerprint")), ["length", "block"])
             .where(apart <= RADIUS).select(*window_key, "item").distinct())

    totals = window_rows.groupBy(*window_key).agg(F.sum("weight").alias("window_weight"))
    item_totals = item_rows.groupBy("item").agg(F.sum("weight").alias("item_weight"))
    similarity = F.col("shared") / (F.col("window_weight") + F.col("item_weight") - F.col("shared"))
    scored = (pairs.join(window_rows, window_key)
              .join(item_rows.select("item", "h"), ["item", "h"])
              .groupBy(*window_key, "item").agg(F.sum("weight").alias("shared"))
              .join(totals, window_key).join(item_totals, "item").join(items.select("item", "item_id"), "item")
              .withColumn("similarity", similarity).where(F.col("similarity") >= threshold))
    best = F.min(F.struct((-F.col("similarity")).alias("loss"), "start")).alias("best")
    return (scored.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", F.col("best.start").alias("start"),
                    (-F.col("best.loss")).alias("similarity")))


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a
    ``doc_id`` stay."""
    dropped = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
