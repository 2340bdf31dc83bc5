"""Licence notices inside documents, by bigram similarity to templates.

Passages of a document are compared with licence templates by the Dice
coefficient of their word bigrams, repeats counted. Passages run across line
breaks and begin and end anywhere. One of a bigrams that shares s with a
template of b has the similarity 2 s / (a + b), which bounds its length and how
many of the template's bigrams it can lack. A document without any of the
template's longest bigrams, one more than that number, is passed over. The
documents are read in one pass and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import shingle_hashes
from fleetlens.llm.license_texts import NOTICES
from fleetlens.llm.tables import written


def _words(text: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def license_templates(spark: SparkSession, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """``license_id``, ``template`` rows of ``notices``."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    return spark.createDataFrame(rows, "license_id string, template string")


def _passages(hashes: Column, template: Column, threshold: float) -> Column:
    """For every bigram that a similar passage can begin with, the best such passage."""
    b, least, most = template["b"], template["least"], template["most"]

    def with_repeats(hits: Column) -> Column:
        # ``back``: a passage that begins after it has room for this bigram among
        # the template's copies.
        def back(hit: Column, i: Column) -> Column:
            near = F.slice(hits, F.greatest(F.lit(1), i + 1 - most), F.least(i, most))
            earlier = F.filter(near, lambda other: other["h"] == hit["h"])
            copies = F.size(F.filter(template["wanted"], lambda h: h == hit["h"]))
            return _once(earlier, lambda e: F.coalesce(F.get(e, F.size(e) - copies)["at"], F.lit(-1)))

        return F.transform(hits, lambda hit, i: F.struct(hit["at"].alias("at"), back(hit, i).alias("back")))

    def best_from(hits: Column, first: Column, i: Column) -> Column:
        inside = F.filter(F.slice(hits, i + 1, most),
                          lambda hit: (hit["at"] < first["at"] + most) & (hit["back"] < first["at"]))

        def passage(last: Column, n: Column) -> Column:
            dice = 2.0 * (n + 1) / (last["at"] - first["at"] + 1 + b)
            return F.struct((-dice * (n + 1)).alias("loss"), template["license_id"].alias("license_id"),
                            first["at"].alias("first"), last["at"].alias("last"), dice.alias("dice"))

        similar = F.filter(F.transform(inside, passage), lambda p: p["dice"] >= threshold)
        return F.when(F.get(hits, i + least - 1)["at"] < first["at"] + most, F.array_min(similar))

    hits = F.filter(F.transform(hashes, lambda h, i: F.when(
        F.array_contains(template["wanted"], h), F.struct(i.alias("at"), h.alias("h")))), lambda hit: hit.isNotNull())
    found = _once(_once(hits, with_repeats), lambda hits: F.transform(hits, lambda hit, i: best_from(hits, hit, i)))
    return F.filter(found, lambda p: p.isNotNull())


def license_notices(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that match a licence template.

    Returns a row per passage: ``doc_id``, ``line`` (from 0) that it begins in,
    ``license_id`` and ``dice``. Of passages that overlap, the one that shares
    most with its template stays (ties: the first identifier). Null and empty
    texts have no passages; texts or templates of fewer than two words have no
    bigrams and match nothing. Repeated rows of ``docs`` give repeated rows.
    """
    b = F.col("b")
    by_length = F.array_sort(F.transform("wanted", lambda h, i: F.struct(
        (-F.length(F.get("words", i)) - F.length(F.get("words", i + 1))).alias("shortness"), h.alias("h"))))
    sized = (templates.select("license_id", _words(F.col("template")).alias("words"),
                              shingle_hashes(F.col("template"), 2).alias("wanted"))
             .withColumn("b", F.size("wanted")).where("b > 0")
             .withColumn("least", F.ceil(b * threshold / (2 - threshold) - 1e-9).cast("int"))
             .withColumn("most", F.floor(b * (2 - threshold) / threshold + 1e-9).cast("int"))
             .withColumn("rare", F.slice(by_length, F.lit(1), b - F.col("least") + 1)["h"]))
    known = written(sized.agg(
        F.collect_list(F.struct("license_id", "b", "least", "most", "wanted")).alias("templates"),
        F.array_distinct(F.flatten(F.collect_list("rare"))).alias("rare")), "license-templates")

    # Generators keep filters from working the hashes and passages out again.
    hashed = docs.select("doc_id", "text", F.inline(F.array(F.struct(shingle_hashes(F.col("text"), 2).alias("hashes")))))
    near = hashed.join(F.broadcast(known), F.arrays_overlap("hashes", "rare"))

    def shares_enough(template: Column) -> Column:
        unique = F.array_distinct(template["wanted"])
        lacking = F.size(F.array_except(unique, F.col("hashes")))
        return lacking <= template["b"] - template["least"]

    found = F.array_sort(F.flatten(F.transform(
        F.filter("templates", shares_enough), lambda t: _passages(F.col("hashes"), t, threshold))))

    def add(kept: Column, new: Column) -> Column:
        meets = F.exists(kept, lambda old: (old["first"] <= new["last"] + 1) & (new["first"] <= old["last"] + 1))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(new)))

    apart = _once(found, lambda all_found: F.aggregate(all_found, F.slice(all_found, 1, 0), add))
    line_of_word = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(i, F.size(_words(line)))))
    return (near.select("doc_id", "text", F.explode(apart).alias("passage"))
            .select("doc_id", F.get(line_of_word, F.col("passage.first")).alias("line"),
                    "passage.license_id", "passage.dice"))
