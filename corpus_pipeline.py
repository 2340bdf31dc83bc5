"""From raw documents to a training mix, one stage after the other.

Each stage is a function of the session, the documents its predecessor kept and
the folder of the tables. ``run`` writes every stage's result to shared storage
and reads it again, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import without_benchmark_leaks
from fleetlens.llm.exact_dedup import without_exact_duplicates
from fleetlens.llm.language_id import UNKNOWN, document_languages, fit_languages
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_dedup import without_near_duplicates
from fleetlens.llm.tables import corpus_table, written

#: A document whose best language is less likely than this, on the mean of its
#: words, is in none of them.
LEAST_LANGUAGE_SCORE = 0.35


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a known language; those without a word go."""
    found = document_languages(docs, fit_languages(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_leaks(docs, corpus_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, with how often each is read.

    Rows are told apart by id and text together, so those without an id take part
    like all others. Rows that repeat both are read equally often.
    """
    row_key = F.xxhash64("doc_id", "text")
    chosen = (mix_sources(docs.withColumn("doc_id", row_key)).groupBy(F.col("doc_id").alias("row_key"))
              .agg(F.max("repeats").alias("repeats")).where("repeats > 0"))
    return docs.withColumn("row_key", row_key).join(chosen, "row_key").select(*docs.columns, "repeats")


STAGES = [
    ("identify language", identify_language),
    ("remove copies", remove_copies),
    ("remove near copies", remove_near_copies),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
