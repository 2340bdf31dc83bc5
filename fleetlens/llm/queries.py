"""The operators applied to the corpus tables of a folder.

Every function takes the session and the folder and returns one row per row of
its table, so results can be joined back by id.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import benchmark_leaks
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.html_text import page_texts
from fleetlens.llm.language_id import document_languages, fit_languages, held_out
from fleetlens.llm.licenses import license_notices, license_templates
from fleetlens.llm.merkle import BLOCK_LEVELS, document_leaf, merkle_versions
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_dedup import near_duplicates
from fleetlens.llm.phrases import collocations
from fleetlens.llm.quality import GOOD_QUALITY, document_quality, fit_quality
from fleetlens.llm.repeated_passages import without_repeated_passages
from fleetlens.llm.tables import corpus_table
from fleetlens.llm.toxicity import document_toxicity, fit_toxicity


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every page."""
    return page_texts(corpus_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "toxic")
    test = held_out(5, 0)
    model = fit_toxicity(docs.where(~test).join(labels, "doc_id"))
    return document_toxicity(docs, model).withColumn("held_out", test)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates(corpus_table(spark, root, "documents"), width=4)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return benchmark_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 3, 1, 2."""
    return mix_sources(corpus_table(spark, root, "documents"))


def licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents."""
    return license_notices(corpus_table(spark, root, "documents"), license_templates(spark))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates(corpus_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return without_repeated_passages(corpus_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    test = held_out(4, 2)
    return document_languages(docs, fit_languages(docs.where(~test))).withColumn("held_out", test)


def dataset_manifest(spark: SparkSession, root: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Merkle manifest of all documents, one tree per language. The texts of a third
    of them are put in lower case, to show that the manifest notices."""
    docs = corpus_table(spark, root, "documents")
    lowered = document_leaf(F.translate("text", ascii_uppercase, ascii_lowercase))
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered)
    found = merkle_versions(docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), document_leaf(F.col("text")).alias("leaf"),
        changed.alias("changed")), block_levels)
    folded = F.element_at("version", -1)
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "quality")
    test = held_out(4, 2)
    model = fit_quality(docs.where(~test).join(labels, "doc_id"))
    return document_quality(docs, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most closely tied phrases of each language."""
    return collocations(corpus_table(spark, root, "documents"))
