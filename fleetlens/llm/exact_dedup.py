"""Exact duplicates: a tree of merges over sorted runs of text digests.

Every document becomes a short digest row. The rows are dealt into runs; each
run is sorted by digest and reduced to one row per digest, then runs are merged
several at a time, level by level, until one is left. A text copied into a
third of all documents is thus reduced in every run before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned

#: Characters ignored when texts are compared: space, tab, line feed, vertical
#: tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
RUNS = 64
FAN_IN = 8
KEY = ["digest", "second_digest"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, SHA-256 of the text without white
    space, a second independent digest that verifies the first, and the
    length of the text as it stands. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, SPACE, "")
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.unhex(F.sha2(bare, 256)).alias("digest"),
                       F.xxhash64(bare).alias("second_digest"),
                       F.length(text).alias("n_chars"))


def merge_digest_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: ``KEY``, ``group_size`` and ``keep_id``.

    The survivor of a group is the row with the longest text, then the
    smallest id; an id that is null comes last.
    """
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id"))
    run = F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(runs))
    level = (digests.groupBy(*KEY, run.alias("run"))
             .agg(F.count(F.lit(1)).alias("group_size"), F.min(best).alias("best")))
    while runs > 1:
        runs //= fan_in
        merged = F.pmod("run", F.lit(max(runs, 1)))
        level = (level.groupBy(*KEY, merged.alias("run"))
                 .agg(F.sum("group_size").alias("group_size"), F.min("best").alias("best")))
    return level.select(*KEY, "group_size", F.col("best.doc_id").alias("keep_id"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal without white space.

    Returns a row per input row: ``doc_id``, ``keep_id`` (the row of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256``. Empty and null
    texts form one group. Rows that repeat a ``doc_id`` count one by one in
    ``group_size`` and share the decision of that id. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    digests = pinned(text_digests(docs, id_col, text_col))
    groups = merge_digest_runs(digests).where("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, KEY, "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts.

    Rows without a ``doc_id`` stay, since no decision can name them, but of rows
    that repeat both ``doc_id`` and text, null or not, one stays.
    """
    found = pinned(exact_duplicates(docs))
    dropped = found.where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id", "text_sha256").count().where("count > 1")
    # Whole rows are shuffled only if some are repeated.
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])
