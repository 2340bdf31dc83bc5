"""Reply trees formatted as chat transcripts with a loss mask.

Messages point to the message they answer. Every leaf ends one branch; the
branch's messages are found by doubling self-joins (each round joins the
ancestors known so far with jumps twice as long), so a thread of n messages
takes log2(n) rounds. Branches are ranked by score within their tree and each
one chosen becomes a transcript.

Turns read ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Control strings inside texts, of this template or other common ones, get a
backslash after their first character (one more if they have some already), so
texts are recovered exactly and never start or end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings without their first character, as a pattern.
_CONTROL = r"\|im_start\||\|im_end\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", r"$1$2$3")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations: each turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns with equal
    or null numbers follow each other by role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return (turns.select("conv_id", "role", "text", place.alias("place"))
            .select(F.struct("conv_id", "place").alias("message_id"),
                    F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place")))
                    .alias("parent_id"),
                    F.lit(0.0).alias("score"), "role", "text"))


def branches(messages: DataFrame) -> DataFrame:
    """``leaf``, ``message_id``, ``above``: every message on the way from each
    leaf to its root, ``above`` counting up from 0 at the leaf.

    A message whose parent is null or missing is a root. Raises ValueError if
    replies form a cycle.
    """
    nodes = messages.select("message_id", "parent_id")
    known = nodes.select(F.col("message_id").alias("parent_id"))
    jumps = pinned(nodes.join(known, "parent_id").select(F.col("message_id").alias("at"), F.col("parent_id").alias("up")))
    answered = jumps.select(F.col("up").alias("message_id")).distinct()
    paths = nodes.join(answered, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above"))
    reach, links = 1, jumps.count()
    while not jumps.isEmpty():
        if reach > links:
            raise ValueError("replies form a cycle")
        higher = paths.join(jumps, F.col("message_id") == F.col("at")).select(
            "leaf", F.col("up").alias("message_id"), (F.col("above") + reach).alias("above"))
        paths = pinned(paths.union(higher))
        onward = jumps.select(F.col("at").alias("up"), F.col("up").alias("top"))
        jumps = pinned(jumps.join(onward, "up").select("at", F.col("top").alias("up")))
        reach *= 2
    return paths


def chat_transcripts(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """Format the best branches of every reply tree.

    ``messages`` has a unique ``message_id``, ``parent_id``, ``score``, ``role``
    and ``text``. A branch scores the mean of its messages (null scores count
    nothing); ``per_tree`` keeps that many branches per tree, ties by leaf id,
    or all. Returns ``root``, ``leaf``, ``branch_score``, ``transcript`` and
    ``loss_spans``, the [start, end) code points of assistant texts. Null roles
    and texts count as empty.
    """
    line = Window.partitionBy("leaf").orderBy(F.col("above").desc())
    role = F.url_encode(F.coalesce("role", F.lit("")))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = (branches(messages).join(messages.drop("parent_id"), "message_id")
             .withColumn("head", F.concat(F.lit(START), role, F.lit("\n")))
             .withColumn("body", text)
             .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(line) - len(END)))
    turn = F.struct((-F.col("above")).alias("place"), F.concat("head", "body", F.lit(END)).alias("piece"),
                    F.col("message_id"), F.col("role").eqNullSafe(LEARNED_ROLE).alias("learned"),
                    (F.col("end") - F.length("body")).alias("start"), F.col("end"))
    grouped = turns.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"),
                                        F.avg("score").alias("branch_score"))
    learned = F.filter("turns", lambda t: t["learned"])
    formatted = grouped.select(
        F.element_at("turns", 1)["message_id"].alias("root"), "leaf", "branch_score",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("transcript"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"))
    if per_tree is None:
        return formatted
    best = Window.partitionBy("root").orderBy(F.col("branch_score").desc_nulls_last(), "leaf")
    return formatted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree).drop("rank")


def read_turns(transcript: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a transcript, in order."""
    pieces = F.split(transcript, START.replace("|", r"\|"))
    return F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END))).alias("text")))


def read_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescaped(transcript.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What a reader of each transcript gets back: ``leaf``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed per turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (transcripts
            .withColumn("turns", read_turns(F.col("transcript")))
            .withColumn("learned", read_loss_text(F.col("transcript"), F.col("loss_spans")))
            .select("leaf", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("transcript").cast("long").alias("formatted_chars")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and
    read the transcripts back; a row per ``conv_id`` with its digests."""
    read = transcript_digests(chat_transcripts(threads(conversations)))
    return read.select(F.col("leaf.conv_id").alias("conv_id"), *read.columns[1:])
