"""Format conversations as training text with a loss mask.

The rows of a conversation are sorted by turn. Turns of one role that follow each
other become one block::

    <|im_start|>assistant
    first text<|im_part|>second text<|im_end|>

The text comes as segments with a flag: only what an assistant says is learnt from,
never a marker. Markers inside texts are escaped by a backslash after their ``<``,
and ``turns_of`` reads exactly the given roles and texts back from the formatted
string. Everything is a column expression, and each step is linear in the length of
a conversation.

Defined cases: a null text or role is an empty one; rows of the same turn are ordered
by role and text, null turns come first; repeated rows are turns of their own; rows
without an id are one conversation; a single conversation must fit one string (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """One backslash more between every ``<`` and ``|`` that only backslashes separate."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """The role on one line: its own backslashes and line ends are spelt out."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescaped(header), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def role_changes(turns: Column) -> Column:
    """The places, from 0, of turns whose role is not that of the turn before."""
    return F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (F.get(turns, i).role != F.get(turns, i - 1).role))


def merged_turns(turns: Column, starts: Column) -> Column:
    """Blocks (role, texts) of neighbouring turns with the same role, which begin at ``starts``."""
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(
        F.get(turns, a).role.alias("role"), F.transform(F.slice(turns, a + 1, b - a), lambda t: t.text).alias("texts")))


def segments_of(blocks: Column, learnt_role: str = "assistant") -> Column:
    """Pieces (text, loss) whose texts joined are the formatted conversation."""
    def block(b: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = piece(F.concat(F.lit(START), _header(b.role), F.lit("\n")), F.lit(False))
        texts = F.flatten(F.transform(b.texts, lambda text, i: F.array(
            piece(F.when(i > 0, F.lit(PART)).otherwise(F.lit("")), F.lit(False)), piece(escaped(text), b.role == learnt_role))))
        return F.concat(F.array(head), texts, F.array(piece(F.lit(END + "\n"), F.lit(False))))

    return F.filter(F.flatten(F.transform(blocks, block)), lambda s: s.text != "")


def format_conversations(conversations: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted): one row for each conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("starts", role_changes(F.col("turns")))
            .select("conv_id", merged_turns(F.col("turns"), F.col("starts")).alias("blocks"))
            .select("conv_id", segments_of(F.col("blocks"), learnt_role).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def block(b: Column) -> Column:
        head = F.substring_index(b, "\n", 1)
        texts = F.split(F.substr(b, F.length(head) + 2, F.length(b) - F.length(head) - 2 - len(END)), r"<\|im_part\|>", -1)
        return F.transform(texts, lambda text: F.struct(_role(head).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns and learnt text, read back from its formatted form:
    their number, length and SHA-256."""
    read = (format_conversations(conversations)
            .select("conv_id", turns_of(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
