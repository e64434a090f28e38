r"""Chat formatting: conversations as training examples with a loss mask.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``.  Every assistant turn becomes
an example of its own: all turns before it are context, and only its reply is trainable.
A control string inside a text gets a backslash after its ``<``, so that a text can never
open or close a turn; reading takes the backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|`` wherever only backslashes stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, with every turn up to it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Returns
    ``conv_id``, ``example`` (the number of turns it holds), ``formatted``, the trainable
    part as ``loss_start`` and ``loss_end`` (code points, end exclusive), and ``complete``,
    true if it holds the whole conversation.  A conversation that doesn't end with an
    assistant turn has one more example without a trainable part, so no turn is lost.

    Null texts count as empty, null roles as empty roles that are never trained on.  Turns
    with equal numbers, repeated rows included, all stay, in the order of role and text;
    null turn numbers come first.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = conversations.select(
        "conv_id", "turn", "role", "text",
        F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), escape(text), F.lit(END)).alias("written"),
        F.length(escape(text)).alias("reply"))
    examples = turns.select(
        "conv_id", F.row_number().over(in_order).alias("example"),
        F.collect_list("written").over(so_far).alias("turns"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("complete"),
        (F.coalesce(F.col("role"), F.lit("")) == "assistant").alias("trained"), "reply")
    formatted = examples.where("trained or complete").withColumn("formatted", F.array_join("turns", ""))
    end = F.length("formatted") - len(END)
    return formatted.select("conv_id", "example", "formatted",
                            F.when(F.col("trained"), end - F.col("reply")).alias("loss_start"),
                            F.when(F.col("trained"), end).alias("loss_end"), "complete")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of structs of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    body = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda x: F.substr(x, F.lit(len(START) + 1)))
    return F.transform(body, lambda x: F.struct(
        F.url_decode(F.substring_index(x, "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text")))


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The text under an example's loss mask, as the conversation had it."""
    return unescape(F.substr(formatted, start + 1, end - start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples.

    ``turns_sha256`` covers role, line break, text and line break of every turn, in order;
    ``loss_sha256`` the trainable texts, each once, with nothing between them.
    """
    written_turns = F.array_join(F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", "example", F.length("formatted").cast("long").alias("chars"),
        F.when(F.col("loss_end").isNotNull(),
               trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))).alias("loss"),
        F.when(F.col("complete"), F.size(read_turns(F.col("formatted"))).cast("long")).alias("n_turns"),
        F.when(F.col("complete"), F.sha2(written_turns, 256)).alias("turns_sha256"))
    trained = F.filter(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"].isNotNull())
    per_conversation = read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(trained, lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
    return per_conversation.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations and report what reading them back gives."""
    return conversation_digests(training_examples(read_table(spark, folder, "conversations")))
