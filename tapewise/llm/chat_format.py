"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trainable.  Written out, the examples of one
conversation grow with the square of its turns, so its formatted turns are kept
once, as a transcript.  An example is a beginning of the transcript and says
where its reply stands; `example_texts` writes examples out.

A formatted turn is `<|im_start|>role`, a line break, the text, `<|im_end|>` and
a line break.  Inside roles and texts a `<|` becomes `<\\|`, so that nothing in
them can pass for a mark.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
REPLIES = "assistant"
# A line break in a role, which would otherwise end it.
ROLE_BREAK = "<|n|>"
# Turns with so many neighbouring numbers are placed together, so that no task orders a whole conversation.
PLACED_TOGETHER = 64


def escaped(text: Column) -> Column:
    """`text` without `<|`: a backslash more stands between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def transcripts(conversations: DataFrame) -> DataFrame:
    """The formatted turns: conv_id, place (from 0), role, formatted, start (characters before it in the conversation).

    Turns go by number, those without one last, and turns of equal number by
    role and text.  A null role or text is empty, repeated rows each count, and
    rows without a conv_id are one conversation.  Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        "conv_id", "turn", F.floor(F.col("turn") / PLACED_TOGETHER).alias("part"), role.alias("role"),
        F.concat(F.lit(BEGIN), F.replace(escaped(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"), escaped(text),
                 F.lit(END)).alias("formatted"))
    before = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = (turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.sum(F.length("formatted")).alias("size"))
             .select(F.col("conv_id").alias("c"), F.col("part").alias("p"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("turns_before"),
                     F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size_before")))
    within = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_last("turn"), "role", "formatted")
    size = F.sum(F.length("formatted")).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.length("formatted")
    placed = turns.select("conv_id", "part", "role", "formatted", (F.row_number().over(within) - 1).alias("i"), size.alias("size"))
    return (placed.join(parts, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("part").eqNullSafe(F.col("p")))
            .select("conv_id", (F.col("turns_before") + F.col("i")).alias("place"), "role", "formatted",
                    (F.col("size_before") + F.col("size")).alias("start")))


def chat_examples(transcript: DataFrame) -> DataFrame:
    """One example for each assistant turn: conv_id, n_turns, n_chars, loss_start, loss_end.

    An example is the first n_turns turns and n_chars characters of its
    conversation's transcript, of which [loss_start, loss_end) is trainable.
    Turns that no reply follows make one more example without a trainable part.
    """
    stop = F.col("start") + F.length("formatted")
    text_start = F.col("start") + F.locate("\n", F.col("formatted"))
    replies = transcript.where(F.col("role") == REPLIES).select(
        "conv_id", (F.col("place") + 1).alias("n_turns"), stop.alias("n_chars"), text_start.alias("loss_start"),
        (stop - len(END)).alias("loss_end"))
    rest = (transcript.groupBy("conv_id")
            .agg((F.max("place") + 1).alias("n_turns"), F.max(stop).alias("n_chars"),
                 (F.max(F.when(F.col("role") == REPLIES, F.col("place"))) + 1).alias("answered"))
            .where("answered is null or answered < n_turns")
            .select("conv_id", "n_turns", "n_chars", F.col("n_chars").alias("loss_start"), F.col("n_chars").alias("loss_end")))
    return replies.union(rest)


def example_texts(transcript: DataFrame, examples: DataFrame) -> DataFrame:
    """`examples` written out: conv_id, n_turns, text, loss_start, loss_end."""
    turns = transcript.select(F.col("conv_id").alias("c"), "place", "formatted")
    return (examples.join(turns, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") < F.col("n_turns")))
            .groupBy("conv_id", "n_turns", "loss_start", "loss_end")
            .agg(F.sort_array(F.collect_list(F.struct("place", "formatted"))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join("turns.formatted", "").alias("text"), "loss_start", "loss_end"))


def conversations_read_back(transcript: DataFrame, examples: DataFrame) -> DataFrame:
    """What a trainer finds in the examples of each conversation, with marks and escapes undone.

    conv_id, n_turns, turns_sha256 (of role, line break, text and line break of
    each turn), loss_chars and loss_sha256 (all trainable text), formatted_chars
    (of all examples together).  Turns stream through the digests one by one.
    """
    ends = examples.select(F.col("conv_id").alias("c"), (F.col("n_turns") - 1).alias("last"), "n_chars", "loss_start", "loss_end")
    turns = (transcript.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("last")), "left")
             .select("conv_id", "place", "formatted", F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
                     F.coalesce(F.col("loss_start") - F.col("start"), F.lit(0)).alias("loss_start"),
                     F.coalesce(F.col("loss_end") - F.col("start"), F.lit(0)).alias("loss_end"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place"))
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        conv_id, n_turns = None, 0

        def row():
            return conv_id, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

        for batch in batches:
            found = []
            ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for this, place, formatted, n_chars, start, end in zip(ids, *[batch[c] for c in batch.columns[1:]]):
                if not place:
                    if n_turns:
                        found.append(row())
                    conv_id, n_turns, loss_chars, formatted_chars, all_turns, loss = this, 0, 0, 0, sha256(), sha256()
                role, text = formatted[len(BEGIN):-len(END)].split("\n", 1)
                all_turns.update(f"{unescaped(role.replace(ROLE_BREAK, chr(10)))}\n{unescaped(text)}\n".encode())
                trained = unescaped(formatted[start:end])
                loss.update(trained.encode())
                n_turns, loss_chars, formatted_chars = n_turns + 1, loss_chars + len(trained), formatted_chars + n_chars
            yield pd.DataFrame(found, columns=columns)
        if n_turns:
            yield pd.DataFrame([row()], columns=columns)

    return turns.mapInPandas(read, f"conv_id {dict(transcript.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
                                   "loss_chars long, loss_sha256 string, formatted_chars long")
