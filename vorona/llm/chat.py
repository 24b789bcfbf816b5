"""Dialogues of several participants, rendered once from each one's point of view.

For every participant the whole dialogue is written out with that speaker as
the assistant, the others as users under their own names, and a mask that
covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.operators.positions import with_positions

#: Turns that one output row holds at most, so that an endless dialogue is many rows.
BLOCK_TURNS = 64


def escaped(text: Column) -> Column:
    """Text in which nothing reads as a mark: ``<|`` gets a backslash between its signs, as many as it had and one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _rendered(turn: Column, speaker: Column) -> Column:
    """One turn as (head, body, tail, trained)."""
    name = F.coalesce(F.regexp_replace(escaped(turn["role"]), r"\s+", " "), F.lit("unknown"))
    trained = turn["role"].eqNullSafe(speaker)
    head = (F.when(trained, F.lit("<|im_start|>assistant\n"))
            .when(name == "system", F.lit("<|im_start|>system\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))
    return F.struct(head.alias("head"), F.coalesce(escaped(turn["text"]), F.lit("")).alias("body"), trained.alias("trained"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every dialogue once per participant: conv_id, speaker, block, n_turns, text, mask.

    Participants are the distinct roles of a dialogue but ``system``, whose
    turns keep that name in every version.  ``mask`` is an array of
    (start, end) in characters of ``text``, end exclusive: the parts to train
    on, each with its end mark.  Dialogues longer than ``BLOCK_TURNS`` turns
    come in several rows, ``block`` 0, 1, ...  Marks within a turn are escaped,
    so that no text can pass for a turn of its own.

    Turns go by number, then role and text; turns without a number come in
    blocks of their own, -1, -2, ...  A null role speaks as the user ``unknown`` and has no version
    of its own; a null text is empty; turns without a dialogue id are left
    out; repeated turns stay.  A dialogue of nobody but the system and an
    empty table give no rows; other columns are ignored.
    """
    rows = (turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
            .where(F.col("conv_id").isNotNull()))
    speakers = rows.where(F.col("role") != "system").select("conv_id", F.col("role").alias("speaker")).distinct()
    # a turn's place in its dialogue decides its block, so no block is large however turns are numbered
    part = ["conv_id", "unnumbered"]
    placed = with_positions(rows.withColumn("unnumbered", F.col("turn").isNull()), [*part, "turn", "role", "text"], "place")
    starts = placed.groupBy(*part).agg(F.min("place").alias("start"))
    block = F.floor((F.col("place") - F.col("start")) / BLOCK_TURNS)
    blocks = (placed.join(starts, part)
              .groupBy("conv_id", F.when(F.col("unnumbered"), -1 - block).otherwise(block).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    end = F.lit("<|im_end|>")
    seen = blocks.join(speakers, "conv_id").select(
        "conv_id", "speaker", "block", F.transform("turns", lambda t: _rendered(t, F.col("speaker"))).alias("said"))
    text = F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], end, F.lit("\n"))), "")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        stop = start + F.length(turn["body"]) + F.length(end)
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(turn["trained"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return seen.select("conv_id", "speaker", "block", F.size("said").alias("n_turns"), text.alias("text"),
                       F.aggregate("said", nothing, add, lambda done: done["spans"]).alias("mask"))
