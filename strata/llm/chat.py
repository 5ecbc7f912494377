"""Logged conversations rendered for training, each once and in its longest form.

Chat services log a snapshot of the whole conversation after every turn, so a corpus
holds each conversation many times, as prefixes of its final form. A running hash over
the turns names every prefix. A conversation whose full hash is a proper prefix of
another is a snapshot and goes; of equal conversations the one with the smallest id stays.

Only hashes take part in finding the snapshots. They are made distinct before the
anti-join, so a greeting that opens millions of conversations is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"


def _ordered(turns: DataFrame, *payload: str) -> DataFrame:
    """Turns numbered from 1 within their conversation; a row logged twice counts once."""
    order = Window.partitionBy("conversation").orderBy("turn", "one", "two")
    again = F.lag("one").over(order).eqNullSafe(F.col("one")) & F.lag("two").over(order).eqNullSafe(F.col("two")) & F.lag("turn").over(order).eqNullSafe(F.col("turn")) & (F.row_number().over(order) > 1)
    once = turns.withColumn("again", again).where(~F.col("again"))
    return once.select("conversation", F.row_number().over(order).alias("place"), "one", "two", *payload)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Per kept conversation: ``conversation``, ``n_turns`` and ``n_copies`` (equal ones, itself included)."""
    order = Window.partitionBy("conversation").orderBy("place")
    so_far = [F.bit_xor(F.xxhash64("place", c)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("one", "two")]
    prefixes = _ordered(turns).select("conversation", "place", *so_far, F.lead("place").over(order).isNull().alias("whole"))
    whole = prefixes.where("whole").groupBy("one", "two").agg(F.min("conversation").alias("conversation"), F.max("place").alias("n_turns"), F.count("*").alias("n_copies"))
    proper = prefixes.where("NOT whole").select("one", "two").distinct()
    return whole.join(proper, ["one", "two"], "left_anti").select("conversation", "n_turns", "n_copies")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside a text are broken up, so that no text can pose as a turn."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit(OPEN), F.lit("< |"))
    return F.concat(F.lit(OPEN), plain(role), F.lit(CLOSE + "\n"), plain(text), F.lit(f"\n{OPEN}end{CLOSE}\n"))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``chat`` of every maximal conversation.

    Turns go by ``turn``, NULL first; turns with the same number go in a fixed order of
    their content. Rows equal in all four columns count once. NULL roles and texts differ
    from empty ones when conversations are compared and are rendered as empty. A
    conversation is one row, ``part`` 0. On request, one of more than ``turns_per_part`` turns has several,
    whose ``chat`` values joined are the whole. Rows without a conversation id are left out.
    """
    content = [F.col(role).isNull(), F.col(role), F.col(text).isNull(), F.col(text)]
    turns = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.xxhash64(*content).alias("one"), F.xxhash64(F.lit(1), *content).alias("two"), render_turn(F.col(role), F.col(text)).alias("said"),
    )
    kept = maximal_conversations(turns.drop("said")).withColumnRenamed("conversation", "kept")
    ordered = _ordered(turns.join(kept, F.col("conversation") == F.col("kept")), "said", "n_turns", "n_copies")
    part = F.floor((F.col("place") - 1) / turns_per_part).cast("int") if turns_per_part else F.lit(0)
    said = F.array_sort(F.collect_list(F.struct("place", "said")))
    return (
        ordered.groupBy("conversation", part.alias("part"))
        .agg(F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"), F.array_join(F.transform(said, lambda x: x["said"]), "").alias("chat"))
        .withColumnRenamed("conversation", "conv_id")
    )
