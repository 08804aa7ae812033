"""Chat logs to training text, without the snapshots that a growing conversation leaves behind.

A client that logs the whole conversation after every turn stores each one many times over. A rolling
hash over the first k turns names every beginning of a conversation; conversations whose full hash is a
beginning of a longer one are dropped by an anti-join, before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gapmap.storage import run_folder, write_and_reload

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that cannot open or close a turn by itself: its turn marks lose their first bar."""
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "<", 1)))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation that no other continues: conv_id, n_turns, copies and its rendered text.

    `turns` holds conv_id, turn, role and text. `copies` counts the equal conversations, of which the
    smallest id stays. Repeated rows count once; turns with equal numbers are ordered by role and text.
    A missing role is written as `unknown`, a missing text as empty. Turns without a conversation id
    form one conversation.
    """
    spark = turns.sparkSession
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = said.select("conv_id", F.row_number().over(in_order).alias("turns"), "turn", "role", "text")
    # each turn's hash holds its place, so that the running xor stands for the sequence so far
    one, two = F.xxhash64("turns", "role", "text"), F.xxhash64("text", "turns", "role", F.lit("second"))
    so_far = Window.partitionBy("conv_id").orderBy("turns")
    hashed = numbered.select("conv_id", "turns", one.alias("one"), two.alias("two")).select(
        "conv_id",
        "turns",
        F.bit_xor("one").over(so_far).alias("one"),
        F.bit_xor("two").over(so_far).alias("two"),
        F.lead("turns").over(so_far).isNull().alias("whole"),
    )
    beginnings = write_and_reload(hashed, run_folder(spark, "conversation-beginnings"))
    name = ["turns", "one", "two"]
    whole = beginnings.where("whole").groupBy(*name).agg(F.min("conv_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
    longest = whole.join(beginnings.where("not whole").select(*name).distinct(), name, "left_anti")
    rendered = F.concat(F.lit(TURN_START), _plain(F.col("role")), F.lit("\n"), _plain(F.col("text")), F.lit(f"{TURN_END}\n")).alias("line")
    kept = said.join(longest, F.col("conv_id").eqNullSafe(F.col("kept")))
    texts = kept.groupBy("conv_id").agg(
        F.first("turns").cast("long").alias("n_turns"),
        F.first("copies").alias("copies"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered))).alias("lines"),
    )
    return texts.select("conv_id", "n_turns", "copies", F.array_join("lines.line", "").alias("text"))
