"""Collapsing cumulative snapshots of conversations, then rendering the rest as training text.

Chat logs often store a conversation again after each turn, so most logged conversations are the
beginning of a longer one. A rolling hash over the turns gives every beginning of every conversation a
key; conversations whose own key is such a proper beginning are dropped, and only then is text built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.running import totals_before
from claimcast.llm.tables import saved

# Turns of a conversation that are handled together, and that one rendered part holds.
TURNS_A_PART = 1024


def _turns(log: DataFrame) -> DataFrame:
    """The logged turns of conversations, each with the part of its conversation that it falls into."""
    turns = log.where("conv_id is not null").select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text")
    return turns.withColumn("part", F.floor(F.col("turn") / TURNS_A_PART))


def longest_conversations(log: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logs`` of the conversations that are not the beginning of a longer one.

    Of conversations with the same turns the one with the smallest id stays, and ``n_logs`` counts them."""
    content = [F.col("role"), F.col("role").isNull(), F.col("text"), F.col("text").isNull()]
    turns = _turns(log).select("conv_id", "part", "turn", F.xxhash64(*content).alias("h"), F.hash(*content).alias("g"))
    order = [F.col("turn"), F.col("h"), F.col("g")]
    numbered = totals_before(turns.distinct(), "conv_id", "part", order, {"place": F.lit(1)})
    # A turn's hash depends on its place, so plain sums over the turns identify a beginning.
    placed = [F.xxhash64("place", "h", "g").cast("decimal(20,0)"), F.xxhash64("g", "h", "place").cast("decimal(20,0)")]
    rolling = saved(
        totals_before(numbered.withColumns({"p": placed[0], "q": placed[1]}), "conv_id", "part", [F.col("place")], {"p_before": F.col("p"), "q_before": F.col("q")}),
        "conversation_turns",
    )
    whole = rolling.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.sum("p").alias("p"), F.sum("q").alias("q"))
    distinct = whole.groupBy("n_turns", "p", "q").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logs"))
    beginnings = rolling.where("place > 0").select(F.col("place").alias("n_turns"), F.col("p_before").alias("p"), F.col("q_before").alias("q"))
    return distinct.join(beginnings.distinct(), ["n_turns", "p", "q"], "left_anti").select("conv_id", "n_turns", "n_logs")


def render_conversations(log: DataFrame) -> DataFrame:
    """One row per remaining conversation: ``conv_id, part, n_turns, n_logs, text``.

    Each turn becomes a role line, its text and an end mark. Conversations with turn numbers above
    1,023 are rendered in parts of that many numbers. A null role is rendered as ``unknown`` and a null
    text as empty, and a turn without a number counts as number 0; rows without a conv_id belong to no
    conversation and are left out. Repeated turns count once; different turns with the same number are ordered by role and text. An empty table gives
    an empty result."""
    turns = _turns(log)
    kept = saved(longest_conversations(log), "longest_conversations")
    parts = turns.select("conv_id", "part").distinct().join(kept, "conv_id")
    role = F.coalesce("role", F.lit("unknown"))
    line = F.concat(F.lit("<|"), role, F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    sort_key = F.struct("turn", "role", "text", line.alias("line"))
    return (
        turns.join(parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "n_logs")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("lines"))
        .select("conv_id", "part", "n_turns", "n_logs", F.array_join("lines.line", "").alias("text"))
    )
