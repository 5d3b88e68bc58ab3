"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations begin with are the prompt and are rendered once.
What follows is a completion for each side, cut into segments that say whether they
are trained on: answers of the assistant are, role headers and other roles are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_END = "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", said.alias("said"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["said"]).alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conv_id that has turns on both sides.

    Both inputs have conv_id, turn, role and text; other columns are ignored. The
    result has conv_id, shared_turns, prompt, and chosen and rejected as lists of
    (text, trained); joined together, prompt and segments are the whole
    conversation. Turns are ordered by number, then by role and text; a NULL role or
    text counts as empty, and rows without conv_id form a conversation of their own.
    If one conversation continues the other, the shorter one has no segments.
    """
    left, right = _conversations(chosen, "chosen"), _conversations(rejected, "rejected")
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, False)
    after = F.col("shared_turns") + 1

    def rest(name: str) -> Column:
        return F.slice(name, after, F.size(name))

    return (left.join(right, left["conv_id"].eqNullSafe(right["conv_id"])).drop(right["conv_id"])
            .withColumn("shared_turns", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))
            .select("conv_id", "shared_turns", _rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
                    _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected")))
