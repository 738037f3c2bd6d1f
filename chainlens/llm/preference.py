"""Format pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _render(turns: Column) -> Column:
    """Turns as one text, with the spans of it to train on: what the assistant writes, end mark included."""
    state = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start: int, end: int>>").alias("trained"))

    def add(state: Column, turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))
        text = F.concat(state["text"], head, turn["text"], F.lit(CLOSE))
        start, end = F.length(state["text"]) + F.length(head), F.length(text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        trained = F.when(turn["role"] == "assistant", F.concat(state["trained"], span)).otherwise(state["trained"])
        return F.struct(text.alias("text"), trained.alias("trained"))

    return F.aggregate(turns, state, add)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training record per pair from the turns of its two conversations.

    ``turns`` has pair_id, chosen (boolean: which conversation), turn (its place), role and text; other
    columns are not read. The turns that both conversations begin with are rendered once, as prompt.
    What follows in each is its completion, with the character spans to compute the loss on.

    Returns pair_id, prompt, prompt_turns, chosen, chosen_trained, rejected and rejected_trained. Null
    roles and texts count as empty, repeated rows once. Equal conversations have empty completions. A
    pair with one conversation has an empty prompt and one empty completion. Rows without pair_id or
    chosen belong to no pair and are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, said)))
    pairs = turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL").groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    same = lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False))
    # Past the shorter conversation's end one side is null, which counts as different.
    differs = F.array_position(F.zip_with("a", "b", same), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)
    after = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id", "prompt_turns",
        _render(F.slice("a", 1, F.col("prompt_turns"))).alias("prompt"),
        _render(after("a")).alias("chosen"), _render(after("b")).alias("rejected"),
    ).select(
        "pair_id", "prompt.text", "prompt_turns", "chosen.text", "chosen.trained", "rejected.text", "rejected.trained"
    ).toDF("pair_id", "prompt", "prompt_turns", "chosen", "chosen_trained", "rejected", "rejected_trained")
