"""Turns pairs of a chosen and a rejected conversation into training examples.

The turns that both begin with are rendered once, as the prompt.  What follows is
rendered for each side, with the places of the assistant's words that a loss should
count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text_sql import let, running_totals


class Template(NamedTuple):
    """What stands around the role and around the text of a turn."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


def _header(turn: Column, template: Template) -> Column:
    return F.concat(F.lit(template.before_role), turn["role"], F.lit(template.after_role))


def _render(turns: Column, template: Template) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t, template), t["text"], F.lit(template.after_text))), "")


def _completion(turns: Column, template: Template) -> Column:
    """The rendered turns, and as ``mask`` the (start, end) of what the assistant says, in code points."""
    headers = F.transform(turns, lambda t: F.length(_header(t, template)))
    lengths = F.transform(turns, lambda t: F.length(_header(t, template)) + F.length(t["text"]) + len(template.after_text))
    spans = lambda starts: F.transform(turns, lambda t, i: F.when(t["role"] == "assistant", F.struct(
        (F.get(starts, i) + F.get(headers, i)).alias("start"), F.get(starts, i + 1).alias("end"))))
    return F.struct(_render(turns, template).alias("text"), F.filter(let(running_totals(lengths), spans), lambda s: s.isNotNull()).alias("mask"))


def format_preferences(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``pair_id`` of ``turns`` (pair_id, side, turn, role, text), where side is ``chosen`` or ``rejected``.

    Returns ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen`` and ``rejected``, the last two
    with ``text`` and ``mask``, and ``differs``: whether there is anything to prefer.

    Turns are ordered by number, then role and text; exact repeats count once.
    Null roles and texts are taken as empty.  A side without turns, or one that the
    other continues, has an empty completion.  Rows without pair or of another side
    belong to no example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.transform(F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, turn)))),
                                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = (turns.where("pair_id IS NOT NULL AND side IN ('chosen', 'rejected')")
             .groupBy("pair_id").agg(side("chosen").alias("chosen"), side("rejected").alias("rejected")))
    alike = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(alike, False)
    split = pairs.withColumn("prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    return split.select(
        "pair_id", "prompt_turns", _render(F.slice("chosen", 1, F.col("prompt_turns")), template).alias("prompt"),
        let(rest("chosen"), lambda t: _completion(t, template)).alias("chosen"),
        let(rest("rejected"), lambda t: _completion(t, template)).alias("rejected"), (first_difference > 0).alias("differs"))
