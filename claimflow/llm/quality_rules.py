"""Rule-based quality filter: a cascade that stops at the first rule a document breaks.

The rules' cost and selectivity are estimated on a sample of the documents that the
cascade will see, and the rules that reject most per second run first.  The order
decides only how much work is done: a document is kept if it breaks no rule, in
whatever order they run.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text_sql import WHITE_SPACE_PATTERN, let, white_space_words
from claimflow.session import stage

# Rows from which those are taken on which costs and rejection rates are estimated, about.
SAMPLE_ROWS = 2000
# A rule is run over this many copies of the sample at most to find out what one run costs.
MOST_COPIES = 64


class Rule(NamedTuple):
    """A named condition under which a document is rejected.

    The condition may use the columns ``text`` and ``figures`` (see :func:`text_figures`).
    """

    name: str
    broken: Column


def _repeated_windows(words: Column, starts: Column, salt: int) -> Column:
    """Those of the ``starts`` (from 0) whose three words also stand at another of them.

    Hash and position share a long, so that sorting plain longs brings equal windows together.
    """
    def among(bits: Column) -> Column:
        packed = F.transform(starts, lambda i: F.call_function(
            "shiftleft", F.xxhash64(words[i], words[i + 1], words[i + 2], F.lit(salt)), bits).bitwiseOR(i))
        alike = lambda x, y: F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
        position = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
        return let(F.sort_array(packed), lambda s: F.array_distinct(F.flatten(F.transform(
            F.filter(F.transform(s, lambda x, i: F.when(alike(x, F.get(s, i + 1)), i)), lambda i: i.isNotNull()),
            lambda i: F.array(position(s[i]), position(s[i + 1]))))))

    return let(F.length(F.bin(F.size(words))), among)


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    # The second look, under other hashes and at the few windows left, removes chance hits of the first.
    repeated = let(_repeated_windows(words, starts, 1), lambda found: _repeated_windows(words, found, 2))
    nothing = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        F.sort_array(repeated), nothing,
        lambda acc, i: F.struct((acc["covered"] + 3 - F.greatest(F.lit(0), acc["end"] - i)).alias("covered"), (i + 3).alias("end")),
        lambda acc: acc["covered"])


def text_figures(text: Column) -> Column:
    """Counts over a whole text as a struct of longs; all 0 for null.

    ``n_words`` words (runs without white space), ``word_chars`` code points in
    them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` of those that equal an earlier one, ``n_repeat_words`` words in
    3-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(white_space_words(text), lambda words: let(lines, lambda kept: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).alias("n_repeat_words"))))


def too_short_or_repetitive(figures: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Fewer than ``min_words`` words, or more than that share of them in repeated 3-word windows."""
    return (figures["n_words"] < min_words) | (100 * figures["n_repeat_words"] > max_repeat_percent * figures["n_words"])


def default_rules() -> list[Rule]:
    """Rules for web prose in languages with Latin script."""
    text, figures = F.col("text"), F.col("figures")
    words = figures["n_words"]
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return [
        Rule("symbols", 10 * figures["n_symbols"] > words),
        Rule("word_length", (figures["word_chars"] < 2 * words) | (figures["word_chars"] > 15 * words)),
        Rule("repeated_lines", 10 * figures["n_dup_lines"] > 6 * figures["n_lines"]),
        Rule("shouting", 3 * F.regexp_count(text, F.lit("!")) > words),
        Rule("capitals", 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > letters),
        Rule("few_letters", 2 * letters < figures["word_chars"]),
        Rule("cut_off_lines", 10 * F.regexp_count(text, F.lit(rf"(?:\.\.\.|…){WHITE_SPACE_PATTERN}*(?:\n|\z)")) > 3 * figures["n_lines"]),
    ]


def rule_costs(sample: DataFrame, rules: Sequence[Rule]) -> list[float]:
    """Seconds that each rule takes for one pass over ``sample``.

    A rule is run over more and more copies of the sample until its time stands out
    from what any Spark job takes.
    """
    def seconds(broken: Column, copies: int) -> float:
        began = time.perf_counter()
        sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).agg(F.count_if(broken)).first()
        return time.perf_counter() - began

    nothing = F.length("text") < 0
    seconds(nothing, 1)
    idle = min(seconds(nothing, 1) for _ in range(3))
    costs = []
    for rule in rules:
        copies = 1
        while (took := seconds(rule.broken, copies)) < 4 * idle and copies < MOST_COPIES:
            copies *= 4
        costs.append(max(took - idle, idle / 100) / copies)
    return costs


def best_order(outcomes: Sequence[tuple[Sequence[bool], int]], costs: Sequence[float]) -> list[int]:
    """Positions of the rules, each time the one that rejects most per second of what the rules before it let through.

    ``outcomes`` counts the documents by which rules they break; without any
    rejections left, the cheapest rule comes next.
    """
    left, order = list(range(len(costs))), []
    while left:
        rejected = {rule: sum(n for broken, n in outcomes if broken[rule]) for rule in left}
        chosen = max(left, key=lambda rule: (rejected[rule] / costs[rule], -costs[rule]))
        order.append(chosen)
        left.remove(chosen)
        outcomes = [(broken, n) for broken, n in outcomes if not broken[chosen]]
    return order


def cascade_order(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules in the order that rejects most per second on ``sample`` (text and figures)."""
    flags = [F.coalesce(rule.broken, F.lit(False)).alias(f"rule_{i}") for i, rule in enumerate(rules)]
    # One row for each set of rules that documents of the sample break together.
    outcomes = [(row[:-1], row[-1]) for row in sample.select(*flags).groupBy(*[f"rule_{i}" for i in range(len(rules))]).count().collect()]
    return [rules[i] for i in best_order(outcomes, rule_costs(sample, rules))]


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``figures``, ``base_failed`` and ``kept`` of every row of ``docs`` (columns doc_id and text).

    ``base_failed`` marks texts that are too short or repeat themselves; the
    cascade only looks at the others.  Null and empty texts have no words and
    fail the base test.  Repeated rows stay as they are, other columns are ignored,
    and an empty table gives an empty result.
    """
    rules = default_rules() if rules is None else list(rules)
    measured = docs.select("doc_id", "text", text_figures(F.col("text")).alias("figures"))
    too_short = too_short_or_repetitive(F.col("figures"))
    if len(rules) > 1:
        # Chosen by hash, so that every part of the table is in it; only the chosen texts are measured.
        every = max(1, docs.count() // sample_rows)
        chosen = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
        # Written before the base test: in one filter with it, the choice would come after measuring every text.
        sample = stage(chosen.select("text", text_figures(F.col("text")).alias("figures")), "rule-sample")
        rules = cascade_order(sample.where(~too_short), rules)
    cascade = F.when(F.col("base_failed"), False)
    for rule in rules:
        cascade = cascade.when(rule.broken, False)
    return (measured.withColumn("base_failed", too_short)
            .select("doc_id", "figures", "base_failed", cascade.otherwise(True).alias("kept")))
