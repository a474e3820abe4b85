"""Finds passages of benchmark items in a corpus with a positional inverted index.

The index holds the places of the benchmark's rarer terms in the corpus.  A
phrase is looked up by its two rarest terms, and only texts where both stand close
together, in either order, are compared word by word.  Frequent terms are never
listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import SMALL_KEYS, small_if_few
from claimflow.llm.text_sql import ascii_lower, let
from claimflow.session import stage, stage_result

WINDOW_WORDS = 10
# How many more words than the phrase itself a proximity match may spread over.
SLACK_WORDS = 5


def terms(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_phrases(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of every item: ``phrase`` (words), ``start`` in the item, ``item`` (hash of its words) and ``item_ids``.

    An item of fewer words than ``window`` is one phrase; one without words has
    none.  Items with the same words are one.
    """
    whole = (items.select("item_id", terms(F.col("text")).alias("words")).where(F.size("words") > 0)
             .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")))
    last = F.greatest(F.lit(0), F.size("words") - window)
    return (whole.select("words", "item_ids", F.xxhash64("words").alias("item"), F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item", "item_ids", "start", F.slice("words", F.col("start") + 1, window).alias("phrase")))


def term_frequencies(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each ``term`` of ``vocabulary`` occurs in all of ``docs``."""
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return vocabulary.join(found, "term", "left").select("term", F.coalesce("n", F.lit(0)).alias("n"))


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings of the ``vocabulary``'s terms: ``term``, ``text_key`` (hash of the text) and ``position``.

    Copies of a text share their postings.
    """
    places = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(terms(F.col("text"))).alias("position", "term"))
    return places.join(vocabulary, "term").select("term", "text_key", "position").distinct()


def with_rarest_terms(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``phrases`` with their two rarest terms as ``first`` and ``second``, each ``(n, term, place)`` with its place in the item.

    A phrase that repeats one word has it twice.
    """
    ranked = (phrases.select("item", "start", F.posexplode("phrase").alias("offset", "term"))
              .groupBy("item", "start", "term").agg(F.min("offset").alias("offset"))
              .join(frequencies, "term")
              .groupBy("item", "start").agg(F.array_sort(F.collect_list(F.struct(
                  "n", "term", (F.col("start") + F.col("offset")).alias("place")))).alias("ranked")))
    return phrases.join(ranked, ["item", "start"]).select(
        *phrases.columns, F.col("ranked")[0].alias("first"), F.coalesce(F.get("ranked", 1), F.get("ranked", 0)).alias("second"))


def candidate_places(index: DataFrame, phrases: DataFrame, slack: int | None) -> DataFrame:
    """Per ``text_key``, the ``candidates``: phrases with the word numbers that their rarest term stands at.

    ``offset`` is the place of that term in the phrase.  ``starts`` holds where the
    phrase can begin: both rarest terms, moved by their places in it, lead there.
    ``at`` holds where the second rarest term is, before or after, within the
    phrase's length and ``slack``; it is empty if ``slack`` is None.
    """
    places = phrases.select("item", F.explode(F.array("first", "second")).alias("t")).select("item", "t.term", "t.place").distinct()
    pairs = phrases.where(F.col("first.place") != F.col("second.place"))
    alone = phrases.join(pairs, ["item", "start"], "left_anti").select("item").distinct().withColumn("alone", F.lit(True))
    placed = (index.join(places, "term")
              .groupBy("text_key", "item").agg(F.collect_list(F.struct("place", "position")).alias("found"))
              .join(alone, "item", "left").where((F.size("found") > 1) | F.col("alone")))
    positions = lambda which: F.transform(F.filter("found", lambda a: a["place"] == F.col(f"{which}.place")), lambda a: a["position"])
    offset = lambda which: F.col(f"{which}.place") - F.col("start")
    lists = placed.join(phrases, "item").select(
        "text_key", "phrase", "item_ids", offset("first").alias("offset"), offset("second").alias("second_offset"),
        positions("first").alias("first_at"), F.array_sort(positions("second")).alias("second_at"))
    moved = lambda at, by: F.transform(at, lambda position: position - F.col(by))
    near = F.array().cast("array<int>")
    if slack is not None:
        reach = F.size("phrase") + slack
        near = F.filter("first_at", lambda a: F.exists("second_at", lambda b: F.abs(a - b) < reach))
    return (lists.select("text_key", "phrase", "item_ids", "offset",
                         F.array_intersect(moved("first_at", "offset"), moved("second_at", "second_offset")).alias("starts"), near.alias("at"))
            .where((F.size("starts") > 0) | (F.size("at") > 0))
            .groupBy("text_key").agg(F.collect_list(F.struct("phrase", "item_ids", "offset", "starts", "at")).alias("candidates")))


def _compare(words: Column, candidates: Column, slack: int | None) -> Column:
    """The candidates that hold: ``spans`` of exact phrases, ``item_ids`` of these and ``near_item_ids`` of proximity matches."""
    def exact(c: Column) -> Column:
        return F.filter(c["starts"], lambda start: (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(c["phrase"])) == c["phrase"]))

    def near(c: Column) -> Column:
        reach = F.size(c["phrase"]) + (slack or 0)
        first = lambda at: F.greatest(at - reach + 1, F.lit(0))
        holds_all = lambda start, n: F.size(F.array_except(c["phrase"], F.slice(words, start + 1, n))) == 0
        # Most places fail on all the words in reach; only the others are tried stretch by stretch.
        return F.exists(c["at"], lambda at: holds_all(first(at), 2 * reach - 1)
                        & F.exists(F.sequence(first(at), at), lambda start: holds_all(start, reach)))

    # As one number each, because distinct numbers are found faster than distinct pairs.
    spans = F.flatten(F.transform(candidates, lambda c: F.transform(
        exact(c), lambda start: F.shiftleft(start.cast("long"), 32) + F.size(c["phrase"]))))
    pair = lambda span: F.struct(F.shiftright(span, 32).cast("int").alias("start"), (F.shiftright(span, 32) + span.bitwiseAND(F.lit(0xFFFFFFFF))).cast("int").alias("end"))
    ids = lambda holds: F.array_distinct(F.flatten(F.transform(F.filter(candidates, holds), lambda c: c["item_ids"])))
    return F.struct(F.transform(F.array_sort(F.array_distinct(spans)), pair).alias("spans"),
                    ids(lambda c: F.size(exact(c)) > 0).alias("item_ids"), ids(near).alias("near_item_ids"))


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int | None = SLACK_WORDS) -> DataFrame:
    """``digest`` (SHA-256) of every text that matches phrases of ``items``, with what was ``found`` in it (see :func:`_compare`).

    Proximity matches are left out if ``slack`` is None.
    """
    docs = docs.select("text")
    phrases = stage(benchmark_phrases(items.select("item_id", "text"), window), "phrases")
    vocabulary = stage(phrases.select(F.explode("phrase").alias("term")).distinct(), "benchmark-terms")
    phrases = stage(with_rarest_terms(phrases, term_frequencies(docs, vocabulary)), "phrases-by-rarity")
    probes = stage(phrases.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct(), "rarest-terms")
    candidates = stage(candidate_places(positional_index(docs, probes), phrases, slack), "phrase-candidates")

    # Written on their own, the keys are small enough to go to every task, and only the texts they name are shuffled.
    suspected = stage(candidates.select("text_key"), "suspected-texts")
    suspects = docs.withColumn("text_key", F.xxhash64("text")).join(suspected, "text_key", "left_semi")
    compared = (suspects.join(candidates, "text_key")
                .select(F.sha2("text", 256).alias("digest"), let(terms(F.col("text")), lambda words: _compare(words, F.col("candidates"), slack)).alias("found")))
    # Written before it is filtered: a filter moved into the query would compare each text again.
    compared = stage(compared, "compared-texts").where((F.size("found.spans") > 0) | (F.size("found.near_item_ids") > 0))
    return compared.groupBy("digest").agg(F.any_value("found").alias("found"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK_WORDS) -> DataFrame:
    """Which words of each document belong to passages of benchmark items.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns a row for
    every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a phrase of
    ``window`` consecutive item words), ``spans`` (word numbers of those phrases,
    end exclusive), ``item_ids`` (as strings) and ``near_item_ids``: items of which
    all words of a phrase stand close together, in any order: within a stretch at
    most ``slack`` words longer than the phrase.

    Null and empty texts have no words and match nothing; items without an id
    count as hits but are not listed; repeated rows stay; other columns are
    ignored.  No items, or no documents, give no hits.
    """
    found = stage_result(docs.sparkSession, lambda: benchmark_passages(docs, items, window, slack), "benchmark-passages")
    hit_words = F.size(F.array_distinct(F.flatten(F.transform("found.spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    nothing = F.array().cast("array<string>")
    return (docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"), F.sha2("text", 256).alias("digest"))
            .join(found, "digest", "left")
            .select("doc_id", "n_words", F.coalesce(hit_words, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("found.spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("found.item_ids", nothing).alias("item_ids"),
                    F.coalesce(F.array_except("found.near_item_ids", "found.item_ids"), nothing).alias("near_item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no phrase of ``window`` consecutive words of an item."""
    exact = stage_result(docs.sparkSession, lambda: benchmark_passages(docs, items, window, slack=None).where(F.size("found.spans") > 0)
                         .select(F.col("digest").alias("contaminated_digest")), "contaminated-digests")
    # A digest takes some eight times the memory of a number.
    return docs.join(small_if_few(exact, SMALL_KEYS // 8), F.sha2(docs["text"], 256) == F.col("contaminated_digest"), "left_anti")
