"""Finds credentials in texts and tells examples that everybody copies from ones that belong to somebody.

Patterns find candidates.  Their values are then counted over the whole corpus: a
value that several owners have, or that stands in many repositories of one, is an
example that was copied, while one that looks random and that only one owner has in a
few places is probably live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text_sql import let, running_totals
from claimflow.session import stage

# Kinds in the order in which spans with the same start are listed: pattern, group that holds the value, its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # Tokens with the prefixes that code hosts, payment and chat services give them.
    "service": (r"\b(?:gh[opsu]_|glpat-|xox[abp]-|[srp]k_live_)[A-Za-z0-9-]+", 0, 20),
    "signed": (r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
}
BASE_KINDS = ("assign", "access", "hex")
# The kind under which values that look live are listed.
LIVE = "live"


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind as ``(start, rank, end, kind, value)``, in code points."""
    pattern, group, least = PATTERNS[kind]
    whole, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches gives their places.
    between = F.split(text, pattern, -1)
    span = lambda ends: let(whole, lambda found: F.transform(values, lambda value, i: F.struct(
        (F.get(ends, i + 1) - F.length(F.get(found, i))).alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
        F.get(ends, i + 1).alias("end"), F.lit(kind).alias("kind"), value.alias("value"))))
    ends = running_totals(F.zip_with(between, whole, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))))
    found = F.filter(let(ends, span), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>"))


def find_candidates(text: Column) -> Column:
    """All spans in a text that have the form of a credential, by start; none for null."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, kind) for kind in PATTERNS]))


def looks_random(value: Column) -> Column:
    """Long, of many different characters, with letters and digits."""
    characters = F.size(F.array_distinct(F.split(value, "")))
    return (F.length(value) >= 16) & (characters >= 8) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def ownership(candidates: DataFrame) -> DataFrame:
    """How many different ``repositories`` and ``owners`` have each ``value_key``."""
    # Repeats within a repository go before anything is counted.
    return (candidates.select("value_key", "repository", "owner").distinct()
            .groupBy("value_key").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))


def scan_secrets(docs: DataFrame, repository: str, owner: str, max_owners: int = 1, max_repositories: int = 10) -> DataFrame:
    """``doc_id``, ``found`` and ``live`` of every row of ``docs`` (doc_id, text and the two columns named).

    ``found`` holds all spans as ``(start, rank, end, kind, value)`` with a hash for the
    value, ``live`` those whose values look random and that at most ``max_owners``
    owners have in at most ``max_repositories`` repositories of the whole corpus, with
    the numbers of ``repositories`` and ``owners``.
    An unknown owner counts as none.  Null and empty texts hold nothing; repeated
    rows stay; other columns are ignored.
    """
    hashed = F.transform(find_candidates(F.col("text")), lambda s: F.struct(
        s["start"], s["rank"], s["end"], s["kind"], F.xxhash64(s["value"]).alias("value_key"), looks_random(s["value"]).alias("random")))
    scanned = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"),
                                F.col(owner).alias("owner"), hashed.alias("found")), "secret-candidates")
    spans = scanned.select("row", "repository", "owner", F.explode("found").alias("span")).where("span.random").withColumn("value_key", F.col("span.value_key"))
    owned = stage(ownership(spans).where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)), "owned-values")
    live = (spans.select("row", "value_key", "span").join(owned, "value_key")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.kind", "repositories", "owners"))).alias("live")))
    return scanned.join(live, "row", "left").select("doc_id", "found", "live")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
