"""The text operators applied to the tables of a data folder, one function per report.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import find_benchmark_passages
from claimflow.llm.language_id import identify_languages, train_language_model
from claimflow.llm.lexical_search import search_documents
from claimflow.llm.near_dedup import near_duplicates
from claimflow.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from claimflow.llm.personal_data import scan_personal_data
from claimflow.llm.quality_classifier import score_quality
from claimflow.llm.quality_rules import apply_quality_rules
from claimflow.llm.secrets import BASE_KINDS, LIVE, PATTERNS, listed, scan_secrets
from claimflow.llm.sharding import assign_slots
from claimflow.llm.source_mix import document_sizes, take_counts
from claimflow.llm.token_counts import DEFAULT_BUDGET, count_tokens, tokenizer_file
from claimflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that no classifier learns from, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    checked = apply_quality_rules(_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return checked.select("doc_id", *[F.col("figures")[c].alias(c) for c in counts], "base_failed", "kept")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024 tokens."""
    counted = count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > DEFAULT_BUDGET).alias("over_limit"), "fitting_chars")


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of the benchmark, and of which items."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3 : 1 : 2 in turn."""
    mixed = take_counts(document_sizes(_table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 16 shards of nearly equal bytes."""
    placed = assign_slots(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that learns from the labels of three quarters of them."""
    labels = _table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one of each group to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document; those that only one source has, in few documents, are listed again as live."""
    scanned = scan_secrets(_table(spark, data_dir, "documents"), repository="doc_id", owner="source")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    parts = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], kind(s).alias("kind")))
    live = F.coalesce(parts(F.col("live"), lambda s: F.lit(LIVE)), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
    both = F.concat(parts(F.col("found"), lambda s: s["kind"]), F.transform(live, lambda s: F.struct(s["start"], (s["rank"] + len(PATTERNS)).alias("rank"), s["end"], s["kind"])))
    return scanned.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.array_sort(both)).alias("spans"), F.size(live).cast("long").alias("n_live"),
                          F.coalesce(F.array_max(F.transform("live", lambda s: s["repositories"])), F.lit(0)).alias("live_documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail and IP addresses, card, phone and account numbers and personal pages in every document."""
    base = F.filter("spans", lambda s: s["kind"].isin(*PERSONAL_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, PERSONAL_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 50)
