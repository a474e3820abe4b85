"""Language identification and quality scores by their accuracy on texts held back from training."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from claimflow.llm import language_id, quality_classifier
from samples import words


@pytest.fixture(scope="module")
def languages(spark):
    """Made-up languages that differ in their syllables."""
    rng = random.Random(7)
    syllables = {"aa": "ka to ri mu ne", "bb": "schen ung lich ver", "cc": "eau oux ère qui"}
    return spark.createDataFrame([(i, words(rng, rng.randint(5, 60), syllables[lang]), lang) for i, lang in enumerate(list(syllables) * 120)],
                                 "doc_id long, text string, lang string")


def test_languages_of_held_back_texts(languages, odd_docs, no_docs):
    model = language_id.train_language_model(languages.where("doc_id % 4 <> 2"))
    rows = language_id.identify_languages(languages, model).join(languages, "doc_id").where("doc_id % 4 = 2").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    odd = language_id.identify_languages(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.doc_id for r in odd if r.lang_pred == "und" and r.rejected and r.score == 0} == {1, 2, 4, 6}
    assert language_id.drop_unidentified(odd_docs, model).where("doc_id IN (1, 2, 4, 6)").count() == 0
    assert language_id.identify_languages(no_docs, model).count() == 0
    nothing = language_id.train_language_model(no_docs)
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd_docs, nothing).collect()} == {("und", 0.0)}
    assert language_id.drop_unidentified(odd_docs, nothing).where("doc_id IN (1, 2, 4, 6)").count() == 0
    assert language_id.drop_unidentified(odd_docs, nothing).count() == odd_docs.count() - 4


def test_long_texts_are_counted_in_parts(languages, monkeypatch):
    texts = pa.array(["", None, "Ab 12 cd " * 50, "é", words(random.Random(2), 3000)])
    whole = [np.sort(o * language_id.BUCKETS + b) for o, b in language_id.sequence_buckets(texts)]
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 100)
    parts = [o * language_id.BUCKETS + b for o, b in language_id.sequence_buckets(texts)]
    assert len(parts) > 50 and np.array_equal(np.sort(np.concatenate(parts)), np.sort(np.concatenate(whole)))


def test_rare_languages_are_in_the_sample(languages):
    rare = languages.where("lang <> 'cc' OR doc_id < 30")
    sampled = {r.lang: r["count"] for r in language_id.sample_languages(rare.select("text", "lang"), 60).groupBy("lang").count().collect()}
    assert sampled["cc"] == 10 and 8 <= sampled["aa"] <= 34


def test_quality_of_held_back_texts(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, words(rng, 40) if i % 3 else words(rng, 40).replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id % 4 <> 2")
    scored = quality_classifier.score_quality(docs.union(odd_docs.selectExpr("doc_id + 10000", "text", "NULL")), labels)
    scores = [(r.doc_id, r.score) for r in scored.collect()]
    assert len(scores) == 609 and all(0 <= s <= 1 for _, s in scores)
    held_back = [(i % 3 > 0) == (s >= 0.5) for i, s in scores if i is not None and i < 600 and i % 4 == 2]
    assert sum(held_back) >= 0.95 * len(held_back)
    assert quality_classifier.score_quality(no_docs, labels).count() == 0
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
