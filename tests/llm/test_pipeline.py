"""The whole chain from raw documents to shards, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from claimflow.session import new_work_dir
from samples import words

SCHEMA = "doc_id long, text string, lang string, source string, extra int"


def test_pipeline_drops_copies_leaked_passages_and_texts_without_language(spark):
    rng = random.Random(8)
    item = words(rng, 12)
    languages = {"xa": "ka to ri mu ne", "xb": "sol den val bru"}
    rows = [(i, words(rng, 60, languages[lang]), lang, rng.choice("abc"), i) for i, lang in enumerate(["xa", "xb"] * 60)]
    copied = rows[0][1]
    rows += [(1000 + i, copied + " ka" * i, "xa", "a", 0) for i in range(3)]
    rows += [(2000, f"{words(rng, 30)} {item} {words(rng, 30)}", "xa", "b", 0), (2001, "12 34 !!", None, "b", 0), (2002, None, None, None, None)]
    folder = new_work_dir(spark, "t-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    taken = Counter(r.doc_id for r in result.collect())
    assert set(SCHEMA.replace(",", "").split()[::2]) < set(result.columns)
    assert not {1000, 1001, 1002, 2000, 2001, 2002} & set(taken)
    # The sources get 1.5 times their words in all, so most documents are taken, and none more than twice.
    assert len(taken) > 60 and max(taken.values()) == 2
