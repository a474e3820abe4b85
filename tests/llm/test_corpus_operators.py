"""Decontamination, near-duplicates, mixing, sharding and chat formatting against plain Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimflow.llm import components, decontamination, near_dedup, preferences, sharding, source_mix
from samples import words


def test_benchmark_phrases_are_found_word_by_word(spark, odd_docs, no_docs):
    rng = random.Random(2)
    item, other, common = words(rng, 14), words(rng, 12), " ".join(["the"] * 11)
    items = spark.createDataFrame([(7, item), (12, item.upper()), (3, "only Four words here"), (4, common), (5, None)], "item_id long, text string")
    head = " ".join(item.split()[:10])
    docs = spark.createDataFrame([
        (1, f"{other} {item}, {other}"), (2, f"{other} {head} {other}"), (3, " ".join(item.split()[:9])), (4, "x only-four WORDS here y"),
        (5, " ".join(["the"] * 15)), (6, " ".join(head.split()[::-1])), (7, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, sorted(r.item_ids), sorted(r.near_item_ids)) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert got[1] == (14, ["12", "7"], [])
    assert got[2] == (10, ["12", "7"], [])
    assert got[3][:2] == (0, [])
    assert got[4] == (4, ["3"], [])
    assert got[5] == (15, ["4"], [])
    assert got[6] == (0, [], ["12", "7"]) and got[7] == (0, [], [])
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 6, 7}
    assert decontamination.find_benchmark_passages(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 7


def test_phrases_in_another_order_are_near_matches(spark):
    rng = random.Random(9)
    item = [f"w{i}" for i in range(12)]
    texts = {0: item[5:10] + item[:5], 1: item[:5] + ["x"] * 5 + item[5:10], 2: item[:5] + ["x"] * 6 + item[5:10], 3: item[9::-1] + ["w9"] * 3}
    for i in range(4, 150):
        texts[i] = rng.sample(item, 12) if i % 2 else item[:]
        for _ in range(rng.randint(1, 12)):
            texts[i].insert(rng.randrange(len(texts[i]) + 1), rng.choice(["x", "y", *item]))
    phrases = [set(item[i:i + 10]) for i in range(3)]
    near = {i: any(p <= set(t[k:k + 15]) for p in phrases for k in range(len(t))) for i, t in texts.items()}
    exact = {i: any(t[k:k + 10] == item[j:j + 10] for j in range(3) for k in range(len(t))) for i, t in texts.items()}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.near_item_ids) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert got == {i: (["1"] * exact[i], ["1"] * (near[i] and not exact[i])) for i in texts}
    assert [near[i] for i in range(4)] == [True, True, False, True] and len(set(near.values())) == len(set(exact.values())) == 2


def _components(texts):
    """Smallest linked id of every text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if low[a] < low[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0:
                    low[b] = low[a]
                    changed = True
    return low


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts, base = {}, words(rng, 120).split()
    for i in range(120):
        copy = list(base) if i % 4 else words(rng, 40).split()
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        texts[i] = " ".join(copy)
    texts |= {200: "a b c", 201: "A  b\nc", 202: "a b", 203: "", 204: None}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in got.items()} == _components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_follow_copies_of_copies(spark):
    rng = random.Random(8)
    texts, copy = {}, words(rng, 130).split()
    for i in range(60):
        copy = list(copy)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        # Every text is also passed on with edits of its own, so that no single one is close to all.
        for j in range(3):
            edited = list(copy)
            for _ in range(j):
                edited[rng.randrange(len(copy))] = words(rng, 1)
            texts[rng.randrange(10 ** 6)] = " ".join(edited)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = _components(texts)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df).collect()} == expected
    assert 1 < len(set(expected.values())) < len(texts)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.kept for r in rows)
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "6", "7", "None"]
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (5, 5), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90}


def test_mix_meets_its_targets_again_and_again(spark, no_docs):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randint(1, 300), rng.randrange(1 << 40)) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, order long")
    first, again = (sorted((r.doc_id, r.source or "", r.size, r.copies, r.target) for r in source_mix.take_counts(df).collect())
                    for df in (sized, sized.repartition(7, "size")))
    assert first == again and len(first) == 3000
    total = sum(r[2] for r in rows)
    assert sum({r[1]: r[4] for r in first}.values()) == pytest.approx(1.5 * total)
    for source in {r[1] for r in first}:
        mine = [r for r in first if r[1] == source]
        assert sum(r[2] * r[3] for r in mine) == pytest.approx(mine[0][4], abs=60)
        assert mine[0][4] <= 2 * sum(r[2] for r in mine) + 1e-6 and {r[3] for r in mine} <= {0, 1, 2}
    assert source_mix.mix_documents(no_docs).count() == 0


def test_blocks_leave_few_rows_open(spark):
    units = spark.range(2000).selectExpr("'s' AS source", "id % 97 AS size", "xxhash64(id) AS order", "0.4D AS chance")
    settled = source_mix.balanced_sample(units, block_rows=50)
    assert {r.chance for r in settled.select("chance").distinct().collect()} == {0.0, 1.0}
    assert settled.where("chance = 1").count() == pytest.approx(800, abs=3)


def test_small_sources_with_one_long_document_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(100 * s + i, f"s{s:02}", 5000 if i == 0 else rng.randint(50, 250), rng.randrange(1 << 40)) for s in range(20) for i in range(60)]
    taken = source_mix.take_counts(spark.createDataFrame(rows, "doc_id long, source string, size long, order long")).groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("words")).collect()
    assert len(taken) == 20
    for r in taken:
        assert r.words == pytest.approx(r.target, rel=0.02)


def test_mix_of_odd_rows_keeps_columns(odd_docs):
    mixed = source_mix.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0


def test_cuts_are_as_even_as_possible():
    rng = random.Random(5)
    for _ in range(30):
        sizes, n = [rng.randint(0, 20) for _ in range(9)], rng.randint(1, 4)

        def best(sizes, n):
            return sum(sizes) if n == 1 else min(max(sum(sizes[:i]), best(sizes[i:], n - 1)) for i in range(len(sizes) + 1))

        cuts = [0, *sharding.cut_points(sizes, n), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, n)


def test_shards_have_gapless_slots_and_whole_groups(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(1, 50)) for _ in range(300)]
    docs = spark.createDataFrame([(i, rng.choice(texts)) for i in range(900)], "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    rows = sharding.assign_slots(docs, 4).collect()
    assert len(rows) == 909
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    of_text = {}
    for r in sharding.with_shards(docs, 4).collect():
        of_text.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.assign_slots(no_docs, 4).count() == 0 and sharding.with_shards(no_docs, 4).count() == 0


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns for this test.
    rows = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes é"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "no"),
            (1, "rejected", 2, "user", "why"), (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", ""), (3, "chosen", 5, "user", "a"),
            (None, "chosen", 0, "user", "lost"), (1, "chosen", 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {r.pair_id: r for r in preferences.format_preferences(turns, preferences.Template("<", ">", "|")).collect()}
    assert got[1].prompt == "<user>hi|" and got[1].chosen.text == "<assistant>yes é|" and got[1].rejected.text == "<assistant>no|<user>why|"
    assert [got[1].chosen.text[a:b] for a, b in got[1].chosen["mask"]] == ["yes é|"]
    assert [got[1].rejected.text[a:b] for a, b in got[1].rejected["mask"]] == ["no|"]
    assert not got[2].differs and got[2].chosen.text == "" and got[3].chosen.text == "<user>a|" and got[3].rejected.text == ""
    assert set(got) == {1, 2, 3} and preferences.format_preferences(turns.limit(0)).count() == 0
