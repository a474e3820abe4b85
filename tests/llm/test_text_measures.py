"""Quality rules, token counts and secrets against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from claimflow.llm import quality_rules, secrets, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    found = WORD.findall(text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_figures_match_a_plain_count(spark, odd_docs):
    texts = ["a b c a b c a b", "x\nx\n\n x\nx", "é ß 😀 # é ß 😀", "a a a a a", "a b", "one\r\none\r\n", *[r.text for r in odd_docs.select("text").collect()]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: tuple(r.f) for r in df.select("i", quality_rules.text_figures(df.text).alias("f")).collect()}
    assert got == {i: figures(t) for i, t in enumerate(texts)}


def test_rule_order_does_not_change_the_verdict(spark, odd_docs):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(50, prose), (51, prose.replace(" ", "!! ")), (52, prose.upper())], "doc_id long, text string"))
    verdicts = [sorted((str(r.doc_id), r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(docs, rules, 5).collect())
                for rules in (None, quality_rules.default_rules()[::-1])]
    assert verdicts[0] == verdicts[1]
    assert [v for v in verdicts[0] if v[0] in ("50", "51", "52")] == [("50", False, True), ("51", False, False), ("52", False, False)]


def test_rules_on_no_documents(no_docs):
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


def test_rules_that_reject_more_per_second_run_first(spark):
    docs = spark.createDataFrame([("a b",)] * 50, "text string")
    docs = docs.select("text", quality_rules.text_figures(docs.text).alias("figures"))
    never, always = quality_rules.Rule("never", docs.text == ""), quality_rules.Rule("always", docs.text != "")
    assert [r.name for r in quality_rules.cascade_order(docs, [never, always])] == ["always", "never"]


def test_rules_are_judged_by_what_earlier_ones_let_through():
    # Rule 1 rejects much, but hardly anything that rule 0 does not reject too.
    outcomes = [((True, True, False), 50), ((True, False, False), 10), ((False, True, False), 1), ((False, False, True), 5), ((False, False, False), 30)]
    assert quality_rules.best_order(outcomes, [1, 1, 1]) == [0, 2, 1]
    assert quality_rules.best_order(outcomes, [100, 1, 1]) == [1, 2, 0]
    assert quality_rules.best_order([], [3, 1, 2]) == [1, 2, 0]


def test_token_counts_at_every_prefix_match_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in ["Hello  world\n\n foo", "I'll don't 'tis", "日本語 😀 é", "a<|endoftext|> b<|endo", "  \t x", "-" * 300 + "ab", "12 345!!!", " "]:
        assert counter.table(text).tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_unbroken_runs_have_more_tokens_than_characters():
    tokenizers = pytest.importorskip("tokenizers")
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in ["漢字仮名" * 50, "a " + "龘" * 200 + " b", "𒀀" * 64, "🦩" * 300]:
        counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert max(counts) > 255 and counter.table(text).tolist() == counts


def test_budget_answers_from_the_stored_table(spark, odd_docs, no_docs):
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    counted = token_counts.count_tokens(odd_docs.where("doc_id <> 3 OR doc_id IS NULL"), path, budget=5, keep_table=True)
    rows = counted.select("*", token_counts.longest_prefix_within(counted.prefix_tokens, 5).alias("fits"),
                          token_counts.tokens_up_to(counted.prefix_tokens, 10_000).alias("all")).collect()
    assert len(rows) == 8
    assert all(r.fits == r.fitting_chars and r["all"] == r.n_tokens for r in rows)
    assert [(r.n_bytes, r.n_tokens) for r in rows if r.doc_id in (1, 2)] == [(0, 0), (0, 0)]
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_secret_spans_and_ownership(spark, odd_docs, no_docs):
    # Made-up credentials for this test.
    copied, own = "f00dfeed" * 5, "0123456789abcdef01234567"
    texts = [(1, "a", f"é token = '{copied}' x"), (2, "b", f"password:{copied}"), (3, "a", f"secret={own} password=token:abcdefgh AKIA{'Z9' * 8}"), (4, "a", None)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    rows = {r.doc_id: r for r in secrets.scan_secrets(docs, "doc_id", "source").collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.found] for i, r in rows.items()}
    assert spans[1] == [("assign", 2, 51), ("hex", 11, 51)]
    assert spans[3] == [("assign", 0, 31), ("hex", 7, 31), ("access", 56, 76)]
    assert spans[4] == []
    assert rows[1].live is None and rows[2].live is None
    assert [s.kind for s in rows[3].live] == ["assign", "hex"]
    assert secrets.scan_secrets(odd_docs, "doc_id", "source").count() == odd_docs.count()
    assert secrets.scan_secrets(no_docs, "doc_id", "source").count() == 0


def test_secrets_copied_within_one_owner_are_not_live(spark):
    # Both values are made up for the test.
    copied, own = "q8Zt5LmWx2Rv7KpY", "h3Nc9BsTd6Gf1JwU"
    docs = spark.createDataFrame([(i, "a", f"token={copied}" + (f" secret={own}" if i < 2 else "")) for i in range(5)], "doc_id long, source string, text string")
    rows = {r.doc_id: r.live for r in secrets.scan_secrets(docs, "doc_id", "source", max_repositories=4).collect()}
    assert {i: [(s.start, s.repositories, s.owners) for s in live or []] for i, live in rows.items()} == {0: [(23, 2, 1)], 1: [(23, 2, 1)], 2: [], 3: [], 4: []}
