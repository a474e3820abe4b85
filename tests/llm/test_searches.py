"""Periodic runs, personal data and ranked search against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimflow.llm import jobs, lexical_search, periodic_runs, personal_data
from claimflow.session import new_work_dir
from samples import words

# Base patterns of personal data, by kind.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def all_runs(numbers: list[int], repeats: int = 4) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(numbers) // repeats + 1):
        equal = "".join("1" if a == b else "0" for a, b in zip(numbers, numbers[period:]))
        for m in re.finditer("1+", equal):
            if m.end() - m.start() + period >= repeats * period:
                found.setdefault((m.start(), m.end() - m.start() + period), period)
    return sorted((*place, period) for place, period in found.items())


def repetitive_words(rng: random.Random) -> list[int]:
    out = []
    for _ in range(rng.randint(1, 6)):
        unit = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.randint(1, rng.choice([2, 5, 30])))]
        # Periods that are themselves periodic for the most part.
        unit = unit * rng.randint(2, 6) + [rng.randint(0, 3)] if rng.random() < 0.3 else unit
        out += (unit * rng.randint(1, 9))[:rng.randint(1, 300)]
    return out


def test_runs_match_all_distances():
    rng = random.Random(3)
    for _ in range(400):
        numbers = repetitive_words(rng)
        found = periodic_runs.find_runs(np.array(numbers), len(numbers))
        assert sorted(map(tuple, found.tolist())) == all_runs(numbers)


def test_run_report(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = [" \n".join(f"w{n}é" for n in repetitive_words(rng)) for _ in range(100)] + ["a a a a a", "a a a a a a", "x " * 9 + "y", None, "", " \t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted((r for r in all_runs(found) if r[1] >= 6), key=lambda r: (r[0], r[2]))
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        assert tuple(rows[i]) == (i, len(runs), *best, best[1] and 1000 * best[1] // best[2], digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                                  digest(" ".join(w for j, w in enumerate(found) if j not in dropped)))
    assert periodic_runs.periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs, repeats=2)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(m.start(), list(PATTERNS).index(kind), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_kinds_match_the_patterns():
    rng, automaton = random.Random(5), personal_data._automaton()
    for i in range(5000):
        text = "".join(rng.choice(rng.choice(["0123456789", "12. ", "@.+-a_% ", "ab()é\n", "+1 ", "4-0"])) for _ in range(rng.randint(1, 90)))
        # Made-up card number and address.
        text = text.replace("é", "4111 1111-11111111").replace("_", "1.2.3") if i % 3 == 0 else text
        found = [(s, e, personal_data.KINDS[k]) for s, k, e in personal_data.find_personal_data(text, automaton)]
        assert [f for f in found if f[2] in PATTERNS] == plain_spans(text)


def test_personal_data_report(spark, odd_docs, no_docs):
    # Personal data made up for this test.
    texts = ["é joe@mail.example.org, +44 20 7946 0958", "see http://joe:x@host.example/a or https://site.example/users/joe.b now",
             "IBAN DE89 3704 0044 0532 0130 00; IBAN DE88370400440532013000", "Account no. 12345678, subaccount 12345678", None, "", "1" * 4000 + "." + "2" * 4000 + ".3.4"]
    folder = new_work_dir(spark, "t-personal")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.document_personal_data(spark, folder).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        counts = Counter(kind for *_, kind in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert tuple(rows[i])[:6] == (i, *(counts[kind] for kind in PATTERNS), hashlib.sha256(listed.encode()).hexdigest())
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))
    added = lambda i: [texts[i][int(s):int(e)] for kind, s, e in (span.split(":") for span in rows[i].spans.split(",")) if kind in ("profile", "account")]
    assert added(1) == ["http://joe:x@host.example/a", "https://site.example/users/joe.b"]
    assert added(2) == ["DE89 3704 0044 0532 0130 00"] and added(3) == ["12345678"]
    assert personal_data.scan_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.scan_personal_data(no_docs).count() == 0


def best_documents(docs, items, k):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
    counted = [(i, c) for i, text in docs if i is not None and (c := Counter(terms(text)))]
    n, total, holders = len(counted), sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, c in counted:
            factor = 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * factor)) for t, w in weights.items() if t in c), i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1))


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 20])
def test_search_matches_scoring_every_document(spark, odd_docs, no_docs, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randint(0, 60), "ka to ri É")) for i in range(700)]
    # Equal scores, a text longer than a block of hashing, and texts without terms.
    rows += [(1000 + i, "tie Tie, break") for i in range(9)] + [(2000, words(rng, 90_000, "ka to ri ne")), (2001, None), (2002, "!?")]
    items = [(i, words(rng, rng.randint(1, 12), "ka to ri É")) for i in range(30)] + [(50, "tie"), (51, None), (52, "nowhere"), (53, "KA ka kA")]
    folder = new_work_dir(spark, "t-search")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    if block_terms > 20:
        found = jobs.benchmark_search(spark, folder).collect()
        assert sorted(map(tuple, found)) == sorted(best_documents(rows, items, 50))
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = lexical_search.search_documents(docs, benchmark.where("item_id > 24"), 4).collect()
    assert sorted(map(tuple, found)) == sorted(best_documents(rows, [i for i in items if i[0] > 24], 4))
    assert lexical_search.search_documents(no_docs, benchmark, 4).count() == 0
    assert lexical_search.search_documents(odd_docs, benchmark.limit(0), 4).count() == 0
    assert lexical_search.search_documents(odd_docs, odd_docs.selectExpr("doc_id AS item_id", "text", "shard"), 4).where("item_id = 3 AND rank = 1").first().doc_id == 3
