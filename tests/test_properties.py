"""Properties of the key resolution, on generated batches: it matches a sequential brute force,
keeps stored keys unique, accounts for every line, and a replay adds nothing."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow import schemas
from claimflow.operators import dedup

RUN_TS = datetime(2025, 1, 1)
# Payload codes: 0 and 1 are amounts, 2 is a NULL amount (NULL must equal NULL).
AMOUNTS = {0: Decimal("1.00000"), 1: Decimal("2.00000"), 2: None}


def _tx(key: int, code: int):
    return ("Europe 3", key, key, "Private", "COINSURANCE", AMOUNTS[code], None, None, RUN_TS, f"k{key}")


def _brute(stored: dict[int, int], lines: list[tuple[int, int, int]]):
    stored = dict(stored)
    added, counts = [], Counter()
    for batch in sorted({b for b, _, _ in lines}):
        by_key = defaultdict(list)
        for b, k, c in lines:
            if b == batch:
                by_key[k].append(c)
        for k, codes in by_key.items():
            if k in stored:
                same = sum(c == stored[k] for c in codes)
                counts["DUPLICATE"] += same
                counts["CONFLICT"] += len(codes) - same
            elif len(set(codes)) == 1:
                stored[k] = codes[0]
                added.append((batch, k, codes[0]))
                counts["NEW"] += 1
                counts["DUPLICATE"] += len(codes) - 1
            else:
                counts["CONFLICT"] += len(codes)
    return added, counts


stored_st = st.dictionaries(st.integers(0, 5), st.integers(0, 2), max_size=4)
lines_st = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(0, 2)), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_st, lines=lines_st)
def test_sequential_batches_match_brute_force(spark, stored, lines):
    store = spark.createDataFrame([(*_tx(k, c), 1) for k, c in stored.items()], schemas.STORE_SCHEMA)
    incoming = spark.createDataFrame([(*_tx(k, c), b) for b, k, c in lines], schemas.STORE_SCHEMA)
    classified = dedup.classify_transactions(incoming, store, batch_col="BATCH_ID").collect()
    added, counts = _brute(stored, lines)

    got_added = sorted((r.BATCH_ID, r.CONTRACT_SOURCE_SYSTEM_ID, [k for k, v in AMOUNTS.items() if v == r.CONFORMED_VALUE][0])
                       for r in classified if r.outcome == "NEW")
    assert got_added == sorted(added)
    got = Counter()
    for r in classified:
        if r.outcome == "NEW":
            got["NEW"] += 1
            got["DUPLICATE"] += r.lines - 1
        elif r.outcome == "DUPLICATE":
            got["DUPLICATE"] += r.lines
        else:
            got["CONFLICT"] += r.lines
    assert +got == +counts
    assert sum(got.values()) == len(lines)

    # Keys stay unique once the added rows are stored, and a replay adds nothing.
    keys = [k for _, k, _ in added] + list(stored)
    assert len(keys) == len(set(keys))
    after = store.unionByName(spark.createDataFrame([(*_tx(k, c), b) for b, k, c in added], schemas.STORE_SCHEMA))
    replay = dedup.classify_transactions(incoming, after, batch_col="BATCH_ID")
    assert replay.where("outcome = 'NEW'").count() == 0
