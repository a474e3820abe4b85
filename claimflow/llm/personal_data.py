"""Finds personal data in texts by expanding anchors.

An Aho-Corasick automaton finds the few characters that every piece of personal data
must contain: at-signs, schemes, plus signs, neighbouring digits and words such as
"IBAN".  Around each anchor a small parser finds where the piece begins and ends and
validates it.  A text without anchors is read once and never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "profile", "account")
BASE_KINDS = KINDS[:4]

SPANS_TYPE = "array<struct<start:int,end:int,kind:string>>"

_DIGITS = "0123456789"
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Addresses that name a person: a user before the host, or a page of a user.
_PROFILE = re.compile(r"(?:[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+|[A-Za-z0-9.-]+/(?:~|@|u/|users?/|people/|profile/)[A-Za-z0-9._-]+)[^\s\"'<>]*")
_SCHEMES = ("http://", "https://", "ftp://")
# Words that announce a number which identifies somebody.
_CUES = ("iban", "account", "passport", "konto", "compte", "cuenta")
_ACCOUNT = re.compile(r"(?:\s*(?:no|nr|number|num)\b\.?)?\s*[:=#]?\s*([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")

Span = tuple[int, int]
# Takes the text, where the anchor begins and ends, and where the last match of the kind ended.
# Returns the span found and whether it is valid, or None.
Parser = Callable[[str, int, int, int], tuple[Span, bool] | None]


def run_start(text: str, end: int, floor: int, members: str) -> int:
    """Where the run of ``members`` that ends before ``end`` begins, not before ``floor``."""
    start, step = end, 64
    while start > floor:
        piece = text[max(floor, start - step):start]
        rest = piece.rstrip(members)
        start -= len(piece) - len(rest)
        if rest:
            break
        step *= 2
    return start


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    moved = value[4:] + value[:4]
    return len(value) >= 15 and value[:2].isalpha() and value[2:4].isdigit() and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _email(text: str, begin: int, end: int, floor: int):
    start = run_start(text, begin, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end) if start < begin else None
    return domain and ((start, domain.end()), True)


def _ip(text: str, begin: int, end: int, floor: int):
    start = run_start(text, begin + 1, floor, _DIGITS)
    found = _IP.match(text, start) if start <= begin else None
    return found and (found.span(), all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.groups()))


def _card(text: str, begin: int, end: int, floor: int):
    # The first two digits of a row of digits are its first anchor, so the row begins with them.
    span = _CARD.match(text, begin).span()
    if span[1] - span[0] > 2 * 19:
        return span, False
    digits = text[slice(*span)].replace(" ", "").replace("-", "")
    return span, 12 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, begin: int, end: int, floor: int):
    found = _PHONE.match(text, begin)
    return found and (found.span(), 9 <= sum(map(found[0].count, _DIGITS)) <= 15)


def _profile(text: str, begin: int, end: int, floor: int):
    found = _PROFILE.match(text, end)
    return found and ((begin, found.end()), True)


def _account(text: str, begin: int, end: int, floor: int):
    if begin and text[begin - 1].isalnum():
        return None
    found = _ACCOUNT.match(text, end)
    if not found:
        return None
    value = found[1].replace(" ", "").replace("-", "")
    return found.span(1), is_iban(value) if text[begin:end].lower() == "iban" else sum(map(value.count, _DIGITS)) >= 6


_PARSERS: tuple[Parser, ...] = (_email, _ip, _card, _phone, _profile, _account)


def _automaton() -> ahocorasick.Automaton:
    """All anchors, each with the number of its kind and its length."""
    anchors = {"@": 0, "+": 3}
    anchors |= {f"{a}.{b}": 1 for a, b in product(_DIGITS, _DIGITS)}
    anchors |= {f"{a}{gap}{b}": 2 for a, gap, b in product(_DIGITS, ("", " ", "-"), _DIGITS)}
    anchors |= dict.fromkeys(_SCHEMES, 4)
    anchors |= {written: 5 for cue in _CUES for written in (cue, cue.title(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """All spans in a text as (start, number of the kind, end), sorted, in code points."""
    spans, parsed = [], [0] * len(KINDS)
    for last, (kind, length) in automaton.iter(text):
        begin = last + 1 - length
        # What lies before the end of the last match of a kind has been parsed; an IP address may begin right there.
        if last < parsed[kind] or (kind == 2 and begin < parsed[kind]):
            continue
        found = _PARSERS[kind](text, begin, last + 1, parsed[kind])
        if found:
            (start, end), valid = found
            parsed[kind] = end
            if valid:
                spans.append((start, kind, end))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        spans = [[{"start": start, "end": end, "kind": KINDS[kind]} for start, kind, end in find_personal_data(text.as_py() or "", automaton)]
                 for text in batch.column("text")]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of every row of ``docs`` (doc_id and text), from whole texts.

    Spans count code points, ``end`` is exclusive, and they come by start, then in the
    order of :data:`KINDS`.  Those of one kind never overlap.  Null and empty texts
    hold nothing; repeated rows stay; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {id_type}, spans {SPANS_TYPE}")
