"""Invented prose for the tests."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int, syllables: str = "ka to ri mu ne sol den val") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))
