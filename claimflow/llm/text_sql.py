"""Column expressions over whole texts that several text operators share.

All of them run inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
# The same characters as a pattern.
WHITE_SPACE_PATTERN = r"[ \t-\r]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def white_space_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def white_space_word_count(text: Column) -> Column:
    """How many words :func:`white_space_words` finds, as a long."""
    return F.size(white_space_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def running_totals(lengths: Column) -> Column:
    """0 and the sums of the first 1, 2, ... of an array of ints."""
    return F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))
