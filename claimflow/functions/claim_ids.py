"""Column expressions derived from claim ids and claim codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; only the digest (:mod:`claimflow.functions.digest`) leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.rules import DEFAULT_RULES, MappingRules

# An optionally signed run of ASCII digits with optional surrounding spaces.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_id(claim_id: Column | str, rules: MappingRules = DEFAULT_RULES) -> Column:
    """CLAIM_ID without its leading run of prefix characters (``A-Z`` and ``_`` by default)."""
    return F.regexp_replace(_col(claim_id), rules.prefix_pattern, "")


def int_or_null(text: Column, sql_type: str) -> Column:
    """Text read as an integer of ``sql_type`` when it is a signed digit run that fits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(sql_type))


def source_system_id(claim_id: Column | str, rules: MappingRules = DEFAULT_RULES) -> Column:
    """Numeric part of the claim id as a 32-bit integer, NULL when it is not one."""
    return int_or_null(stripped_id(claim_id, rules), "int")


def transaction_type(claim_type: Column | str, rules: MappingRules = DEFAULT_RULES) -> Column:
    """Decode CLAIM_TYPE by exact text; everything else, NULL included, is the default."""
    c = _col(claim_type)
    expr = None
    for code, name in rules.type_codes:
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return F.lit(rules.type_default) if expr is None else expr.otherwise(rules.type_default)


def transaction_direction(claim_id: Column | str, rules: MappingRules = DEFAULT_RULES) -> Column:
    """Classify CLAIM_ID by case-sensitive prefix, first match wins; NULL gets the default."""
    c = _col(claim_id)
    expr = None
    for prefix, name in rules.direction_prefixes:
        test = c.startswith(prefix)
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return F.lit(rules.direction_default) if expr is None else expr.otherwise(rules.direction_default)
