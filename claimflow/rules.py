"""Business rules of the Europe 3 transformation, kept as data so they can be changed per feed."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MappingRules:
    """How claim attributes map to transaction attributes.

    The defaults are the rules of the Europe 3 source:

    * ``label`` is the constant target source system of every transaction;
    * ``type_codes`` decode CLAIM_TYPE (exact text) into TRANSACTION_TYPE,
      anything else becoming ``type_default``;
    * ``direction_prefixes`` classify CLAIM_ID by case-sensitive prefix, first
      match wins, anything else becoming ``direction_default``;
    * ``prefix_pattern`` is the leading run stripped from CLAIM_ID before it is
      read as a number and hashed.
    """

    label: str = "Europe 3"
    type_codes: tuple[tuple[str, str], ...] = (("2", "Corporate"), ("1", "Private"))
    type_default: str = "Unknown"
    direction_prefixes: tuple[tuple[str, str], ...] = (("CL", "COINSURANCE"), ("RX", "REINSURANCE"))
    direction_default: str = "UNKNOWN"
    prefix_pattern: str = "^[A-Z_]+"
    digest: str = "md4"


DEFAULT_RULES = MappingRules()
