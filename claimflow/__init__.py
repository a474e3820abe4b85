"""claimflow: insurance claims and contracts into validated transactions, on Spark.

Packages:

* :mod:`claimflow.sources` - typed readers of tables and text feeds, and sinks;
* :mod:`claimflow.functions` - column expressions (claim ids, parsers, digest);
* :mod:`claimflow.operators` - ``DataFrame -> DataFrame`` operators: the
  transform, data-quality checks, rejects, de-duplication, reports;
* :mod:`claimflow.plans` - jobs over a folder of tables: publish, batch loads,
  archiving, reports;
* :mod:`claimflow.streaming` - continuous typing and counting of landed lines.
"""

from claimflow.rules import DEFAULT_RULES, MappingRules
from claimflow.schemas import CLAIM_SCHEMA, CONTRACT_SCHEMA, STORE_SCHEMA, TRANSACTION_SCHEMA

__all__ = [
    "CLAIM_SCHEMA",
    "CONTRACT_SCHEMA",
    "DEFAULT_RULES",
    "MappingRules",
    "STORE_SCHEMA",
    "TRANSACTION_SCHEMA",
]
