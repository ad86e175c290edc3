"""ledgerlens: Bitcoin transfer-ledger analytics on Apache Spark.

The library turns flattened transfer exports (one row per input x output pair)
into typed transfers, labels every address as a casino, mining pool, personal
wallet or service, reports daily volume, and analyses the payment graph.  Every
operator is a lazy DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation before each shuffle.

Packages:

* ``ledgerlens.functions`` - column expressions (parsers, predicates).
* ``ledgerlens.sources``   - readers and writers (export tables, CSV shards,
  raw export lines, chunked CSV output).
* ``ledgerlens.operators`` - filters, statistics, classification, daily
  reports, graph analytics, data quality, outside tags, sketches, models.
* ``ledgerlens.plans``     - ready-made jobs over a folder of tables.
* ``ledgerlens.streaming`` - incremental merges and Structured Streaming jobs.
"""

from ledgerlens.config import ClassRule, RuleSet, PUBLISHED_RULES

__all__ = ["ClassRule", "RuleSet", "PUBLISHED_RULES"]
