"""orderflow: order-event analytics on Spark.

The package turns raw order requests and the keyed records of the
``order-created`` topic into validated, deduplicated and typed orders, a
star-schema warehouse and reports, in batch and in Structured Streaming.
Every operator is a plain function from DataFrame to DataFrame built from
Spark's own column expressions, so Catalyst plans the work.

Layout:

* ``functions``: column expressions (JSON typing, the order contract, ids,
  log-line fields, distributed ranking).
* ``sources``: readers for the topic, the typed archive, raw requests,
  producer logs and attribute tables.
* ``operators``: intake, validation, curation, warehouse, reports, quality
  checks, tracing, sketches and models.
* ``sinks``: publishing keyed records and repeatable table loads.
* ``plans``: whole jobs that read tables from a folder and run operators.
* ``streaming``: the same work over unbounded sources.
"""

from orderflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
