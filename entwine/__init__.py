"""entwine: build entity tables from relational sources with Spark and keep them current.

The library maps source rows to entity records with a seven-part JSON context, stages them,
loads them into an entity table (initial backfill or watermark-based incremental sync with a
deep merge), and keeps the change log, dead letters and run ledger that go with a load.

Layout:

* ``functions``  column expressions and small per-value helpers (numbers, times, JSON documents,
  names).
* ``operators``  DataFrame-to-DataFrame building blocks (mapping, validation, identity matching,
  the ordered upsert fold, ledger and audit reports).
* ``sources``    slicing of relational sources, custom sources and bulk delivery.
* ``plans``      whole jobs over the standard tables, each a function of ``(spark, folder)``.
* ``streaming``  Structured Streaming forms of the staging and sync jobs.
"""

__all__ = ["session", "tables"]
