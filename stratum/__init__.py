"""stratum: a PySpark engine for turning retail change feeds into analytics tables.

Layers follow the usual medallion layout:

* ``sources``    typed CSV ingest, bronze table access, a versioned table store
* ``operators``  reusable DataFrame operators: latest row per key, watermark
                 upserts, wide joins, SCD type 2 history, data checks
* ``functions``  small column helpers (normalisation, time arithmetic, money)
* ``plans``      the retail model and reports built from the operators
* ``streaming``  Structured Streaming ingest of the change feeds

Every operator is a function from DataFrames to a DataFrame made of built-in
Spark expressions, so Catalyst plans and optimises the whole job.
"""

__all__ = ["schema", "session"]
