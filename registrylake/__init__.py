"""Company-registry analytics on Spark.

The package turns a monthly snapshot of the national company registry (companies,
establishments, partners, tax-regime options and six code lookups) into staged tables,
one nested JSON document per establishment, an incrementally published document store,
and analytical marts (company scores, market rankings, KPI tables).

Layout:

* ``functions``  -- column expressions (keys, text, dates, codes, identifiers, JSON).
* ``sources``    -- readers and writers: raw CSV dumps, the Parquet lake, NDJSON,
  per-key JSON stores, ZIP archives, portal link discovery, fingerprint state.
* ``operators``  -- DataFrame-in, DataFrame-out transformations (staging, documents,
  marts, change detection, quality checks, graphs, sketches, models).
* ``plans``      -- jobs of ``(spark, root)`` that read the snapshot tables under
  ``root`` and compose operators into one result.
* ``streaming``  -- Structured Streaming versions of the counting and publishing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
