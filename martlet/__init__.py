"""martlet: campaign analytics and data-quality jobs on Apache Spark.

The package is organised by role:

* ``martlet.sources``   -- reading the contact, audit, hit and deposit tables,
  unpacking delivered archives, catalog scans, generated series, and the
  sinks that publish tables, views, audit rows and report datasets.
* ``martlet.functions`` -- column expressions (conversion flag, age segment,
  surrogate keys, safe arithmetic, buckets, distances, URL parts).
* ``martlet.operators`` -- DataFrame-to-DataFrame operators: data-quality
  checks, reshaping (pivot, unpivot, unions), skew-safe ordered operations
  (dense row ids, previous/next row lookups, latest row per key) and
  approximate aggregates.
* ``martlet.plans``     -- the campaign application: staging, the customer KPI
  mart, its checks and audits, the nine reports, incremental merges and the
  nightly run, plus job bindings that read the tables from a folder.
* ``martlet.streaming`` -- continuously maintained versions of the mart and
  of two counters.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects, so they
compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
