"""Store-operations document analytics on Spark.

Turns a library of operational documents (inspections, maintenance work orders,
incident reports and planogram audits) into structured tables, measures, reports
and permission-aware search, all as DataFrame plans.

Subpackages:

* ``sources``   -- table readers, the file stage, decoding, chunking, manifests.
* ``functions`` -- reusable Column expressions (text rules, payload parsing, tokens).
* ``operators`` -- DataFrame -> DataFrame building blocks (classify, extract,
  structured tables, catalog, permissions, measures, search).
* ``plans``     -- named reports and the batch jobs that write landing and derived tables.
* ``streaming`` -- Structured Streaming versions of ingest, refresh and search.
"""

__version__ = "0.1.0"
