"""tripstack: incremental Bronze -> Silver -> Gold trip analytics on Spark.

Raw trip batches are validated, deduplicated and upserted by key into a
date-partitioned trip layer (Silver), which feeds a daily-by-zone aggregate
(Gold) that is refreshed only for the dates a batch touches.  Quality gates,
cross-layer reconciliation, run accounting, health reports and weighted
reporting measures are ordinary DataFrame operations.

Sub-packages:

* ``functions``  - column expressions (parsing, derived trip features, keys)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``sources``    - table readers, batch files, the layer store and audit tables
* ``plans``      - composite jobs: incremental loads, full rebuilds, the mart
* ``streaming``  - Structured Streaming versions of the loads
* ``jobs``       - named entry points taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
