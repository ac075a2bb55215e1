"""voltfleet: analytics for fleets of grid-scale battery energy storage sites on Apache Spark.

Every operator is a function from DataFrame (or Column) to DataFrame (or Column) built from
Spark's own expressions, so Catalyst can push filters into the Parquet scans, prune columns and
pick join and aggregation strategies. Grouping scope is explicit: most operators take a ``by``
list of key columns instead of assuming one site and one day.

Subpackages:

* ``sources``   - declared schemas, table scans, forecast payload decoding and writers.
* ``functions`` - column-level helpers (ids, labels, time slots, clamping, formatting).
* ``operators`` - energy, thermal, asset, market, weather, strategy, quality and model checks.
* ``plans``     - report-level compositions and the named jobs that read a table folder.
* ``streaming`` - Structured Streaming versions of the ingestion and refresh jobs.
"""

__version__ = "0.1.0"
