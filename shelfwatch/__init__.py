"""shelfwatch: snapshot analytics for product catalogues on Spark.

Repeated crawls of a marketplace catalogue land one snapshot document per run.
This package loads those snapshots into product and seller dimensions and
append-only price, sales, rating and attribute histories, cleans and profiles
them, reduces irregular observations to one per product, day and time section,
and derives latest-state reports and model-ready features.

Everything is expressed as DataFrame transformations so that Catalyst can prune
columns, push filters into the Parquet scans and plan the shuffles.

Sub-packages:

* ``functions`` - column expressions (rounding, timestamps, time sections, JSON text).
* ``sources``   - table, snapshot, CSV and category readers and writers.
* ``operators`` - reusable table operators (deduplication, latest rows, load order, quantiles, profiling).
* ``plans``     - end-to-end jobs (features, reports, warehouse loads, cleaning, regularisation, landing).
* ``streaming`` - incremental ingestion of newly landed snapshot files.
"""

__version__ = "0.1.0"
