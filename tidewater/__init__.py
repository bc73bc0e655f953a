"""tidewater: batch data into and out of a reporting warehouse, on Spark.

The package is a set of plain functions from DataFrame to DataFrame, grouped by
concern:

* ``sources``   - listings, zipped CSV members, text, CSV, JSON and JDBC reads
* ``functions`` - column expressions (delivery names, CSV fields, numbers,
                  dates, run-length codes, keyed pseudonyms, schema mapping)
* ``operators`` - delivery gating, conforming, reports, snapshots, nested
                  request documents, graphs and models
* ``sinks``     - CSV export, zip bundles, partitioned appends, catalog work
* ``plans``     - end-to-end jobs composed from the above
* ``streaming`` - the same jobs as Structured Streaming queries

Every function takes its inputs (DataFrames or paths) as arguments; nothing
names a fixed folder.
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
