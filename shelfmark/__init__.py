"""Catalogue and circulation analytics for a lending library, on PySpark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   reads the library tables with declared types and writes snapshots;
* ``functions`` holds column expressions (strict dates, exact rounding, labels);
* ``operators`` holds relational building blocks (checked broadcasts, null-aware
  anti joins, distributed dense numbering, key checks, batch upserts);
* ``plans``     composes them into the catalogue reports and the restock jobs;
* ``streaming`` ingests loan records incrementally with Structured Streaming.

Everything is expressed with built-in Spark SQL expressions so that Catalyst can
push filters and projections into the Parquet scans and keep work in codegen.
"""

__version__ = "0.1.0"
