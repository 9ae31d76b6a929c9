"""tablelens: cleaning, profiling and analysis of business tables on Apache Spark.

The package is organised by what a piece of code does:

* ``tablelens.sources``   declared schemas, loading, stored versions and physical layouts
* ``tablelens.functions`` column expressions (rounding, ratios, labels, fingerprints)
* ``tablelens.operators`` reusable DataFrame operators (cleaning, aggregation, windows, top-k)
* ``tablelens.plans``     ready-made jobs for retail, app-store and public-health tables
* ``tablelens.streaming`` Structured Streaming jobs over arriving order lines

Every job is a function from DataFrames to a DataFrame built from native Spark
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
pick join strategies at run time.
"""

__version__ = "0.1.0"
