"""loadwright: ingestion, incremental loads and data-quality checks as Spark jobs.

The library is a set of functions from DataFrames to DataFrames, plus load
functions that write catalog tables. Everything runs as Spark plans; Python
runs on executors only where a comparison or a user-supplied function has no
built-in equivalent.

Sub-packages:

* ``sources``   - readers for CSV, JSON, JDBC and catalog tables
* ``operators`` - loads (replace, append, merge, schema evolution), checks,
  audit rows, tags, load history, record linkage, connected components
* ``functions`` - column expressions (text cleaning, UTC calendar helpers,
  exact percentage change) and vectorised string similarity
* ``plans``     - the jobs: each takes ``(spark, tables_dir)`` and returns the
  resulting DataFrame
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
