"""kiln: turn messy exported files into analysis-ready Spark tables and reports.

The package is organised the way a Spark job is built:

* ``kiln.sources``   - reading the raw tables and files, writing sinks and catalog tables
* ``kiln.functions`` - column expressions (trimming, money parsing, header cleaning, formatting)
* ``kiln.operators`` - DataFrame-in / DataFrame-out building blocks (ranking, reshaping, sketches)
* ``kiln.plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``kiln.streaming`` - Structured Streaming versions of the incremental jobs

Everything runs as Spark expressions; Python only assembles plans.
"""

__version__ = "0.1.0"
