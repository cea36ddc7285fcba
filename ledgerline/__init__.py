"""ledgerline: retail sales analytics as composable Spark DataFrame jobs.

The package is organised by what each layer does:

* ``sources``   - declared schemas, table readers (batch and stream) and table writers.
* ``functions`` - column-expression helpers (parsing, dates, text, money, percent text).
* ``operators`` - reusable DataFrame-to-DataFrame operators (dedupe, ranking, tiles,
                  percentiles, outliers, cohorts, RFM).
* ``plans``     - the analyses themselves: each job reads tables under a base path and
                  returns a DataFrame, writing tables where the job's purpose is a table.
* ``streaming`` - Structured Streaming versions of the jobs that must follow a feed.
"""

__version__ = "0.1.0"
