"""Spark-native analytics for daily machine results of slot halls.

The package turns raw daily result lines and stored result-site pages into one
clean fact table (one row per store, business date and machine) and answers the
hall analyst's questions for every store at once with composable
``DataFrame -> DataFrame`` operators.

Layout:

* ``functions``  - column expressions (number cleaning, calendar, odds, labels)
* ``sources``    - readers and writers (daily lines, catalog, memos, sinks)
* ``operators``  - joins, filters, aggregates, windows and page extraction
* ``plans``      - composite jobs such as the prepared facts and the daily report
* ``streaming``  - incremental ingestion with Structured Streaming
* ``jobs``       - one function per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
