"""vitrina: marketplace listing and job-vacancy analytics on Apache Spark.

The library turns saved catalogue pages and scraped listing files into typed
listing tables, reports price, rating, stock and discount statistics, assigns
price segments by rules or a trained random forest, and summarises vacancy
salaries.  Every operator is a DataFrame-in, DataFrame-out function so jobs
compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.
"""

__version__ = "0.2.0"
