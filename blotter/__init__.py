"""Analytics for police incident records on Apache Spark.

Every job is a DataFrame transformation with an entry point ``job(spark, data_dir)`` that runs it
on a directory of Parquet tables. ``python -m blotter list`` lists all jobs.
"""

__version__ = "0.1.0"
