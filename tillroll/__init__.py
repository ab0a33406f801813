"""tillroll: retail sales and stock analytics on Spark DataFrames.

The library cleans the raw extracts of a pharmacy chain (customer register,
product catalogue, stock snapshot and point-of-sale line feed), derives sales,
customer, product and stock features, and answers the chain's business
questions as DataFrames. Every operator is a function of DataFrames built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   -- table schemas, readers (Parquet, CSV, JSON) and writers.
* ``functions`` -- column expressions and distributed statistics helpers.
* ``operators`` -- cleaning, features, business queries, reports, measures.
* ``plans``     -- batch jobs and the per-query entry points ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs over the point-of-sale feed.
"""

__version__ = "0.1.0"
