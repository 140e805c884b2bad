"""faresight: batch and streaming analytics of taxi trips and mobile-money transactions on Spark.

Every public function builds a lazy DataFrame plan from native Spark expressions, so Catalyst
can prune columns, push filters into the Parquet scan and split aggregations into partial and
final steps. Only scalars and small metadata reach the driver: a row count, the convergence
checks of the iterative graph algorithms, a model's evaluation, and the commit log of the
monthly loads (one row per month).
"""

__version__ = "0.1.0"
