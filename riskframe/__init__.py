"""riskframe: credit-risk analytics on Spark DataFrames.

From raw mobile-money payment tables the library profiles the data, builds
per-transaction and per-customer features, derives a proxy high-risk label from
recency / frequency / monetary segments, tunes and evaluates classifiers with
Spark ML, and scores request tables or streams with the saved model.

Every operator is a function from DataFrame to DataFrame, or a ``pyspark.ml``
Estimator / Model whose fitted state lives in Params, so it can be saved,
cross-validated and applied to a stream.
"""

__version__ = "0.1.0"
