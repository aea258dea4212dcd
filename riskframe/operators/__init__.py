"""DataFrame operators and ``pyspark.ml`` stages of the credit-risk workload."""
