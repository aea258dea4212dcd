"""Jobs: each reads the tables in a data folder and returns a result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; jobs that
write tables put them in a fresh folder below ``spark.checkpoint.dir``.
"""
