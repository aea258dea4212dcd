"""A per-customer amount aggregate table kept current by merging batches.

The store keeps mergeable statistics per customer (count, sum, mean, sum of
squared deviations, latest event time), so any split of the rows into
batches gives the same final table.  Customers lie in hash buckets.  A merge
joins the batch's aggregates with the buckets of its customers alone and writes
those to a new version folder, whose manifest points to the older files of all
others.  A version becomes current only when its commit marker exists, and
it records its batch id, so a batch is applied once even if a merge is
retried after a failure.  Streaming jobs join the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.functions.time import wall_clock
from riskframe.session import materialize

STATE = ["CustomerId", "n", "total", "mean", "m2", "last_event_time"]
STATE_SCHEMA = "CustomerId string, n bigint, total double, mean double, m2 double, last_event_time timestamp_ntz"
COMMIT = "_COMMITTED"


def batch_statistics(payments: DataFrame) -> DataFrame:
    amount = clean_double(F.col("Amount"))
    return payments.filter(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        F.count(amount).alias("n"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.avg(amount).alias("mean"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("m2"),
        F.max(wall_clock(F.col("TransactionStartTime"))).alias("last_event_time"),
    )


def combine(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two statistics tables (Chan et al.'s pairwise update)."""
    j = a.alias("a").join(b.alias("b"), "CustomerId", "full_outer")
    na = F.coalesce(F.col("a.n"), F.lit(0))
    nb = F.coalesce(F.col("b.n"), F.lit(0))
    n = na + nb
    ma = F.coalesce(F.col("a.mean"), F.lit(0.0))
    mb = F.coalesce(F.col("b.mean"), F.lit(0.0))
    delta = mb - ma
    m2 = (
        F.coalesce(F.col("a.m2"), F.lit(0.0)) + F.coalesce(F.col("b.m2"), F.lit(0.0))
        + F.when(n > 0, delta * delta * na * nb / n).otherwise(F.lit(0.0))
    )
    total = F.coalesce(F.col("a.total"), F.lit(0.0)) + F.coalesce(F.col("b.total"), F.lit(0.0))
    return j.select(
        "CustomerId",
        n.cast("bigint").alias("n"),
        total.alias("total"),
        F.when(n > 0, ma + delta * nb / n).alias("mean"),
        m2.alias("m2"),
        F.greatest(F.col("a.last_event_time"), F.col("b.last_event_time")).alias("last_event_time"),
    )


class AggregateStore:
    """Versioned aggregate table at ``root`` (any Hadoop file system), in hash buckets of customers.

    A version's manifest names the version that last wrote each bucket.  ``buckets`` is chosen
    when the store is made; later calls follow its manifest.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dir(self, v: int) -> str:
        return f"{self.root}/version={v}"

    def current_version(self) -> int | None:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return None
        best = None
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("version=") and self._fs.exists(self._Path(f"{st.getPath().toString()}/{COMMIT}")):
                v = int(name.split("=", 1)[1])
                best = v if best is None or v > best else best
        return best

    def applied_batches(self, version: int | None = None) -> DataFrame | None:
        """The ids of all batches in a version (``batch_id``)."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/version=*/applied").where(F.col("version") <= v).select("batch_id")

    def manifest(self, version: int) -> dict[int, int]:
        """The version that last wrote each bucket, -1 for none."""
        rows = self.spark.read.parquet(f"{self._version_dir(version)}/manifest").collect()  # one row per bucket
        return {r["bucket"]: r["written"] for r in rows}

    def _buckets(self, written: dict[int, int]) -> DataFrame | None:
        paths = [f"{self._version_dir(v)}/state/bucket={b}" for b, v in written.items() if v >= 0]
        return self.spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else None

    def state(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        return None if v is None else self._buckets(self.manifest(v))

    def merge(self, payments: DataFrame, batch_id: str) -> bool:
        """Merge one batch, writing only the buckets of its customers.

        Returns False when ``batch_id`` was already applied.
        """
        v = self.current_version()
        if v is not None and not self.applied_batches(v).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        new = 0 if v is None else v + 1
        written = {b: -1 for b in range(self.buckets)} if v is None else self.manifest(v)
        bucket = F.pmod(F.xxhash64("CustomerId"), F.lit(len(written))).cast("int")
        stats = materialize(batch_statistics(payments).withColumn("bucket", bucket), "batch_statistics")
        touched = {r["bucket"] for r in stats.select("bucket").distinct().collect()}
        current = self._buckets({b: written[b] for b in touched})
        merged = stats.drop("bucket") if current is None else combine(current, stats.drop("bucket"))
        target = self._version_dir(new)
        merged.select(*STATE, bucket.alias("bucket")).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/state")
        rows = [(b, new if b in touched else old) for b, old in written.items()]
        self.spark.createDataFrame(rows, "bucket int, written int").coalesce(1).write.mode("overwrite").parquet(f"{target}/manifest")
        self.spark.createDataFrame([(batch_id, new)], "batch_id string, version int").coalesce(1).write.mode("overwrite").parquet(f"{target}/applied")
        self._fs.create(self._Path(f"{target}/{COMMIT}")).close()
        return True

    def read(self) -> DataFrame:
        """The current aggregate table in the customer-aggregate layout."""
        s = self.state()
        if s is None:
            raise RuntimeError(f"aggregate store at {self.root} is empty")
        return s.select(
            "CustomerId",
            F.col("n").alias("transaction_count"),
            F.col("total").alias("total_transaction_amount"),
            F.col("mean").alias("avg_transaction_amount"),
            F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0)).alias(
                "std_transaction_amount"
            ),
            "last_event_time",
        )
