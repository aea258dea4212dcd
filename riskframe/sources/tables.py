"""Batch and streaming readers, and Parquet writers, for the library's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources import schemas

DECLARED = {
    "payments": schemas.RAW_TRANSACTIONS,
    "labeled_transactions": schemas.RAW_LABELED,
    "predict_requests": schemas.REQUESTS,
    "risk_requests": schemas.REQUESTS,
    "scoring_requests": schemas.REQUESTS,
    "model_runs": schemas.MODEL_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet columns are matched by name, so extra or reordered columns in the
    file do not change the result.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


#: Text of a record whose number of fields differs from the header's.
TORN = "_torn_record"


def _csv_reader(spark: SparkSession, null_value: str, multi_line: bool) -> DataFrameReader:
    # Without pruning every record is parsed whole, so a torn one is seen whatever columns are asked for.
    return (
        spark.read.option("header", True).option("multiLine", multi_line).option("columnPruning", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_value).option("escape", '"')
    )


def torn_csv_records(spark: SparkSession, path: str, null_value: str = "", multi_line: bool = True) -> DataFrame:
    """The records that ``read_csv_by_header`` leaves out: ``record`` is their text as it stands in the file."""
    reader = _csv_reader(spark, null_value, multi_line)
    columns = reader.csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, TORN)])
    rows = reader.schema(schema).option("columnNameOfCorruptRecord", TORN).csv(path)
    # Spark refuses a query of this column alone, so the condition names the first one too.
    first = F.coalesce(F.length(f"`{columns[0]}`"), F.lit(0))
    return rows.where(F.length(TORN) + first >= 0).select(F.col(TORN).alias("record"))


def read_csv_by_header(
    spark: SparkSession, path: str, schema: T.StructType, null_value: str = "", multi_line: bool = True
) -> DataFrame:
    """Read CSV exports whose header names the columns, in any order.

    Quoted text may hold commas, line breaks and doubled quotes.  Every field is read as text and
    then converted with ``try_cast`` to the declared type, so a malformed number becomes null
    instead of failing the job.  Text is kept exactly (no trimming); ``null_value`` is the export's
    marker for a missing value, so empty text can stay distinct from null.  Records with
    more or fewer fields than the header are left out (see ``torn_csv_records``).  Declared columns
    missing from the header raise an error.

    One task reads a whole file, as only its start tells where quotes open; with ``multi_line``
    off, for exports without line breaks in text, large files are split.
    """
    raw = _csv_reader(spark, null_value, multi_line).option("mode", "DROPMALFORMED").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from the CSV header: {missing}")
    return raw.select(
        *[
            (F.col(f"`{f.name}`") if isinstance(f.dataType, T.StringType)
             else F.col(f"`{f.name}`").try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of arriving files.

    ``path`` is a folder that new files land in; a single Parquet file is also
    accepted and read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, **kw) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), DECLARED[name], **kw)
