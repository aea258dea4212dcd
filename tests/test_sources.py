"""Readers: CSV columns matched by header name, text kept exactly, bad
numbers null; Parquet read with the declared schema."""

import os

from pyspark.sql import types as T

from riskframe.sources.schemas import RAW_TRANSACTIONS
from riskframe.sources.tables import load, read_csv_by_header, torn_csv_records


def test_csv_matched_by_header_name(spark, tmp_dir):
    path = os.path.join(tmp_dir, "export.csv")
    names = [f.name for f in RAW_TRANSACTIONS.fields]
    header = list(reversed(names))
    # made-up rows for the test
    rows = [
        {"TransactionId": "T1", "CurrencyCode": "ugx ", "CountryCode": "256", "Amount": "-5.5", "FraudResult": "0"},
        {"TransactionId": "T2", "CurrencyCode": "UGX", "CountryCode": "abc", "Amount": "12,5", "FraudResult": "1"},
    ]
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(f'"{r.get(c, "")}"' if c in r else "" for c in header) + "\n")
    got = {r.TransactionId: r for r in read_csv_by_header(spark, path, RAW_TRANSACTIONS).collect()}
    assert got["T1"].CurrencyCode == "ugx " and got["T1"].CountryCode == 256 and got["T1"].Amount == -5.5
    assert got["T2"].CountryCode is None and got["T2"].Amount is None and got["T2"].FraudResult == 1
    assert got["T1"].BatchId is None


def test_csv_records_over_several_lines(spark, tmp_dir):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())])
    path = os.path.join(tmp_dir, "notes.csv")
    with open(path, "w") as f:  # made-up notes: a line break, a comma and quotes in text, and two torn records
        f.write('note,id\n"first\nsecond, ""third""",1\nplain,2\nonly one field\na,3,too many\n')
    rows = read_csv_by_header(spark, path, schema)
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [(1, 'first\nsecond, "third"'), (2, "plain")]
    assert rows.count() == 2 and rows.select("id").where("id > 1").count() == 1
    assert sorted(r.record.strip() for r in torn_csv_records(spark, path).collect()) == ["a,3,too many", "only one field"]


def test_parquet_with_declared_schema(spark, small_dir):
    df = load(spark, small_dir, "payments")
    assert [f.name for f in df.schema.fields] == [f.name for f in RAW_TRANSACTIONS.fields]
    assert df.count() > 0
