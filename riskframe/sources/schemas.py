"""Declared schemas of the tables the library reads.

Readers always apply one of these instead of inferring types, so a file whose
columns come in another order, or carry extra columns, still yields the same
typed table (columns are matched by name).
"""

from pyspark.sql import types as T

# The sixteen columns of a payment export, in export order.
TRANSACTION_COLUMNS = [
    ("TransactionId", T.StringType()),
    ("BatchId", T.StringType()),
    ("AccountId", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("CustomerId", T.StringType()),
    ("CurrencyCode", T.StringType()),
    ("CountryCode", T.IntegerType()),
    ("ProviderId", T.StringType()),
    ("ProductId", T.StringType()),
    ("ProductCategory", T.StringType()),
    ("ChannelId", T.StringType()),
    ("Amount", T.DoubleType()),
    ("Value", T.DoubleType()),
    ("TransactionStartTime", T.StringType()),
    ("PricingStrategy", T.IntegerType()),
    ("FraudResult", T.IntegerType()),
]

RAW_TRANSACTIONS = T.StructType([T.StructField(n, t) for n, t in TRANSACTION_COLUMNS])

RAW_LABELED = T.StructType(
    RAW_TRANSACTIONS.fields + [T.StructField("is_high_risk", T.IntegerType())]
)

# Typed transactions: event time parsed to a wall-clock timestamp.
TYPED_TRANSACTIONS = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n == "TransactionStartTime" else t)
        for n, t in TRANSACTION_COLUMNS
    ]
)

TYPED_LABELED = T.StructType(
    TYPED_TRANSACTIONS.fields + [T.StructField("is_high_risk", T.IntegerType())]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("params_json", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("model_uri", T.StringType()),
    ]
)

# Numeric and categorical roles of the transaction columns.
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
IDENTIFIER_AND_CATEGORY_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId",
]
ENCODED_CATEGORICAL_COLUMNS = [
    "CurrencyCode", "CountryCode", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy",
]
