"""Small made-up payment tables for exact-value tests."""

from riskframe.sources.schemas import RAW_LABELED, RAW_TRANSACTIONS

DEFAULTS = {
    "BatchId": "B1", "AccountId": "A1", "SubscriptionId": "S1", "CurrencyCode": "UGX", "CountryCode": 256,
    "ProviderId": "P1", "ProductId": "PR1", "ProductCategory": "Cat1", "ChannelId": "Web",
    "PricingStrategy": 1, "FraudResult": 0,
}


def payments(spark, rows, labeled=False):
    """Rows given as dicts; missing columns take made-up defaults."""
    schema = RAW_LABELED if labeled else RAW_TRANSACTIONS
    full = []
    for i, r in enumerate(rows):
        d = dict(DEFAULTS)
        d["TransactionId"] = str(i + 1)
        d.update(r)
        if "Value" not in r and "Amount" in r:
            d["Value"] = r["Amount"]
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def five_payments(spark):
    """Payments of three customers in one week, made up for the tests."""
    fields = ("CustomerId", "TransactionStartTime", "Amount", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy")
    return payments(spark, [dict(zip(fields, row)) for row in (
        ("ann", "2024-03-05 08:00:00", 40.0, "P4", "airtime", "app", 2),
        ("bo", "2024-03-06 09:30:00", 10.0, "P5", "bills", "shop", 2),
        ("ann", "2024-03-08 20:00:00", 80.0, "P4", "airtime", "app", 4),
        ("cy", "2024-03-10 21:00:00", 600.0, "P4", "loans", "web", 2),
        ("bo", "2024-03-10 06:00:00", 30.0, "P5", "bills", "app", 2),
    )])
