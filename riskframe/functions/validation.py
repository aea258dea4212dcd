"""Schema-driven validation of JSON request bodies, JVM-side.

A body is parsed once into a VARIANT; each declared field is then checked by
its JSON type (``schema_of_variant``), so a number sent as text can be told
apart from a real number, a missing field from an explicit null, and a
boolean or object from a string.  Nothing leaves the JVM: no Python per row.

Field kinds:

* ``double``: a finite JSON number, or a string whose whole text (blanks
  around allowed) is a finite decimal number such as ``"2.5"`` or ``"-1e3"``;
* ``int``: a JSON integer, a number with zero fraction (``256.0``), or a
  string holding an integer (``"256"``);
* ``string``: a JSON string, kept exactly.

Missing fields, null, NaN, infinity and any other value are errors; extra
fields are ignored.  An empty, cut-off or non-object body gives the single
error ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Fields of the five-number scoring request, in order.
PREDICT_REQUEST = [(f"feature_{i}", "double") for i in range(1, 6)]
# Fields of the transaction-shaped risk request, in order.
RISK_REQUEST = [
    ("CustomerId", "string"),
    ("Amount", "double"),
    ("Value", "double"),
    ("CurrencyCode", "string"),
    ("CountryCode", "int"),
    ("ProviderId", "string"),
    ("ProductCategory", "string"),
    ("ChannelId", "string"),
    ("PricingStrategy", "int"),
]


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _parts(v: Column, i: int, name: str) -> list[Column]:
    """JSON type, text and number of one field, computed once per row."""
    path = f"$.{name}"
    return [
        F.schema_of_variant(F.variant_get(v, path, "variant")).alias(f"_t{i}"),
        F.try_variant_get(v, path, "string").alias(f"_s{i}"),
        F.try_variant_get(v, path, "double").alias(f"_d{i}"),
    ]


def _typed(i: int, kind: str) -> Column:
    """The typed value of field ``i``, or null when it is not valid."""
    t, text, num = F.col(f"_t{i}"), F.col(f"_s{i}"), F.col(f"_d{i}")
    if kind == "string":
        return F.when(t == F.lit("STRING"), text)
    if kind == "double":
        as_text = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
        x = F.when(t.rlike(NUMERIC_TYPES), num).when(t == F.lit("STRING"), as_text)
        return F.when(_finite(x), x)
    if kind == "int":
        num_ok = t.rlike(NUMERIC_TYPES) & _finite(num) & (num == F.floor(num))
        from_num = F.when(num_ok, num.try_cast("int"))
        from_text = F.when((t == F.lit("STRING")) & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))
        return F.coalesce(from_num, from_text)
    raise ValueError(f"unknown field kind {kind}")


def validate(df: DataFrame, fields: list[tuple[str, str]], body: str = "body", keep: list[str] = ()) -> DataFrame:
    """``keep`` columns, then ``valid``, ``errors`` (failing field names in
    field order, or ``["body"]``) and one typed column per field (null where
    it failed).

    Built as stacked projections (parse once, extract each field once, then
    type and check), so the body is parsed a single time per row.
    """
    # The parser stops after the first value.  Text behind it breaks one of these two
    # wrappings at least, so a body that is more than one object has no value here.
    alone = [F.try_parse_json(F.concat(F.lit(a), F.col(body), F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"b":', "}"))]
    parsed = df.select(*keep, F.when(alone[0] & alone[1], F.try_parse_json(F.col(body))).alias("_v"))
    obj = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    extracted = parsed.select(
        *keep, obj.alias("_obj"), *[c for i, (name, _) in enumerate(fields) for c in _parts(F.col("_v"), i, name)]
    )
    typed = extracted.select(
        *keep, "_obj",
        *[F.when(F.col("_obj"), _typed(i, kind)).cast(kind).alias(name) for i, (name, kind) in enumerate(fields)],
    )
    per_field = F.filter(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name, _ in fields]), lambda x: x.isNotNull()
    )
    errors = F.when(F.col("_obj"), per_field).otherwise(F.array(F.lit("body")))
    checked = typed.withColumn("errors", errors)
    return checked.select(
        *keep, (F.size("errors") == 0).alias("valid"), "errors", *[name for name, _ in fields]
    )
