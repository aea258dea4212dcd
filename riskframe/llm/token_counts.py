"""Exact token counts of whole texts, huge ones included."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskframe.llm.encoding import read_tokenizer, word_encoder


def count_tokens(df: DataFrame, text: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer file.  Begin, end and other added tokens
    are not counted; null counts as empty.  Other columns stay, except ones that are
    already called like a new one.
    """
    spec, out = read_tokenizer(tokenizer), ("n_bytes", "n_tokens", "over_limit")
    df = df.drop(*[c for c in out if c != text])
    keep = [f for f in df.schema if f.name != text]

    def count(batches):
        encoder = word_encoder(spec)
        for batch in batches:
            found = list(encoder.sizes(batch.column(text)))
            sizes, tokens = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
            over = pa.array([f[1] > limit for f in found], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keep], sizes, tokens, over], [*[f.name for f in keep], *out])

    new = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]
    return df.mapInArrow(count, T.StructType([*keep, *new]))
