"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: only whole documents carry labels.  A document is toxic if
any of its sentences is, so what its sentences add is combined by noisy-or, and the
weights of the words are fitted through it.  The chance that a document is toxic without
any telling word counts once for each document, so clean text of any length stays clean.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import materialize

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def _sentences(text: str | None) -> list[str]:
    return _SENTENCE.findall((text or "").lower()) or [""]


def _fit(toxic: np.ndarray, hits: list[list[list[int]]], n_words: int, rounds: int) -> tuple[np.ndarray, float]:
    """Word weights (0 or more) and bias from documents: the label, and the numbers of the
    chosen words of each sentence that has any."""
    doc_of = np.repeat(np.arange(len(hits)), [len(h) for h in hits]).astype(np.int64)
    found = [x for h in hits for x in h]
    s = np.repeat(np.arange(len(found)), [len(x) for x in found]).astype(np.int64)
    w = np.array([i for x in found for i in x], np.int64)
    theta, bias, docs = np.zeros(n_words), -6.0, max(len(hits), 1)
    others = 1 - np.bincount(doc_of, minlength=len(hits))  # a sentence adds what it has over the background
    m, v = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for t in range(1, rounds + 1):
        z = bias + np.bincount(s, theta[w], minlength=len(found))
        total = np.bincount(doc_of, np.logaddexp(0, z), minlength=len(hits)) + others * np.logaddexp(0, bias)
        pull = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-4, 50)), 1.0) / docs
        each = pull[doc_of] / (1 + np.exp(-z))
        slope = np.append(np.bincount(w, each[s], minlength=n_words) + 1e-5 * theta,
                          each.sum() + (pull * others).sum() / (1 + np.exp(-bias)))
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        step = 0.15 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        theta, bias = np.maximum(theta - step[:-1], 0), min(bias - step[-1], -2.0)
    return theta, float(bias)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
    max_documents: int = 10_000, rounds: int = 200, least: int = 8,
) -> dict[str, float]:
    """Fit word weights to document labels (1 toxic, 0 not); the bias is under the empty word.

    At most ``max_documents`` labelled documents take part, chosen by a hash of
    ``key``: the vocabulary of insults is learned long before that.  Words take part
    that are in ``least`` of them or more and lean to toxic ones by more than chance; only
    where those stand reaches the driver.  Null labels are ignored; without any label
    every document scores close to 0.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("double").alias("__toxic")).orderBy(
        F.xxhash64(key), key, "__toxic").limit(max_documents)
    sample = materialize(documents.select(key, text).join(F.broadcast(chosen), key).select(
        F.col(text).alias("text"), F.col("__toxic").alias("toxic")), "labelled")
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0

    def vocabulary(frames):
        for frame in frames:
            found = [(w, toxic) for text, toxic in zip(frame["text"], frame["toxic"])
                     for w in {w for s in _sentences(text) for w in _WORD.findall(s)}]
            yield pd.DataFrame(found, columns=["word", "toxic"])

    seen = sample.mapInPandas(vocabulary, "word string, toxic double").groupBy("word").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("bad")).where(F.col("seen") >= least)
    chance = F.col("seen") * rate
    words = [r["word"] for r in seen.where(F.col("bad") - chance > 3 * F.sqrt(chance * (1 - rate) + 1e-9)).orderBy("word").collect()]
    number = {w: i for i, w in enumerate(words)}

    def places(frames):
        for frame in frames:
            hits = []
            for text in frame.pop("text"):
                found = [sorted(number[w] for w in number.keys() & set(_WORD.findall(s))) for s in _sentences(text)]
                hits.append([x for x in found if x])
            yield frame.assign(hits=hits)

    rows = sample.mapInPandas(places, "toxic double, hits array<array<int>>").collect()
    weights, bias = _fit(np.array([r["toxic"] for r in rows]), [r["hits"] for r in rows], len(words), rounds)
    return {"": bias} | dict(zip(words, weights.tolist()))


def score_toxicity(df: DataFrame, text: str, weights: dict[str, float], keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and the sentences found toxic; ``text`` goes unless kept.

    ``toxic_spans`` lists (start, end, score) of each sentence that scores 0.5 or more,
    in characters.  Texts without a telling word, null and empty ones too, all get the same score.
    """
    df = df.drop(*[c for c in ("score", "toxic_spans") if c != text])
    keep = [f for f in df.schema if keep_text or f.name != text]
    bias, words = weights[""], {w: x for w, x in weights.items() if w}
    quiet = float(np.log1p(np.exp(bias)))
    known = words.keys()

    def judge(value: str | None) -> tuple[float, list]:
        total, spans = quiet, []
        for found in _SENTENCE.finditer(value.lower() if value else ""):
            hit = known & set(_WORD.findall(found[0]))
            if not hit:
                continue
            z = bias + sum(words[w] for w in hit)
            total += float(np.logaddexp(0, z)) - quiet
            if z >= 0:
                spans.append((found.start(), found.end(), float(1 / (1 + np.exp(-z)))))
        return float(-np.expm1(-total)), spans

    def scored(frames):
        for frame in frames:
            found = [judge(t) for t in (frame[text] if keep_text else frame.pop(text))]
            yield frame.assign(score=[f[0] for f in found], toxic_spans=[f[1] for f in found])

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])
    return df.mapInPandas(scored, T.StructType([*keep, T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))]))
