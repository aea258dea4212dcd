"""Text quality from rules that may be wrong, weighed against each other.

Every rule votes good (1) or bad (-1) or abstains (0).  Without any labels,
expectation-maximisation finds how often each rule votes which way on good and on bad
documents, and from that the probability that a document is good.  One mistaken rule
is outvoted by better ones, where a chain of filters would drop the document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

VOTES = (-1, 0, 1)


def _vote(good: Column | None = None, bad: Column | None = None) -> Column:
    votes = [F.when(c, v) for c, v in ((bad, -1), (good, 1)) if c is not None]
    return F.coalesce(*votes, F.lit(0))


def quality_rules() -> dict[str, Column]:
    """Votes on the columns of ``measures.text_measures``.

    Each kind of junk should meet two rules or more: what rules agree on is all that
    shows which of them to trust.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    symbols, repeats, plain = F.col("n_symbols") / words, F.col("n_repeat_words") / words, F.col("n_plain") / words
    upper, length = F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)), F.col("word_chars") / words
    shouts, lines = F.col("n_shouts") / words, F.col("n_dup_lines") / words
    return {
        "symbols": _vote(good=symbols < 0.02, bad=symbols > 0.1),
        "capitals": _vote(good=upper < 0.15, bad=upper > 0.4),
        "shouting": _vote(bad=shouts > 0.2),
        "plain_words": _vote(good=plain > 0.9, bad=plain < 0.7),
        "repetition": _vote(good=repeats < 0.15, bad=repeats > 0.4),
        "word_length": _vote(bad=(length < 2) | (length > 12)),
        "line_repeats": _vote(bad=lines > 0.05),
    }


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 25, prior: float = 0.8) -> tuple[float, dict]:
    """Fit the two-class vote model by expectation-maximisation.

    Returns the log odds of a good document before any vote, and for each rule and
    vote the log of how much likelier good documents get it than bad ones.  Rows with
    equal votes are counted first, so the rounds work on at most 3^rules rows.  The
    start takes every rule to be right more often than wrong, which is also what
    tells the good class from the bad one.  An empty table keeps the start.
    """
    patterns = materialize(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "votes")
    odds = math.log(prior / (1 - prior))
    weights = {r: {v: v * math.log(4) for v in VOTES} for r in rules}
    for _ in range(rounds):
        good = F.col("n") * good_probability(odds, weights)
        sums = patterns.agg(
            F.sum("n").alias("n"), F.sum(good).alias("good"),
            *[F.sum(F.when(F.col(r) == v, x).otherwise(0)).alias(f"{r}{v}{k}")
              for r in rules for v in VOTES for k, x in (("n", F.col("n")), ("good", good))],
        ).first()
        if not sums["n"]:
            break
        n, g = sums["n"], sums["good"]
        new = math.log((g + 0.1) / (n - g + 0.1))
        weights = {r: {v: math.log((sums[f"{r}{v}good"] + 0.1) / (g + 0.3)) - math.log(
            (max(sums[f"{r}{v}n"] - sums[f"{r}{v}good"], 0) + 0.1) / (n - g + 0.3)) for v in VOTES} for r in rules}
        if abs(new - odds) < 1e-4:
            break
        odds = new
    return odds, weights


def good_probability(odds: float, weights: Mapping[str, Mapping[int, float]]) -> Column:
    """The probability that a document with these votes is good."""
    # One array constant keeps the compiled expression the same from round to round.
    table = F.array(*[F.lit(float(w[v])) for w in weights.values() for v in VOTES], F.lit(float(odds)))
    score = F.get(table, F.lit(len(VOTES) * len(weights)))
    for i, rule in enumerate(weights):
        score = score + F.get(table, F.col(rule) + 1 + len(VOTES) * i)
    return 1 / (1 + F.exp(-score))


def judge_quality(
    measured: DataFrame, undecided: Column | None = None, rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each rule's vote (``vote_<rule>``) and ``p_good`` to a table of measures.

    The vote model is fitted on the rows where ``undecided`` holds (all by default).
    Leave out what a firm rule rejects anyway, or the model spends its bad class on it.
    """
    rules = {f"vote_{k}": v for k, v in (rules or quality_rules()).items()}
    voted = materialize(measured.withColumns(dict(rules)), "voted")
    fitted = fit_votes(voted if undecided is None else voted.where(undecided), list(rules))
    return voted.withColumn("p_good", good_probability(*fitted))
