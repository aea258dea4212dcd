"""Word and symbol counts of whole texts, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that part words: blank and the control characters from tab to carriage return.
BREAKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def count_words(text: Column) -> Column:
    """Number of words (int); null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def text_measures(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by counts over the whole text.

    n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words
    inside windows of three words that occur twice or more in the text, the first
    occurrence included); n_upper (capital letters); n_shouts (exclamation marks);
    n_plain (words that end in a small letter, a comma or full stop after it allowed).
    Null text counts as empty.
    """
    text_of, blank = F.coalesce(F.col(text), F.lit("")), F.lit(BREAKS)
    trimmed = F.btrim(text_of, blank)
    df = df.withColumns({
        "__words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "__lines": F.filter(F.split(text_of, "\n"), lambda s: F.btrim(s, blank) != ""),
        "n_symbols": F.regexp_count(text_of, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_upper": F.regexp_count(text_of, F.lit(r"\p{Lu}")),
        "n_shouts": F.length(text_of) - F.length(F.replace(text_of, F.lit("!"), F.lit(""))),
        "n_plain": F.regexp_count(text_of, F.lit(r"\p{Ll}[.,]?(?=[\x20\x09-\x0D]|\z)")),
    }).drop(text)
    # Windows as (hash, place), sorted, so that equal ones are neighbours. sort_array is compiled; array_sort isn't.
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.sort_array(F.slice(
            F.transform("__words", lambda w, i: F.struct(
                F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)).alias("h"), i.alias("at"))),
            F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0)))),
    }).drop("__lines", "__words")
    same = lambda w, i: F.coalesce(w["h"] == F.get("__windows", i)["h"], F.lit(False))
    df = df.withColumn("__found", F.sort_array(F.transform(
        F.filter("__windows", lambda w, i: same(w, i + 1) | same(w, i - 1)), lambda w: w["at"]))).drop("__windows")
    return df.withColumn("n_repeat_words", F.aggregate(
        F.transform("__found", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("__found", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda n, x: n + x)).drop("__found")
