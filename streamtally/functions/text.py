"""Column expressions for splitting sentences into words.

The splitting rule is that of ``String.split(" ")`` on the JVM: cut at every
single space U+0020, keep leading and inner empty tokens, drop trailing ones;
the empty string gives one empty token and a string of only spaces none.
Tabs, newlines and other space characters do not cut. Spark's ``split`` keeps
trailing empty tokens, so the trailing spaces are removed first; ``rtrim``
with one argument removes U+0020 only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(sentence: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``sentence``; null stays null."""
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    trimmed = F.rtrim(s)
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def split_java_style(sentence: str | None) -> list[str]:
    """The same rule in plain Python, for user-written row functions."""
    if sentence is None:
        return []
    if sentence == "":
        return [""]
    parts = sentence.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# DuckDB form of ``tokens`` for reference SQL; ``{s}`` is the column.
DUCKDB_TOKENS = ("CASE WHEN {s} = '' THEN [''] WHEN rtrim({s}, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim({s}, ' '), ' ') END")


def numbered_line(prefix: str, value: Column | str, suffix: str = "") -> Column:
    """``prefix || value || suffix`` with the value in plain decimal."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), v.cast("string"), F.lit(suffix))
