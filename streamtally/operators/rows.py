"""Row-local operators: projections, filters and row generators.

None of these shuffles; each runs inside one whole-stage-codegen span and
works the same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.hashing import seeded_bucket
from streamtally.functions.text import tokens


def project_fields(df: DataFrame, keep: Iterable[str], add: dict[str, Column] | None = None) -> DataFrame:
    """Keep the named fields and append computed ones, which may use any field of ``df``."""
    return df.select(*keep, *[column.alias(name) for name, column in (add or {}).items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def split_words(df: DataFrame, column: str = "sentence", out: str = "word",
                keep: Iterable[str] = (), pos: str | None = None) -> DataFrame:
    """One row per token of ``column`` (see ``functions.text.tokens``).

    ``keep`` columns are carried to every token row; ``pos`` names an
    optional 0-based position column. Null or all-space text gives no row.
    """
    keep = list(keep)
    if pos is None:
        return df.select(*keep, F.explode(tokens(column)).alias(out))
    return df.select(*keep, F.posexplode(tokens(column)).alias(pos, out))


def expand_list(df: DataFrame, column: str, out: str, keep: Iterable[str] = (),
                drop_null_elements: bool = False) -> DataFrame:
    """One row per list element, repeats kept; a null or empty list gives none."""
    rows = df.select(*keep, F.explode(column).alias(out))
    return rows.filter(F.col(out).isNotNull()) if drop_null_elements else rows


def tag_random(df: DataFrame, key: str, hit: str, miss: str, buckets: int = 10,
               seed: int = 42, out: str = "label") -> DataFrame:
    """Label each row ``hit`` with odds 1/buckets, else ``miss``, from its key."""
    return df.withColumn(
        out, F.when(seeded_bucket(key, seed, buckets) == 0, F.lit(hit)).otherwise(F.lit(miss)))


def sample_by_key(df: DataFrame, key: str, buckets: int = 10, seed: int = 42) -> DataFrame:
    """Keep the rows whose seeded key bucket is 0: a reproducible 1/buckets sample."""
    return df.filter(seeded_bucket(key, seed, buckets) == 0)
