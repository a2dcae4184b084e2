"""User-written row functions and combiners.

These are the extension points: a table function emits zero or more rows per
input row (a scalar function is the one-row case, a filter the zero-or-one
case), and a combiner folds the values of each key with ``init``,
``combine`` and ``zero``. Both run Python on executors in Arrow batches, so
they are the slow path; the built-in operators cover the common cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtally.functions.text import split_java_style
from streamtally.operators.partitioning import spread_for_python
from streamtally.session import ship_package


#: Keys whose values a task folds at a time.
KEYS_HELD = 200_000


def apply_table_function(df: DataFrame, fn, args: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Run the user table function ``fn`` on each row and keep ``keep`` columns.

    ``fn`` is a ``pyspark.sql.functions.udtf``; its output columns follow the
    kept columns. Rows for which it emits nothing vanish.
    """
    ship_package(df.sparkSession)
    joined = spread_for_python(df.select(*keep, *args)).lateralJoin(fn(*[F.col(a).outer() for a in args]))
    out_cols = [c for c in joined.columns[len(list(keep)) + len(list(args)):]]
    return joined.select(*keep, *out_cols)


@udtf(returnType="word string", useArrow=True)
class SplitWords:
    """A user-written word splitter: one row per token of the sentence."""

    def eval(self, sentence: str | None):
        for token in split_java_style(sentence):
            yield (token,)


def combine_by_key(df: DataFrame, keys: list[str], value: str | None,
                   init: Callable, combine: Callable, zero: Callable,
                   result_type: str, out: str) -> DataFrame:
    """Fold each key's rows with a user combiner, partial then final.

    Each input partition is folded in Python to partials per key
    (``mapInArrow``), which are passed on whenever ``KEYS_HELD`` keys are held;
    the partials are then dealt and sorted by key and folded with ``combine``.
    Even the hottest key sends few rows through the shuffle. ``combine`` must be associative and commutative.
    ``zero`` starts each partial; a key with no rows gets no row.
    """
    cols = keys + ([value] if value else [])
    partial_schema = ", ".join(
        [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + [f"`{out}` {result_type}"])

    arrow_schema = to_arrow_schema(StructType.fromDDL(partial_schema))

    # Arrow keeps null keys and large integers as they are, where pandas would turn them into floats.
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def folded(groups: list[tuple]) -> pa.RecordBatch:
        columns = zip(*[(*key, total) for key, total in groups])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, arrow_schema)], schema=arrow_schema)

    def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for row in rows_of(batches):
            key, item = row[:len(keys)], init(row[len(keys)] if value else None)
            totals[key] = combine(totals[key] if key in totals else zero(), item)
            if len(totals) >= KEYS_HELD:
                yield folded(list(totals.items()))
                totals = {}
        if totals:
            yield folded(list(totals.items()))

    def fold_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for *key, total in rows_of(batches):
            key = tuple(key)
            if done and done[-1][0] == key:
                done[-1] = (key, combine(done[-1][1], total))
                continue
            if len(done) >= KEYS_HELD:
                yield folded(done)
                done = []
            done.append((key, total))
        if done:
            yield folded(done)

    ship_package(df.sparkSession)
    partials = spread_for_python(df.select(*cols)).mapInArrow(fold_rows, partial_schema)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorted, the partials of a key stand together, so only the last key is ever open.
    return partials.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(fold_partials, partial_schema)
